import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cityscope.functions import parse_int_text
from cityscope.operators import osm
from cityscope.operators.align import forward_fill
from cityscope.operators.quality import expect_not_null, validate

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def reference_int(text):
    """Plain-Python statement of the hand-typed integer rule."""
    if text is None:
        return None
    t = re.sub(r"^\s+|\s+$", "", text)
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t):
        return None
    whole = re.match(r"[+-]?(\d*)", t).group(1) or "0"
    value = -int(whole) if t.startswith("-") else int(whole)
    return value if -2**31 <= value < 2**31 else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.from_regex(r"[ \t]?[+-]?[0-9]{0,11}(\.[0-9]{0,3})?[ ]?", fullmatch=True),
                          st.text(alphabet="0123456789,.e- x", max_size=8)), min_size=1, max_size=30))
def test_parse_int_text_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_int_text("t")).collect()] == [reference_int(t) for t in texts]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(2000, 2010), st.one_of(st.none(), st.integers(0, 99))),
                min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1])))
def test_forward_fill_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "k string, year int, v int")
    once = forward_fill(df, ["v"], ["k"], "year").select("k", "year", "v")
    twice = forward_fill(once, ["v"], ["k"], "year").select("k", "year", "v")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(1, 4)), min_size=1, max_size=30), st.randoms())
def test_merge_is_order_independent(spark, edits, rnd):
    schema = "id bigint, version int, lat double, lon double, ts timestamp, tags map<string,string>"
    rows = [(i, v, float(v), 0.0, None, {}) for i, v in edits]
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    cut = len(shuffled) // 2
    current = spark.createDataFrame([], schema)
    for part in (shuffled[cut:], shuffled[:cut], shuffled[cut:]):
        current = osm.merge_latest(current, spark.createDataFrame(part, schema))
    expected = {}
    for i, v in edits:
        expected[i] = max(v, expected.get(i, 0))
    assert {r.id: r.version for r in current.collect()} == expected


def test_validation_can_fail_the_run(spark):
    df = spark.createDataFrame([(None,)], "population int")
    with pytest.raises(ValueError):
        validate(df, [expect_not_null("population")], fail=True)
    assert validate(df, [expect_not_null("population")]).first().unexpected_count == 1
