"""Whitening, source comparison and language identification against plain versions on small made-up rows."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cityscope.llm import term_audit
from cityscope.llm.language_id import identify_languages
from cityscope.llm.singular import right_singular
from cityscope.llm.term_audit import audit_sources
from cityscope.llm.whitening import whiten_vectors


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 1], [3, 2, 1, 1e-9, 0], [1, 1 - 1e-12, 0.5], [0, 0, 0], [4], [7, 7 - 1e-8, 7 - 2e-8, 2, 1, 0, 0]])
def test_singular_vectors_of_close_equal_and_zero_values(values):
    draw = np.random.default_rng(len(values))
    turn = lambda: np.linalg.qr(draw.standard_normal((len(values), len(values))))[0]
    for matrix in (np.diag(values).astype(float), turn() @ np.diag(values) @ turn()):
        squares, axes = right_singular(matrix, len(values))
        assert np.allclose(squares, np.square(values), atol=1e-13 * max(values) ** 2)
        assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-10)
        assert np.allclose(matrix.T @ matrix @ axes, axes * squares, atol=1e-13 * max(1, max(values)) ** 2)


def test_whitened_vectors_match_a_plain_decomposition(spark):
    draw = np.random.default_rng(1)
    data = draw.standard_normal((500, 7)) @ np.diag([3, 2, 1.5, 1, 0.7, 0.5, 0]) @ np.linalg.qr(draw.standard_normal((7, 7)))[0]
    good = [(k, [float(x) for x in v]) for k, v in enumerate(data)] + [(500, [float(x) for x in data[0]]), (None, [float(x) for x in data[1]]), (3, [9.0] * 7)]
    odd = [(900, None), (901, []), (902, [None] * 7), (903, [float("nan")] * 7), (904, [1.0] * 6 + [float("-inf")]), (905, [1.0, 2.0])]
    vectors = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>").withColumn("x", F.lit(1)).repartition(5)
    found = whiten_vectors(vectors).toPandas()
    x = np.floor(256 * np.array([v for _, v in good])).astype(int)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 4 * len(good) and set(found.n) == {len(fit)} and found.identity_error.max() < 1e-10
    deviation = collections.Counter(np.square(len(fit) * x - fit.sum(axis=0)).sum(axis=1).tolist())
    for k in range(4):
        own = found[found.component == k + 1]
        assert own.explained.iloc[0] == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert collections.Counter(own.deviation.tolist()) == deviation
        plain = (x - fit.mean(axis=0)) @ axes[:, k] / np.sqrt(values[k])
        assert np.allclose(np.sort(np.abs(own.whitened)), np.sort(np.abs(plain)), atol=1e-9)
    assert whiten_vectors(vectors.limit(0)).count() == 0


def test_vectors_without_variance_keep_their_rows(spark):
    rows = whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained) for r in rows) == [(v, c, 1, 0, None, None) for v in (1, 2) for c in (1, 2)]
    rows = whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 4.0])], "vec_id long, embedding array<float>")).collect()
    assert sorted((r.component, r.explained, r.whitened and abs(r.whitened)) for r in rows) == [(1, 1.0, 1.0)] * 2 + [(2, 0.0, None)] * 2


def plain_audit(rows, least, top):
    """The comparison as stated, over all terms and pairs."""
    rows = [tuple(x or "" for x in row) for row in rows]
    terms = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    result = []
    for lang in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == lang]
        documents = collections.Counter(t for _, _, text in own for t in set(terms(text)))
        kept = [t for t, n in documents.items() if n >= least]
        shares, uses = {}, {}
        for source in [None, *{r[1] for r in own}]:
            count = collections.Counter(t for _, s, text in own if source in (None, s) for t in terms(text))
            total = sum(count[t] for t in kept)
            uses[source] = count
            shares[source] = {t: 1 + 1_000_000_000 * (count[t] + 1) // (total + len(kept)) for t in kept}
        for source in set(shares) - {None}:
            p = shares[source]
            differ = lambda q, t: (p[t] - q[t]) ** 2 // q[t]
            pairs = [(other, sum(differ(shares[other], t) for t in kept)) for other in set(shares) - {None, source}]
            single = [(t, differ(shares[None], t)) for t in kept if uses[source][t] and p[t] > shares[None][t]]
            for part, items, most in (("pair", pairs, None), ("term", single, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                result += [(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)]
    return sorted(result)


@pytest.mark.parametrize("top,terms,sources", [(200, 2048, 64), (5, 7, 2)])
def test_source_audit_matches_plain_counts(spark, monkeypatch, top, terms, sources):
    monkeypatch.setattr(term_audit, "_TERMS", terms)
    monkeypatch.setattr(term_audit, "_SOURCES", sources)
    draw = random.Random(2)
    word = lambda: draw.choice(["The", "the", "É", "é", "naïve", "x1y", "longterms" + draw.choice("abc"), f"w{chr(97 + int(draw.expovariate(0.2)) % 26)}", "日本"])
    rows = [(draw.choice(["en", "en", "de", None]), draw.choice("aaaabcdefg") if k % 9 else None, draw.choice([" ", "-", "\t"]).join(word() for _ in range(draw.randint(0, 30))))
            for k in range(400)]
    rows += [("en", "quiet", None), ("xx", "a", "rare words"), ("xx", "b", ""), ("en", "a", "the the")] + [("en", "a", "the the")] * 3
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", F.lit(0)).repartition(3)
    found = sorted(tuple(r) for r in audit_sources(docs, top=top).select("lang", "source", "part", "item", "value", "rank").collect())
    assert found == plain_audit(rows, 3, top)
    assert audit_sources(docs.limit(0)).count() == 0


def test_terms_that_others_outrank_in_every_order_are_dropped(spark):
    draw = random.Random(3)
    rows = [("en", "s", f"{draw.randint(0, 10 ** 6):07d}", draw.randint(1, 50), draw.randint(50, 99)) for _ in range(3000)]
    terms = spark.createDataFrame(rows, "lang string, source string, term string, uses long, lang_uses long").repartition(1)
    stay = {r.term for r in term_audit._skyband(terms, 10).collect()}
    ahead = lambda a, b: a[3] >= b[3] and a[4] <= b[4] and a[2] < b[2]
    assert stay == {b[2] for b in rows if sum(ahead(a, b) for a in rows) < 10}


def test_languages_of_held_out_texts(spark):
    draw = random.Random(4)
    sounds = {"en": ["th", "ing", "and", "of "], "fr": ["eau", "é", "les ", "oi"], "日": ["日", "本", "の"]}
    text = lambda lang: "".join(draw.choice(sounds[lang]) for _ in range(draw.randint(10, 200)))
    rows = [(k, lang := draw.choice(list(sounds)), text(lang)) for k in range(600)]
    odd = [(700, "en", None), (701, "fr", ""), (702, None, "12 34 !"), (None, None, "the thing " * 50_000), (703, "xx", "१२")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, lang string, text string").withColumn("order", F.lit(1))
    found = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") % 5 == 0).collect()}
    assert len(found) == len(rows + odd) and all(0 <= r.score <= 1 for r in found.values())
    assert np.mean([found[k].lang_pred == lang for k, lang, _ in rows if k % 5 == 0]) > 0.97
    assert all((found[k].lang_pred, found[k].score) == ("und", 0) for k in (700, 701, 702, 703)) and found[None].lang_pred == "en"
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in identify_languages(unlabelled, F.lit(False)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), F.lit(False)).count() == 0
