import datetime as dt
import json
import random

from pyspark.sql import functions as F

from cityscope.operators.clean import clean_weather, flatten_weather, weather_readings
from cityscope.operators.sequence import consecutive_pairs
from cityscope.plans import weather as W
from cityscope.sources.weather import parse_weather
from tests.helpers import doc, raw_rows

T0 = 1577856525  # 2020-01-01T05:28:45Z


def test_clean_weather_parsing_rules(spark):
    # Made-up documents covering the dirty shapes the parser must handle.
    rows = [
        ("a.json", T0 + 5, doc("London", T0)),
        ("b.json", T0 + 5, '{"cod":"404","message":"city not found"}'),
        ("c.json", T0 + 5, '{"coord":{"lon":1.0,"lat":2.0},"dt":12'),
        ("d.json", T0 + 5, '{"id":7,"dt":"1577856525","main":{"temp":270,"humidity":84.5},"name":" london\\t"}'),
        ("e.json", T0 + 5, '{"id":8,"dt":1577856525000,"weather":[]}'),
        ("f.json", T0 + 5, '[{"id":9}]'),
    ]
    out = {r.file_name: r for r in clean_weather(raw_rows(spark, rows).select("file_name", "body")).collect()}
    assert set(out) == {"a.json", "d.json", "e.json"}
    a = out["a.json"]
    assert a.dt == dt.datetime(2020, 1, 1, 5, 28, 45) and a.main.temp == 280.0 and a.coord.lat == 51.5
    d = out["d.json"]
    assert d.dt is None and d.main.temp == 270.0 and d.main.humidity is None and d.name == " london\t"
    e = out["e.json"]
    assert e.dt is None and e.weather == []


def test_readings_keep_greatest_file_name(spark):
    rows = [("London_1.json", T0, doc("London", T0, temp=1.0)),
            ("London_2.json", T0, doc("London", T0, temp=2.0)),
            ("London_2.json", T0, doc("London", T0, temp=2.0)),
            ("London_3.json", T0, doc("London", T0 + 60, temp=3.0))]
    clean = clean_weather(raw_rows(spark, rows).select("file_name", "body"))
    flat = flatten_weather(weather_readings(clean)).orderBy("dt").collect()
    assert [(r.file_name, r.temp) for r in flat] == [("London_2.json", 2.0), ("London_3.json", 3.0)]


def test_consecutive_pairs_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for key in range(5):
        n = 400 if key == 0 else rng.randint(0, 30)  # key 0 is a hot key
        stamps = sorted(set(rng.randint(0, 40 * 86400) for _ in range(n)))
        rows += [(key, s) for s in stamps]
    df = spark.createDataFrame(rows, "k int, s long").select("k", F.timestamp_seconds("s").alias("t"))
    got = sorted((r.k, r.prev, r.next) for r in consecutive_pairs(df, "k", "t", bucket_seconds=86400).collect())
    expected = []
    by_key = {}
    for k, s in rows:
        by_key.setdefault(k, []).append(s)
    for k, stamps in by_key.items():
        stamps.sort()
        for a, b in zip(stamps, stamps[1:]):
            expected.append((k, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=a),
                             dt.datetime(1970, 1, 1) + dt.timedelta(seconds=b)))
    assert got == sorted(expected)


def test_quarantine_reasons(spark, tmp_path):
    rows = [
        ("ok.json", T0, doc("London", T0)),
        ("bad1.json", T0, "{not json"),
        ("bad2.json", T0, '{"cod":"404","message":"x"}'),
        ("bad3.json", T0, doc("London", "soon")),
        ("bad4.json", T0, json.dumps({"dt": T0, "id": 1, "name": "X", "main": {"temp": 1.0}})),
        ("bad5.json", T0, json.dumps({"dt": T0, "id": 1, "name": "X", "coord": {"lat": 1.0, "lon": 2.0}, "main": {}})),
        ("bad6.json", T0, json.dumps({"dt": T0, "id": 1, "name": " \t", "coord": {"lat": 1.0, "lon": 2.0},
                                      "main": {"temp": 3.0}})),
    ]
    got = dict(W.weather_file_checks(raw_rows(spark, rows)).select("file_name", "reason").collect())
    assert got == {"ok.json": None, "bad1.json": "unparsable", "bad2.json": "no_observation", "bad3.json": "bad_dt",
                   "bad4.json": "no_coord", "bad5.json": "no_main", "bad6.json": "no_name"}


def test_field_types(spark):
    bodies = ['{"dt":"12","name":null,"coord":{"lat":1},"main":{"temp":2.5,"humidity":3},"clouds":[],"weather":{}}',
              '{"dt":1} and more', '{"dt":1']
    got = dict(W.field_types(spark.createDataFrame(list(enumerate(bodies)), "file_name int, body string")).collect())
    assert got == {"dt": "string", "name": "null", "coord.lat": "integer", "main.temp": "decimal",
                   "main.humidity": "integer", "clouds.all": "absent", "weather": "object"}


def test_only_whole_single_objects_count(spark):
    # Made-up damage: one document cut at every length, and texts around it.
    whole = doc("London", T0)
    bodies = [whole[:k] for k in range(len(whole))] + [whole + whole, whole + "," + whole, whole + " x", "[" + whole + "]", "x" + whole]
    rows = [(f"{k}.json", T0, body) for k, body in enumerate(bodies)]
    broken = raw_rows(spark, rows)
    assert clean_weather(broken.select("file_name", "body")).count() == 0
    assert {r.reason for r in W.weather_file_checks(broken).collect()} == {"unparsable"}
    assert W.field_types(broken).count() == 0
    assert clean_weather(raw_rows(spark, [("a.json", T0, f"\n {whole}\t")]).select("file_name", "body")).first().name == "London"


def test_values_of_other_json_types_are_null(spark):
    body = ('{"id":1,"id":2,"name":5,"coord":{"lat":"NaN","lon":1},"main":{"temp":"1.5","temp_min":"Infinity"},'
            '"weather":[{"main":3,"description":"rain"},null]}')
    row = clean_weather(spark.createDataFrame([("a", body)], "file_name string, body string")).first()
    assert (row.id, row.name, row.coord.lat, row.coord.lon, row.main.temp, row.main.temp_min) == (2, None, None, 1.0, None, None)
    assert row.weather[0].main is None and row.weather[0].description == "rain" and row.weather[1] is None


def test_trailing_sums_match_brute_force(spark):
    from cityscope.operators.sequence import trailing_sums

    rng = random.Random(4)
    rows = [(rng.choice("ab"), rng.randint(0, 5 * 86400), float(rng.randint(0, 9))) for _ in range(600)]
    rows += [("a", 86400 - 1, 1.0), ("a", 86400, 2.0), ("a", 86400 + 899, 4.0)]  # around a day boundary
    df = spark.createDataFrame(rows, "k string, s long, v double").select(
        "k", F.timestamp_seconds("s").alias("t"), "v")
    got = sorted((r.k, r.t, r.v, r.v_sum) for r in trailing_sums(df, "k", "t", ["v"], 900).collect())
    expected = []
    for k, s, v in rows:
        total = sum(v2 for k2, s2, v2 in rows if k2 == k and s - 900 < s2 <= s)
        expected.append((k, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s), v, total))
    assert got == sorted(expected)


def test_only_one_whole_object_counts_as_a_document(spark):
    # Made-up bodies, most of them deliberately broken.
    good = ['{"id":5}', ' \n{"id":5,"coord":{"lat":1.5,"lon":2}}\t', '{"id":5,"name":"]}"}']
    bad = ['{"id":5}]}', "{'id': 5}", '{"id":5', '{"id":5}{"id":6}', '{"id":5},{"id":6}', '[{"id":5}]', '', '5', '{"id":5}],"x":[0', '{id:5}', '{"id":5} x', None]
    bodies = spark.createDataFrame([(str(k), b) for k, b in enumerate(good + bad)], "file_name string, body string")
    found = {int(r.file_name): r for r in parse_weather(bodies).collect()}
    assert all(found[k].id == 5 for k in range(len(good)))
    assert all(value is None for k in range(len(good), len(found)) for value in found[k][1:])
