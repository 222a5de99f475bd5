import datetime as dt

from pyspark.sql import functions as F

from cityscope.functions import (epoch_to_timestamp, first_condition, parse_int_text, region_code,
                                 snap_to_grid, tags_to_json, utc_date, utc_hour, weighted_score)


def test_parse_int_text(spark):
    cases = [("12.7", 12), ("2021.0", 2021), (" 2021", 2021), ("\t42 ", 42), ("-3.9", -3), ("+5", 5),
             ("1,200", None), ("1e3", None), ("n/a", None), ("-", None), ("", None), ("   ", None),
             (None, None), ("99999999999", None), ("12.", 12), (".5", 0), ("007", 7), ("2147483647", 2147483647),
             ("2147483648", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_int_text("t")).collect()]
    assert got == [e for _, e in cases]


def test_epoch_to_timestamp_range(spark):
    df = spark.createDataFrame([(0,), (1577856525,), (-1,), (253402300799,), (253402300800,),
                                (1577856525000,), (None,)], "s bigint")
    got = [r[0] for r in df.select(epoch_to_timestamp("s")).collect()]
    assert got[0] == dt.datetime(1970, 1, 1)
    assert got[1] == dt.datetime(2020, 1, 1, 5, 28, 45)
    assert got[2] is None and got[4] is None and got[5] is None and got[6] is None
    assert got[3] == dt.datetime(9999, 12, 31, 23, 59, 59)


def test_snap_to_grid_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.285,), (-0.125,), (-0.001,), (51.505,), (None,)], "v double")
    got = [r[0] for r in df.select(snap_to_grid("v")).collect()]
    assert got[:4] == [0.29, -0.13, 0.0, 51.51]
    assert str(got[2]) == "0.0"
    assert got[4] is None


def test_region_code_is_exact(spark):
    df = spark.createDataFrame([("London",), ("london",), (" London ",), ("Leeds",), (None,), ("Birmingham",)],
                               "name string")
    assert [r[0] for r in df.select(region_code("name")).collect()] == ["LON", None, None, None, None, "BIR"]
    assert [r[0] for r in df.select(region_code("name", default="UNK")).collect()] == [
        "LON", "UNK", "UNK", "UNK", "UNK", "BIR"]


def test_first_condition_and_tags(spark):
    df = spark.createDataFrame(
        [([("Rain", "light")], {"a": "b"}), ([], {}), (None, None)],
        "w array<struct<main:string,description:string>>, t map<string,string>")
    rows = df.select(first_condition("w", "main"), tags_to_json("t")).collect()
    assert [tuple(r) for r in rows] == [("Rain", '{"a":"b"}'), (None, "{}"), (None, "{}")]


def test_weighted_score_null_rules(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 3.0)], "a double, b double")
    strict = weighted_score([("a", 2.0), ("b", 10.0)])
    lenient = weighted_score([("a", 2.0), ("b", 10.0)], nulls_as_zero=True)
    assert [tuple(r) for r in df.select(strict, lenient).collect()] == [(None, 2.0), (34.0, 34.0)]


def test_utc_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1577836800 + 3600 * 3 + 59,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        day, hour = df.select(utc_date("t"), F.unix_seconds(utc_hour("t"))).first()
        assert day == dt.date(2020, 1, 1)
        assert hour == 1577836800 + 3600 * 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
