"""Day-wise loads, heatwaves and temperature forecasts on small made-up rows."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from cityscope.plans.forecast import next_day_temperature
from cityscope.plans.heatwaves import heatwaves
from cityscope.sinks.parts import read_parts, replace_parts
from tests.helpers import doc, raw_rows

SCHEMA = "value int, day date"
DAY = dt.date(2024, 1, 1)


def _day(k):
    return DAY + dt.timedelta(days=k)


def test_parts_are_replaced_as_a_whole(spark, scratch):
    path, expected, draw = f"{scratch}/table", {}, random.Random(3)
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    listed = lambda days: spark.createDataFrame([(_day(k),) for k in days], "day date")
    assert read_parts(spark, path, SCHEMA, "day").count() == 0
    for _ in range(5):
        days = draw.sample(range(6), 3)
        new = {k: [draw.randint(0, 3) for _ in range(draw.randint(0, 4))] for k in days}
        replace_parts(frame([(v, _day(k)) for k in days for v in new[k]]), listed(days), path, "day")
        expected |= new
        got = sorted((r.day, r.value) for r in read_parts(spark, path, SCHEMA, "day").collect())
        assert got == sorted((_day(k), v) for k, values in expected.items() for v in values)
    # A run that fails, before or after its rows are written, changes nothing.
    with pytest.raises(Exception):
        replace_parts(frame([(1, _day(0))]).withColumn("value", F.raise_error(F.lit("stop")).cast("int")), listed([0]), path, "day")
    with pytest.raises(ValueError):
        replace_parts(frame([(1, _day(9))]), listed([0]), path, "day")
    assert sorted((r.day, r.value) for r in read_parts(spark, path, SCHEMA, "day").collect()) == got


def test_heatwaves_are_runs_of_days(spark):
    draw = random.Random(4)
    hot = {(area, k): 304.0 + draw.random() for area in (1, 2, None) for k in range(60) if draw.random() < 0.7}
    expected = set()
    for area, k in hot:
        if (area, k - 1) not in hot:
            end = next(e for e in range(k, 99) if (area, e + 1) not in hot)
            if end - k >= 2:
                expected.add((area, _day(k), _day(end), end - k + 1, max(hot[area, x] for x in range(k, end + 1))))
    rows = spark.createDataFrame([(area, _day(k), temp) for (area, k), temp in hot.items()], "osm_id long, day date, peak_temp double")
    assert {tuple(r) for r in heatwaves(rows).select("osm_id", "first_day", "last_day", "days", "peak_temp").collect()} == expected


def _weather(spark, folder, days, later=0.0):
    """Made-up readings of three cities with a season and noise; ``later`` warms the last 20 days."""
    draw, rows = random.Random(6), []
    for k in range(days):
        for city in range(3):
            temp = 280 + 3 * city - 9 * math.cos(2 * math.pi * k / 365.25) + draw.gauss(0, 3) + (later if k >= days - 20 else 0)
            second = int(dt.datetime(2023, 6, 1, 12, tzinfo=dt.timezone.utc).timestamp()) + 86400 * k
            rows.append((f"c{city}_{k}.json", second, doc(f"City {city}", second, temp=temp, cid=city)))
    raw_rows(spark, rows).write.parquet(f"{folder}/weather_raw.parquet")
    return folder


def test_forecast_beats_yesterday_and_never_looks_ahead(spark, scratch):
    first = dt.date(2025, 1, 1)
    plain = next_day_temperature(spark, _weather(spark, f"{scratch}/a", 700), f"{scratch}/out", first).toPandas()
    errors = spark.read.parquet(f"{scratch}/out/errors").first()
    assert errors.days == len(plain) == 3 * (700 - 580) and errors.forecast_error < 0.8 * errors.previous_error
    warmer = next_day_temperature(spark, _weather(spark, f"{scratch}/b", 700, later=30.0), f"{scratch}/out2", first).toPandas()
    both = plain.merge(warmer, on=["id", "day"])
    before = both[both.day <= dt.date(2023, 6, 1) + dt.timedelta(days=680)]
    assert len(before) == 3 * 101 and (before.forecast_x - before.forecast_y).abs().max() < 1e-6


def test_forecast_without_a_past_is_the_last_mean(spark, scratch):
    few = next_day_temperature(spark, _weather(spark, scratch, 5), f"{scratch}/out", dt.date(2023, 6, 1)).toPandas()
    assert len(few) == 12 and few.forecast.notna().all()
