import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from cityscope.functions import stored_tag
from cityscope.plans.composite import demographics, measured_composite, uvi_composite_measured
from cityscope.plans.weather import dedupe_weather_readings


def square(low, high):
    return np.array([[low, low], [high, low], [high, high], [low, high], [low, low]], dtype=float)


def test_stored_tag_ignores_keys_inside_values(spark):
    rows = [(r'"note"=>"a,\"k\"=>\"no\"","k"=>"yes"',), ('"kk"=>"no"',), ('"k"=>""',), (None,)]
    found = spark.createDataFrame(rows, "tags string").select(stored_tag("tags", "k").alias("v")).collect()
    assert [r.v for r in found] == ["yes", None, "", None]


def test_measured_terms_and_score(spark):
    day = dt.datetime(2025, 5, 1)
    readings = spark.createDataFrame([(1, day, "London", 280.0), (1, day + dt.timedelta(days=1), "London", 284.0),
                                      (2, day, "Elsewhere", None)], "id long, dt timestamp, name string, temp double")
    density = spark.createDataFrame([("LON", 2025, 7, 5000.0)], "region_code string, pop_year int, population int, population_density double")
    flood = spark.createDataFrame([("LON", 2025, 0.5)], "region_code string, year int, flood_risk double")
    rows = measured_composite(readings, density, flood).orderBy("id", "dt").collect()
    assert [r.temp_anomaly for r in rows] == [-2.0, 2.0, None]
    assert math.isclose(rows[0].uvi_score, -0.8 + 1.5 + 0.2 + 0.05) and rows[2].uvi_score == 0.0 and rows[2].region == "UNK"
    assert {r.flood_risk for r in measured_composite(readings, density, flood.limit(0)).collect()} == {0.0}


def test_demographics_take_head_counts_without_a_density(spark):
    rows = spark.createDataFrame([("LON", 2021, 9), ("LON", None, 9)], "region_code string, year int, population int")
    assert demographics(rows).collect() == [("LON", 2021, 9)]


def test_every_reading_has_one_row(spark, data_dir):
    tables = f"{data_dir}/odd"
    rows = uvi_composite_measured(spark, tables)
    assert rows.count() == dedupe_weather_readings(spark, tables).count() == rows.select("id", "dt").distinct().count()
    assert rows.filter(F.col("uvi_score").isNull()).isEmpty()
