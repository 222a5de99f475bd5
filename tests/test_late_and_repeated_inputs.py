"""Inputs that land late, are missing, nest or are written again."""

import os
import time

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cityscope.functions.rings import assemble_polygons
from cityscope.plans.composite import uvi_composite_index
from cityscope.sinks.tables import write_partitioned
from cityscope.streaming.weather import ingest_weather_incremental
from tests.helpers import doc


def _land(folder, name, age_days):
    path = os.path.join(folder, name)
    with open(path, "w") as file:
        file.write(doc("London", 1_600_000_000))  # made-up reading
    os.utime(path, (time.time() - age_days * 86400,) * 2)


def test_old_files_are_taken_once(spark, scratch):
    src, dst, log = (os.path.join(scratch, x) for x in ("src", "dst", "log"))
    os.makedirs(src)
    _land(src, "new.json", 0)
    ingest_weather_incremental(spark, src, dst, log)
    _land(src, "old.json", 40)
    ingest_weather_incremental(spark, src, dst, log)
    ingest_weather_incremental(spark, src, dst, log)
    assert sorted(r.file_name for r in spark.read.parquet(dst).collect()) == ["new.json", "old.json"]


def test_holes_go_to_the_smallest_ring_around_them():
    square = lambda low, high: np.array([[low, low], [high, low], [high, high], [low, high], [low, low]], dtype=float)
    mainland, island = assemble_polygons([square(0, 100), square(40, 60)], [square(30, 70), square(45, 55)])
    assert len(mainland) == len(island) == 2 and mainland[1][0][0] == 30 and island[1][0][0] == 45


def test_composite_index_without_any_table(spark, scratch):
    assert uvi_composite_index(spark, scratch).count() == 0


def test_partitioned_write_keeps_all_rows_of_a_frequent_key(spark, scratch):
    rows = spark.range(10_000).select("id", F.lit("LON").alias("region_code"), F.when(F.col("id") == 0, 2020).otherwise(2021).alias("year"))
    assert spark.read.parquet(write_partitioned(rows, os.path.join(scratch, "out"))).groupBy("year").count().count() == 2
