import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from cityscope.operators.clean import with_year
from cityscope.operators.joins import cell_density, grid_join, grid_pair_counts

T25 = int(dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc).timestamp())


def test_pair_counts_equal_join_then_density(spark):
    rng = random.Random(2)
    a = spark.createDataFrame([(rng.uniform(0, 0.05), rng.uniform(0, 0.05)) for _ in range(300)], "lat double, lon double")
    b = spark.createDataFrame([(rng.uniform(0, 0.05), rng.uniform(0, 0.05)) for _ in range(200)] + [(None, 0.01)],
                              "lat double, lon double")
    fast = {(r.lat_round, r.lon_round): r.pairs for r in grid_pair_counts(a, b).collect()}
    slow = {(r.lat_round, r.lon_round): r.geo_density for r in cell_density(grid_join(a, b)).collect()}
    assert fast == slow and sum(fast.values()) > 0


def test_with_year_types(spark):
    df = spark.createDataFrame([(T25, "x")], "dt bigint, s string")
    assert with_year(df).first().year == 2025
    assert with_year(df.select(F.timestamp_seconds("dt").alias("dt"))).first().year == 2025
    with pytest.raises(TypeError):
        with_year(df, "s")
