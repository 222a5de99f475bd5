import os

from pyspark.sql import functions as F

from cityscope.operators.align import bounds_of, distinct_regions, year_bounds
from cityscope.operators.clean import (drop_if_present, limit_rows, map_region, rename_if_present, require_columns,
                                       with_constants)
from cityscope.operators.joins import copartition, enrich_left, join_optional
from cityscope.operators.quality import row_counts, score_summary, year_coverage


def test_column_operators(spark):
    df = spark.createDataFrame([(1, "London", 2.0, 2020), (2, None, float("nan"), 2021), (3, "Leeds", None, None)],
                               "id bigint, name string, population double, pop_year int")
    assert [r.id for r in require_columns(df, ["population"]).collect()] == [1]
    renamed = rename_if_present(df, {"pop_year": "year", "population": "population_density", "missing": "x"})
    assert renamed.columns == ["id", "name", "population_density", "year"]
    kept = rename_if_present(df.withColumn("population_density", F.lit(0.0)), {"population": "population_density"})
    assert "population" in kept.columns
    assert drop_if_present(df, ["id", "name", "absent"]).columns == ["population", "pop_year"]
    stamped = with_constants(df, {"year": 2025, "temp_anomaly": 0.0})
    assert {r.year for r in stamped.collect()} == {2025}
    assert with_constants(renamed, {"year": 1}, overwrite=False).first().year == 2020
    assert [r.region_code for r in map_region(df, default="UNK").orderBy("id").collect()] == ["LON", "UNK", "UNK"]
    assert [r.id for r in limit_rows(df, 2, ["id"]).collect()] == [1, 2]


def test_join_operators(spark):
    facts = spark.createDataFrame([("LON", 2025), ("MAN", 2025), (None, 2025)], "region_code string, year int")
    demo = spark.createDataFrame([("LON", 2025, 10)], "region_code string, year int, population int")
    flood = spark.createDataFrame([("MAN", 2025, 0.5)], "region_code string, year int, flood_risk double")
    out = enrich_left(facts, [demo, flood], ["region_code", "year"]).collect()
    assert sorted((r.region_code or "", r.population, r.flood_risk) for r in out) == [
        ("", None, None), ("LON", 10, None), ("MAN", None, 0.5)]
    empty = spark.createDataFrame([], "region_code string, year int, flood_risk double")
    assert {r.flood_risk for r in join_optional(facts, empty, ["region_code", "year"], {"flood_risk": 0.0}).collect()} == {0.0}
    parts = copartition([facts, demo], ["region_code", "year"], 4)
    assert [p.rdd.getNumPartitions() for p in parts] == [4, 4] and parts[0].count() == 3


def test_aggregate_operators(spark):
    df = spark.createDataFrame([("LON", 2021, 1.0), ("LON", 2020, 3.0), ("MAN", 2021, None)],
                               "region_code string, year int, uvi double")
    assert [tuple(r) for r in year_coverage(df).collect()] == [(2020, 1), (2021, 2)]
    assert tuple(score_summary(df, "uvi").first()) == (3, 1.0, 3.0)
    assert dict(map(tuple, row_counts({"a": df, "b": df.limit(1)}).collect())) == {"a": 3, "b": 1}
    assert sorted(r.region_code for r in distinct_regions(df).collect()) == ["LON", "MAN"]
    assert bounds_of(year_bounds(df)) == (2020, 2021)
    assert bounds_of(year_bounds(df.filter("false"))) is None
