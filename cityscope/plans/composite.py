"""Composite index and its publication.

``uvi_score = 0.4*temp_anomaly + 0.3*(population_density/1000.0)
+ 0.2*infra_exposure + 0.1*flood_risk``, each NULL taken as 0, for every
reading; unknown cities get region ``UNK``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityscope.functions import region_code, utc_date, utc_year, weighted_score
from cityscope.operators.clean import clean_census, clean_weather, drop_if_present, rename_if_present, with_constants
from cityscope.operators.joins import join_optional, join_small
from cityscope.operators.quality import score_summary
from cityscope.plans.areas import region_population_density
from cityscope.plans.census import flood_risk_resolved
from cityscope.plans.inputs import CLEAN_CENSUS_SQL, CLEAN_WEATHER_ROWS_SQL, flat_readings
from cityscope.plans.weather import with_anomaly
from cityscope.session import fresh_dir
from cityscope.sinks.parts import read_parts, replace_parts
from cityscope.sinks.tables import load_table, register_table, write_overwrite
from cityscope.sources.files import read_or_empty
from cityscope.tables import materialize, read_table, spread, table_path

# Region and year every geo row is stamped with, and its exposure.
GEO_STAMP = {"region": "LON", "year": 2025, "infra_exposure": 1.0}

COMPOSITE_TERMS = (("temp_anomaly", 0.4), ("density_k", 0.3), ("infra_exposure", 0.2), ("flood_risk", 0.1))

CENSUS_RAW_SCHEMA = "region_code string, year string, population string, source_file string"
FLOOD_SCHEMA = "region_code string, flood_year int, flood_risk double"
AREAS_SCHEMA = ("osm_id bigint, name string, admin_level string, boundary string, other_tags string, "
                "srid int, geometry binary")


def demographics(census: DataFrame) -> DataFrame:
    """``(region, year, population_density)`` from census rows; ``pop_year`` may stand for ``year``.

    An existing ``population_density`` is used as it is; without one the head count takes its place.
    """
    if "population_density" in census.columns:
        census = drop_if_present(census, ["population"])
    named = rename_if_present(census, {"region_code": "region", "pop_year": "year", "population": "population_density"})
    return named.filter(F.col("year").isNotNull()).select("region", "year", "population_density")


def uvi_composite(weather: DataFrame, census: DataFrame, areas: DataFrame, flood: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The composite index from clean weather rows, clean census rows, admin areas and flood rows.

    ``keep`` names columns of the weather rows to carry along.

    Each dimension is small (census and flood are per region-year, the geo
    rows are the admin areas), so each left join broadcasts it after a size
    check; the readings are never shuffled. A reading matching several rows
    of a dimension repeats once per match.
    """
    facts = weather.select(region_code("name", default="UNK").alias("region"),
                           utc_year("dt").alias("year"), F.col("dt").alias("timestamp"),
                           F.lit(0.0).alias("temp_anomaly"), *keep)
    density = demographics(census)
    geo = with_constants(areas.select(), GEO_STAMP)
    out = join_small(facts, density, ["region", "year"], "left")
    flood_rows = flood.select(F.col("region_code").alias("region"), F.col("flood_year").alias("year"), "flood_risk")
    out = join_optional(out, flood_rows, ["region", "year"], {"flood_risk": 0.0})
    out = join_small(out, geo, ["region", "year"], "left")  # last, as it repeats readings
    out = out.withColumn("density_k", F.col("population_density") / F.lit(1000.0))
    score = weighted_score([(F.col(c), w) for c, w in COMPOSITE_TERMS], nulls_as_zero=True)
    return project_scores(out.withColumn("uvi_score", score), keep=keep)


def project_scores(df: DataFrame, region: str = "region", time: str = "timestamp",
                   score: str = "uvi_score", keep: tuple[str, ...] = ()) -> DataFrame:
    """The published columns: ``region``, ``timestamp`` (a timestamp) and ``uvi_score`` (a double)."""
    return df.select(F.col(region).alias("region"), F.col(time).cast("timestamp").alias("timestamp"),
                     F.col(score).cast("double").alias("uvi_score"), *keep)


def _dimensions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean census rows, admin areas and flood rows; a missing table counts as empty."""
    return (clean_census(read_or_empty(spark, table_path(root, "census_raw"), CENSUS_RAW_SCHEMA)),
            read_or_empty(spark, table_path(root, "admin_areas"), AREAS_SCHEMA),
            read_or_empty(spark, table_path(root, "flood_zones"), FLOOD_SCHEMA))


def uvi_composite_index(spark: SparkSession, root: str) -> DataFrame:
    """Composite index over the raw tables in ``root``; a missing table counts as empty."""
    landed = read_or_empty(spark, table_path(root, "weather_raw"), "file_name string, body string")
    weather = clean_weather(spread(landed.select("file_name", "body")), keep=("file_name",))
    return uvi_composite(weather, *_dimensions(spark, root))


def measured_composite(readings: DataFrame, density: DataFrame, flood: DataFrame) -> DataFrame:
    """The composite index and its terms for stored readings (``id``, ``dt``, ``name``, ``temp``), one row each.

    Temperature anomalies are measured against each city's monthly means.
    ``density`` and ``flood`` have at most one row per region and year.
    """
    stamp = (F.col("region") == GEO_STAMP["region"]) & (F.col("year") == GEO_STAMP["year"])
    out = with_anomaly(readings).select("id", "dt", region_code("name", default="UNK").alias("region"), utc_year("dt").alias("year"),
                                        F.col("anomaly").alias("temp_anomaly"))
    out = join_small(out, demographics(density), ["region", "year"], "left")
    out = join_optional(out, flood.select(F.col("region_code").alias("region"), "year", "flood_risk"), ["region", "year"], {"flood_risk": 0.0})
    out = out.withColumns({"density_k": F.col("population_density") / F.lit(1000.0),
                           "infra_exposure": F.when(stamp, F.lit(GEO_STAMP["infra_exposure"]))})
    score = weighted_score([(F.col(c), w) for c, w in COMPOSITE_TERMS], nulls_as_zero=True)
    return out.select("id", "dt", "region", "temp_anomaly", "population_density", "infra_exposure", "flood_risk", score.alias("uvi_score"))


def uvi_composite_measured(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the composite index on measured anomalies and densities as Parquet, and read it back."""
    readings = materialize(flat_readings(spark, root).select("id", "dt", "name", "temp"), "composite_readings")
    rows = measured_composite(readings, region_population_density(spark, root), flood_risk_resolved(spark, root))
    return spark.read.parquet(write_overwrite(rows, path or fresh_dir(spark, "uvi_measured")))


WAREHOUSE_SCHEMA = "region string, timestamp timestamp, uvi_score double"


def publish_scores(spark: SparkSession, scores: DataFrame, path: str, table: str, warehouse: str,
                   warehouse_path: str) -> DataFrame:
    """Write the snapshot, register it, append it to the warehouse table and summarise it.

    The warehouse load matches columns by position. The summary reads the
    snapshot just written, not the upstream plan.
    """
    write_overwrite(scores, path)
    register_table(spark, table, path, partitioned=False)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {warehouse} ({WAREHOUSE_SCHEMA}) USING parquet "
              f"LOCATION '{warehouse_path}'")
    snapshot = spark.table(table)
    load_table(spark, snapshot, warehouse)
    return score_summary(snapshot, "uvi_score")


def publish_composite_scores(spark: SparkSession, root: str, path: str | None = None, warehouse_path: str | None = None) -> DataFrame:
    """Publish the composite index and return the post-load summary.

    The snapshot and the warehouse table are kept at the given paths; without them they last as long as the process.
    """
    return publish_scores(spark, uvi_composite_index(spark, root), path or fresh_dir(spark, "uvi_composite"),
                          "uvi_composite", "warehouse_uvi", warehouse_path or fresh_dir(spark, "warehouse_uvi"))


LOADED_SCHEMA = f"{WAREHOUSE_SCHEMA}, load_day date"


def load_scores(spark: SparkSession, root: str, path: str, first: date, last: date) -> None:
    """Score the documents fetched from ``first`` to ``last`` (UTC, both included) into the warehouse table at ``path``.

    The rows of these days are replaced as a whole, so days can be loaded in any order and again.
    """
    fetched = F.col("fetched_at")
    landed = read_table(spark, root, "weather_raw").filter(
        (fetched >= F.lit(f"{first} 00:00:00Z").cast("timestamp")) & (fetched < F.lit(f"{last + timedelta(days=1)} 00:00:00Z").cast("timestamp")))
    weather = clean_weather(spread(landed.select("file_name", "body", utc_date("fetched_at").alias("load_day"))), keep=("file_name", "load_day"))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("load_day"))
    replace_parts(uvi_composite(weather, *_dimensions(spark, root), keep=("load_day",)), days, path, "load_day")


def daily_score_loads(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Backfill the warehouse table of scores, a run for each year, load the newest day again, and summarise each day."""
    path = path or fresh_dir(spark, "score_loads")
    day = utc_date("fetched_at")
    first, last = read_table(spark, root, "weather_raw").agg(F.min(day), F.max(day)).first()
    if first is not None:
        for year in range(first.year, last.year + 1):
            load_scores(spark, root, path, max(first, date(year, 1, 1)), min(last, date(year, 12, 31)))
        load_scores(spark, root, path, last, last)
    return (read_parts(spark, path, LOADED_SCHEMA, "load_day").groupBy("load_day")
            .agg(F.count(F.lit(1)).alias("row_count"), F.min("uvi_score").alias("min_score"), F.max("uvi_score").alias("max_score")))


# Reference SQL (DuckDB) of the composite index over the raw tables.
UVI_COMPOSITE_INDEX_SQL = f"""
WITH w AS (
  SELECT CASE name WHEN 'London' THEN 'LON' WHEN 'Manchester' THEN 'MAN' WHEN 'Birmingham' THEN 'BIR' ELSE 'UNK' END
           AS region, CAST(year(dt) AS INTEGER) AS year, dt
  FROM ({CLEAN_WEATHER_ROWS_SQL})),
c AS (SELECT region_code AS region, year, population AS population_density FROM ({CLEAN_CENSUS_SQL})
      WHERE year IS NOT NULL),
g AS (SELECT 'LON' AS region, 2025 AS year, 1.0::DOUBLE AS infra_exposure FROM admin_areas),
f AS (SELECT region_code AS region, flood_year AS year, flood_risk FROM flood_zones)
SELECT w.region, w.dt AS timestamp,
       0.0 * 0.4::DOUBLE + coalesce(c.population_density / 1000.0::DOUBLE, 0.0) * 0.3::DOUBLE
       + coalesce(g.infra_exposure, 0.0) * 0.2::DOUBLE + coalesce(f.flood_risk, 0.0) * 0.1::DOUBLE AS uvi_score
FROM w LEFT JOIN c ON c.region = w.region AND c.year = w.year
       LEFT JOIN g ON g.region = w.region AND g.year = w.year
       LEFT JOIN f ON f.region = w.region AND f.year = w.year
"""

PUBLISH_COMPOSITE_SCORES_SQL = f"""
SELECT count(*) AS row_count, min(uvi_score) AS min_score, max(uvi_score) AS max_score
FROM ({UVI_COMPOSITE_INDEX_SQL})
"""
