"""Yearly index: each reading of a known city scored with its region's census
population, carried forward across years, once per matching admin area.

``uvi = population*0.0001 + temp*0.001 - humidity*0.0005 + clouds*0.0002``,
NULL when any term is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityscope.functions import weighted_score
from cityscope.operators.align import bounds_of, densify_years, distinct_regions, year_bounds
from cityscope.operators.clean import census_counts
from cityscope.operators.joins import join_region_year
from cityscope.plans.inputs import (CLEAN_CENSUS_SQL, CLEAN_WEATHER_ROWS_SQL, census_rows, clean_weather_rows,
                                    mapped_areas, mapped_readings)
from cityscope.operators.quality import expect_between, expect_column, expect_not_null, profile, row_counts, validate
from cityscope.session import fresh_dir
from cityscope.sinks.tables import export_query_csv, register_table, write_partitioned
from cityscope.tables import materialize, read_table

# Into so many parts the readings of a region and year are split, so that several tasks share a frequent one.
READING_PARTS = 8

# Weights of the yearly index terms, in the order they are added.
YEARLY_WEIGHTS = (("population", 0.0001), ("temp", 0.001), ("humidity", -0.0005), ("clouds", 0.0002))

YEARLY_COLUMNS = ["region_code", "year", "id", "dt", "osm_id", "population", "temp", "humidity", "clouds", "uvi"]


def yearly_spine(readings: DataFrame, census: DataFrame, seed_from_history: bool = False) -> DataFrame:
    """Census regions x reading years, population filled forward (see ``densify_years``)."""
    return densify_years(census_counts(census), distinct_regions(census), bounds_of(year_bounds(readings)),
                         seed_from_history=seed_from_history)


def scored_readings(weather: DataFrame, census: DataFrame, areas: DataFrame, seed_from_history: bool = False) -> DataFrame:
    """Readings with their region's population and ``uvi``, once per row of ``areas`` (``region_code`` and any others)."""
    # The mapped readings feed both the year bounds and the join; writing
    # their few columns once is cheaper than parsing the documents twice.
    r = materialize(mapped_readings(weather), "mapped_readings")
    spine = yearly_spine(r, census, seed_from_history).select("region_code", "year", "population")
    uvi = weighted_score([(F.col(c), w) for c, w in YEARLY_WEIGHTS])
    # Clustered here, as the areas multiply the rows: shuffling the index itself would take far more.
    # The number of partitions is given, or Spark would merge these small ones into a single task.
    tasks = int(r.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = r.repartition(tasks, "region_code", "year", F.pmod(F.xxhash64("id", "dt"), F.lit(READING_PARTS)))
    return join_region_year(clustered, spine, areas).withColumn("uvi", uvi)


def uvi_yearly(weather: DataFrame, census: DataFrame, areas: DataFrame,
               seed_from_history: bool = False) -> DataFrame:
    """The yearly index from clean weather rows, clean census rows and admin areas, clustered by region and year."""
    return scored_readings(weather, census, mapped_areas(areas), seed_from_history).select(YEARLY_COLUMNS)


def uvi_yearly_index(spark: SparkSession, root: str) -> DataFrame:
    """Yearly index over the raw tables in ``root``."""
    return uvi_yearly(clean_weather_rows(spark, root), census_rows(spark, root),
                      read_table(spark, root, "admin_areas"))


def uvi_yearly_seeded(spark: SparkSession, root: str) -> DataFrame:
    """Yearly index whose fill is seeded by census years before the first reading year."""
    return uvi_yearly(clean_weather_rows(spark, root), census_rows(spark, root),
                      read_table(spark, root, "admin_areas"), seed_from_history=True)


def yearly_census_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Spine rows per year, sorted by year: how many regions each year aligns."""
    spine = yearly_spine(mapped_readings(clean_weather_rows(spark, root)), census_rows(spark, root))
    return spine.groupBy("year").agg(F.count(F.lit(1)).alias("rows")).orderBy("year")


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts at each stage of the yearly index job, for comparing runs."""
    raw = read_table(spark, root, "weather_raw")
    weather = clean_weather_rows(spark, root)
    census = census_rows(spark, root)
    areas = read_table(spark, root, "admin_areas")
    return row_counts({
        "weather_raw": raw,
        "weather_clean": weather,
        "readings_mapped": mapped_readings(weather),
        "census_clean": census,
        "areas_mapped": mapped_areas(areas),
        "yearly_index": uvi_yearly(weather, census, areas),
    })


# The six data-quality rules of the yearly index.
YEARLY_EXPECTATIONS = [
    expect_column("region_code"),
    expect_column("year"),
    expect_not_null("population"),
    expect_between("population", 1000, 20_000_000),
    expect_not_null("uvi"),
    expect_between("uvi", 0, 5000),
]


def validate_yearly_index(spark: SparkSession, root: str, fail: bool = False) -> DataFrame:
    """The six expectations on the yearly index, one report row per rule."""
    return validate(uvi_yearly_index(spark, root), YEARLY_EXPECTATIONS, fail=fail)


def write_yearly_index(spark: SparkSession, root: str, path: str) -> str:
    """Overwrite the curated yearly index at ``path``, partitioned by region and year."""
    return write_partitioned(uvi_yearly_index(spark, root), path, ("region_code", "year"), clustered=True)


def profile_yearly_index(spark: SparkSession, root: str, show: bool = True) -> DataFrame:
    """Schema, row count and a five-row sample of the curated yearly index as written."""
    path = write_yearly_index(spark, root, fresh_dir(spark, "uvi_yearly"))
    return profile(spark.read.parquet(path), show=show)


# The analysts' sample query on the yearly index table.
YEARLY_SAMPLE_QUERY = "SELECT region_code, year, population, uvi FROM {table} LIMIT 10"


def export_yearly_sample_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Run the sample query on the yearly index and store its rows as CSV with a header."""
    view = "uvi_yearly_sample_source"
    uvi_yearly_index(spark, root).createOrReplaceTempView(view)
    return export_query_csv(spark, YEARLY_SAMPLE_QUERY.format(table=view),
                            path or fresh_dir(spark, "uvi_yearly_sample_csv"))


def register_yearly_table(spark: SparkSession, root: str, table: str = "uvi_yearly",
                          path: str | None = None) -> DataFrame:
    """Write the yearly index, register the folder as a table and count rows per partition by name."""
    path = write_yearly_index(spark, root, path or fresh_dir(spark, "uvi_yearly"))
    register_table(spark, table, path, partitioned=True)
    return spark.table(table).groupBy("region_code", "year").agg(F.count(F.lit(1)).alias("rows"))


# Features and label of the regression on the yearly index.
REGRESSION_FEATURES = ("population", "temp", "humidity", "clouds")


def uvi_regression(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Least-squares fit of the yearly score on its features; the model is saved for scoring.

    The normal-equation solver needs one pass that sums a small feature
    matrix per task. The index repeats a reading for each area of its region; here
    it comes once and counts as often, which gives the same sums, so
    training grows with the readings and not with readings times areas.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    areas = mapped_areas(read_table(spark, root, "admin_areas")).groupBy("region_code").agg(F.count("*").cast("double").alias("areas"))
    rows = scored_readings(clean_weather_rows(spark, root), census_rows(spark, root), areas).filter(F.col("uvi").isNotNull())
    rows = rows.select(*[F.col(c).cast("double").alias(c) for c in REGRESSION_FEATURES], "uvi", "areas")
    data = VectorAssembler(inputCols=list(REGRESSION_FEATURES), outputCol="features",
                           handleInvalid="skip").transform(rows)
    model = LinearRegression(featuresCol="features", labelCol="uvi", weightCol="areas", solver="normal", regParam=0.0,
                             fitIntercept=True, standardization=False).fit(data)
    model.write().overwrite().save(model_path or fresh_dir(spark, "uvi_regression_model"))
    terms = [("intercept", float(model.intercept))] + [
        (name, float(v)) for name, v in zip(REGRESSION_FEATURES, model.coefficients.toArray())]
    return spark.createDataFrame(terms, "term string, coefficient double")


# Reference SQL (DuckDB) of the yearly index over the raw tables.
UVI_YEARLY_INDEX_SQL = f"""
WITH clean AS ({CLEAN_WEATHER_ROWS_SQL}),
r AS (
  SELECT CASE name WHEN 'London' THEN 'LON' WHEN 'Manchester' THEN 'MAN' WHEN 'Birmingham' THEN 'BIR' END AS region_code,
         CAST(year(dt) AS INTEGER) AS year, id, dt, main.temp AS temp, main.humidity AS humidity, clouds."all" AS clouds
  FROM clean),
readings AS (SELECT * FROM r WHERE region_code IS NOT NULL AND year IS NOT NULL),
census AS ({CLEAN_CENSUS_SQL}),
counts AS (SELECT region_code, year, max(population) AS population FROM census
           WHERE year IS NOT NULL AND population IS NOT NULL GROUP BY ALL),
spine AS (
  SELECT c.region_code, CAST(y.range AS INTEGER) AS year
  FROM (SELECT DISTINCT region_code FROM census) c,
       range((SELECT min(year) FROM readings), (SELECT max(year) FROM readings) + 1) y),
filled AS (
  SELECT s.region_code, s.year,
         last_value(k.population IGNORE NULLS) OVER (PARTITION BY s.region_code ORDER BY s.year
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS population
  FROM spine s LEFT JOIN counts k USING (region_code, year)),
areas AS (
  SELECT CASE name WHEN 'London' THEN 'LON' WHEN 'Manchester' THEN 'MAN' WHEN 'Birmingham' THEN 'BIR' END AS region_code,
         osm_id FROM admin_areas)
SELECT r.region_code, r.year, r.id, r.dt, a.osm_id, f.population, r.temp, r.humidity, r.clouds,
       CAST(f.population AS DOUBLE) * 1e-4 + r.temp * 1e-3 - CAST(r.humidity AS DOUBLE) * 5e-4
       + CAST(r.clouds AS DOUBLE) * 2e-4 AS uvi
FROM readings r JOIN filled f USING (region_code, year) JOIN areas a USING (region_code)
"""


def _yearly_sql(fill: str) -> str:
    return f"""
WITH clean AS ({CLEAN_WEATHER_ROWS_SQL}),
r AS (
  SELECT CASE name WHEN 'London' THEN 'LON' WHEN 'Manchester' THEN 'MAN' WHEN 'Birmingham' THEN 'BIR' END AS region_code,
         CAST(year(dt) AS INTEGER) AS year, id, dt, main.temp AS temp, main.humidity AS humidity, clouds."all" AS clouds
  FROM clean),
readings AS (SELECT * FROM r WHERE region_code IS NOT NULL AND year IS NOT NULL),
census AS ({CLEAN_CENSUS_SQL}),
counts AS (SELECT region_code, year, max(population) AS population FROM census
           WHERE year IS NOT NULL AND population IS NOT NULL GROUP BY ALL),
spine AS (
  SELECT c.region_code, CAST(y.range AS INTEGER) AS year
  FROM (SELECT DISTINCT region_code FROM census) c,
       range((SELECT min(year) FROM readings), (SELECT max(year) FROM readings) + 1) y),
filled AS ({fill}),
areas AS (
  SELECT CASE name WHEN 'London' THEN 'LON' WHEN 'Manchester' THEN 'MAN' WHEN 'Birmingham' THEN 'BIR' END AS region_code,
         osm_id FROM admin_areas)
SELECT r.region_code, r.year, r.id, r.dt, a.osm_id, f.population, r.temp, r.humidity, r.clouds,
       CAST(f.population AS DOUBLE) * 1e-4 + r.temp * 1e-3 - CAST(r.humidity AS DOUBLE) * 5e-4
       + CAST(r.clouds AS DOUBLE) * 2e-4 AS uvi
FROM readings r JOIN filled f USING (region_code, year) JOIN areas a USING (region_code)
"""


UVI_YEARLY_SEEDED_SQL = _yearly_sql("""
  SELECT s.region_code, s.year,
         (SELECT k.population FROM counts k WHERE k.region_code = s.region_code AND k.year <= s.year
          ORDER BY k.year DESC LIMIT 1) AS population
  FROM spine s""")

YEARLY_CENSUS_COVERAGE_SQL = f"""
WITH clean AS ({CLEAN_WEATHER_ROWS_SQL}),
readings AS (SELECT year(dt) AS year FROM clean
             WHERE name IN ('London', 'Manchester', 'Birmingham') AND dt IS NOT NULL),
census AS ({CLEAN_CENSUS_SQL})
SELECT CAST(y.range AS INTEGER) AS year, count(*) AS rows
FROM (SELECT DISTINCT region_code FROM census) c,
     range((SELECT min(year) FROM readings), (SELECT max(year) FROM readings) + 1) y
GROUP BY ALL ORDER BY year
"""

VALIDATE_YEARLY_INDEX_SQL = f"""
WITH t AS ({UVI_YEARLY_INDEX_SQL}),
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE population IS NULL) AS pop_null,
             count(*) FILTER (WHERE population NOT BETWEEN 1000 AND 20000000) AS pop_out,
             count(*) FILTER (WHERE uvi IS NULL) AS uvi_null,
             count(*) FILTER (WHERE uvi NOT BETWEEN 0 AND 5000) AS uvi_out FROM t)
SELECT e, c, u = 0 AS success, n AS element_count, u AS unexpected_count FROM s,
  (VALUES ('expect_column_to_exist', 'region_code', 0), ('expect_column_to_exist', 'year', 1),
          ('expect_column_values_to_not_be_null', 'population', 2),
          ('expect_column_values_to_be_between', 'population', 3),
          ('expect_column_values_to_not_be_null', 'uvi', 4),
          ('expect_column_values_to_be_between', 'uvi', 5)) AS rules(e, c, k),
  LATERAL (SELECT CAST([0, 0, pop_null, pop_out, uvi_null, uvi_out][k + 1] AS BIGINT) AS u)
"""

STAGE_ROW_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_WEATHER_ROWS_SQL})
SELECT 'weather_raw' AS stage, count(*) AS rows FROM weather_raw
UNION ALL SELECT 'weather_clean', count(*) FROM clean
UNION ALL SELECT 'readings_mapped', count(*) FROM clean
          WHERE name IN ('London', 'Manchester', 'Birmingham') AND dt IS NOT NULL
UNION ALL SELECT 'census_clean', count(*) FROM ({CLEAN_CENSUS_SQL})
UNION ALL SELECT 'areas_mapped', count(*) FROM admin_areas WHERE name IN ('London', 'Manchester', 'Birmingham')
UNION ALL SELECT 'yearly_index', count(*) FROM ({UVI_YEARLY_INDEX_SQL})
"""

REGISTER_YEARLY_TABLE_SQL = f"""
SELECT region_code, year, count(*) AS rows FROM ({UVI_YEARLY_INDEX_SQL}) GROUP BY ALL
"""
