"""Census and flood jobs: cleaning, quarantine, year alignment, growth and
coverage of the region-years the indices need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityscope.functions import parse_int_text, utc_year
from cityscope.operators.align import densify_years, distinct_regions
from cityscope.operators.clean import census_counts
from cityscope.operators.joins import join_small
from cityscope.functions import region_code
from cityscope.plans.inputs import (CLEAN_CENSUS_SQL, CLEAN_WEATHER_ROWS_SQL, FLAT_READINGS_SQL, census_rows,
                                    clean_weather_rows, int_text_sql, mapped_readings, readings)
from cityscope.tables import read_table

# Plausible population range of a census count, bounds included.
POPULATION_RANGE = (1000, 20_000_000)

# Default year range of the dense census grid.
CENSUS_FIRST_YEAR = 2011
CENSUS_LAST_YEAR = 2025


def clean_census(spark: SparkSession, root: str) -> DataFrame:
    """Census rows with a region code and a population, year and population cast to int."""
    return census_rows(spark, root)


def quarantine_census(raw: DataFrame, population_range=POPULATION_RANGE) -> DataFrame:
    """Census lines (all text) that cannot be used, each with the first reason that applies."""
    year = parse_int_text("year")
    pop = parse_int_text("population")
    lo, hi = population_range
    reason = (F.when(F.col("region_code").isNull(), "no_region")
              .when(F.col("population").isNull(), "no_population")
              .when(year.isNull(), "bad_year")
              .when(pop.isNull(), "bad_population")
              .when(~pop.between(lo, hi), "out_of_range"))
    return (raw.select("region_code", "year", "population", "source_file", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def census_quarantine(spark: SparkSession, root: str, population_range=POPULATION_RANGE) -> DataFrame:
    """Census lines that cannot be used, each with the first reason that applies."""
    return quarantine_census(read_table(spark, root, "census_raw"), population_range)


def densify_census_years(spark: SparkSession, root: str, first: int = CENSUS_FIRST_YEAR,
                         last: int = CENSUS_LAST_YEAR) -> DataFrame:
    """Every census region x every year from ``first`` to ``last``, last count carried forward.

    Counts from before ``first`` seed the fill; leading gaps stay NULL.
    """
    census = census_rows(spark, root)
    return densify_years(census_counts(census), distinct_regions(census), (first, last), seed_from_history=True)


def census_population_growth(spark: SparkSession, root: str) -> DataFrame:
    """Annual growth rate between consecutive census years of each region.

    Counts are one row per region-year, a small reference table, so a window
    per region is cheap.
    """
    counts = census_counts(census_rows(spark, root))
    w = Window.partitionBy("region_code").orderBy("year")
    prev = counts.withColumns({"prev_year": F.lag("year").over(w), "prev_population": F.lag("population").over(w)})
    growth = F.when(F.col("prev_population") != 0, F.pow(
        F.col("population") / F.col("prev_population"), F.lit(1.0) / (F.col("year") - F.col("prev_year"))) - 1)
    return (prev.filter(F.col("prev_year").isNotNull())
            .select("region_code", "year", "prev_year", "population", "prev_population", growth.alias("growth")))


def resolve_flood(flood: DataFrame) -> DataFrame:
    """One flood risk per region and year (the largest), with conflict counts."""
    return (flood.groupBy("region_code", F.col("flood_year").alias("year"))
            .agg(F.max("flood_risk").alias("flood_risk"), F.count(F.lit(1)).alias("assessments"),
                 F.count_distinct("flood_risk").alias("values")))


def flood_risk_resolved(spark: SparkSession, root: str) -> DataFrame:
    """Flood assessments resolved to one risk per region and year."""
    return resolve_flood(read_table(spark, root, "flood_zones"))


def unmatched_region_years(spark: SparkSession, root: str) -> DataFrame:
    """Region-years of the known cities with readings, flagged for missing census or flood data."""
    r = mapped_readings(clean_weather_rows(spark, root))
    per_year = r.groupBy("region_code", "year").agg(F.count(F.lit(1)).alias("readings"))
    census = (census_rows(spark, root).filter(F.col("year").isNotNull() & F.col("population").isNotNull())
              .select("region_code", "year").distinct().withColumn("has_census", F.lit(True)))
    flood = (read_table(spark, root, "flood_zones").filter(F.col("flood_risk").isNotNull())
             .select("region_code", F.col("flood_year").alias("year")).distinct()
             .withColumn("has_flood", F.lit(True)))
    out = join_small(join_small(per_year, census, ["region_code", "year"], "left"), flood,
                     ["region_code", "year"], "left")
    return out.select("region_code", "year", "readings",
                      F.coalesce("has_census", F.lit(False)).alias("has_census"),
                      F.coalesce("has_flood", F.lit(False)).alias("has_flood"))


def rain_flood_population_index(spark: SparkSession, root: str) -> DataFrame:
    """Yearly rainfall x flood risk x population per region of the known cities."""
    r = readings(spark, root, rain=True)
    r = (r.select(region_code("name").alias("region_code"), utc_year("dt").alias("year"), "rain")
         .filter(F.col("region_code").isNotNull()))
    rain = r.groupBy("region_code", "year").agg(F.coalesce(F.sum("rain"), F.lit(0.0)).alias("rain_mm"))
    flood = (read_table(spark, root, "flood_zones")
             .groupBy("region_code", F.col("flood_year").alias("year"))
             .agg(F.max("flood_risk").alias("flood_risk")))
    pop = census_counts(census_rows(spark, root))
    out = join_small(join_small(rain, flood, ["region_code", "year"], "left"), pop, ["region_code", "year"], "left")
    index = F.col("rain_mm") * F.col("flood_risk") * F.col("population")
    return out.select("region_code", "year", "rain_mm", "flood_risk", "population", index.alias("index"))


# Reference SQL (DuckDB) over the raw tables.
CLEAN_CENSUS_ROWS_SQL = CLEAN_CENSUS_SQL

FLOOD_RISK_RESOLVED_SQL = """
SELECT region_code, flood_year AS year, max(flood_risk) AS flood_risk, count(*) AS assessments,
       count(DISTINCT flood_risk) AS "values"
FROM flood_zones GROUP BY ALL
"""

CENSUS_QUARANTINE_SQL = f"""
WITH typed AS (SELECT *, {int_text_sql('year')} AS y, {int_text_sql('population')} AS p FROM census_raw)
SELECT region_code, year, population, source_file,
       CASE WHEN region_code IS NULL THEN 'no_region' WHEN population IS NULL THEN 'no_population'
            WHEN y IS NULL THEN 'bad_year' WHEN p IS NULL THEN 'bad_population'
            WHEN p NOT BETWEEN 1000 AND 20000000 THEN 'out_of_range' END AS reason
FROM typed WHERE region_code IS NULL OR population IS NULL OR y IS NULL OR p IS NULL
   OR p NOT BETWEEN 1000 AND 20000000
"""

DENSIFY_CENSUS_YEARS_SQL = f"""
WITH census AS ({CLEAN_CENSUS_SQL}),
counts AS (SELECT region_code, year, max(population) AS population FROM census
           WHERE year IS NOT NULL AND population IS NOT NULL GROUP BY ALL),
spine AS (SELECT c.region_code, CAST(y.range AS INTEGER) AS year
          FROM (SELECT DISTINCT region_code FROM census) c, range(2011, 2026) y),
filled AS (
  SELECT s.region_code, s.year,
         (SELECT k.year FROM counts k WHERE k.region_code = s.region_code AND k.year <= s.year
          ORDER BY k.year DESC LIMIT 1) AS from_year
  FROM spine s)
SELECT f.region_code, f.year, k.population, CASE WHEN k.population IS NOT NULL THEN f.from_year < f.year END AS carried
FROM filled f LEFT JOIN counts k ON k.region_code = f.region_code AND k.year = f.from_year
"""

CENSUS_POPULATION_GROWTH_SQL = f"""
WITH counts AS (SELECT region_code, year, max(population) AS population FROM ({CLEAN_CENSUS_SQL})
                WHERE year IS NOT NULL AND population IS NOT NULL GROUP BY ALL),
l AS (SELECT region_code, year, population,
             lag(year) OVER (PARTITION BY region_code ORDER BY year) AS prev_year,
             lag(population) OVER (PARTITION BY region_code ORDER BY year) AS prev_population FROM counts)
SELECT region_code, year, prev_year, population, prev_population,
       CASE WHEN prev_population <> 0 THEN pow(CAST(population AS DOUBLE) / prev_population,
                                              1.0 / (year - prev_year)) - 1 END AS growth
FROM l WHERE prev_year IS NOT NULL
"""

UNMATCHED_REGION_YEARS_SQL = f"""
WITH r AS (
  SELECT CASE name WHEN 'London' THEN 'LON' WHEN 'Manchester' THEN 'MAN' WHEN 'Birmingham' THEN 'BIR' END AS region_code,
         CAST(year(dt) AS INTEGER) AS year FROM ({CLEAN_WEATHER_ROWS_SQL})),
g AS (SELECT region_code, year, count(*) AS readings FROM r
      WHERE region_code IS NOT NULL AND year IS NOT NULL GROUP BY ALL),
c AS (SELECT DISTINCT region_code, year FROM ({CLEAN_CENSUS_SQL}) WHERE year IS NOT NULL AND population IS NOT NULL),
f AS (SELECT DISTINCT region_code, flood_year AS year FROM flood_zones WHERE flood_risk IS NOT NULL)
SELECT g.region_code, g.year, g.readings,
       EXISTS (SELECT 1 FROM c WHERE c.region_code = g.region_code AND c.year = g.year) AS has_census,
       EXISTS (SELECT 1 FROM f WHERE f.region_code = g.region_code AND f.year = g.year) AS has_flood
FROM g
"""

RAIN_FLOOD_POPULATION_INDEX_SQL = f"""
WITH r AS (
  SELECT CASE name WHEN 'London' THEN 'LON' WHEN 'Manchester' THEN 'MAN' WHEN 'Birmingham' THEN 'BIR' END AS region_code,
         CAST(year(dt) AS INTEGER) AS year, rain FROM ({FLAT_READINGS_SQL})),
g AS (SELECT region_code, year, coalesce(sum(rain), 0.0) AS rain_mm FROM r WHERE region_code IS NOT NULL GROUP BY ALL),
f AS (SELECT region_code, flood_year AS year, max(flood_risk) AS flood_risk FROM flood_zones GROUP BY ALL),
p AS (SELECT region_code, year, max(population) AS population FROM ({CLEAN_CENSUS_SQL})
      WHERE year IS NOT NULL AND population IS NOT NULL GROUP BY ALL)
SELECT g.region_code, g.year, g.rain_mm, f.flood_risk, p.population,
       g.rain_mm * f.flood_risk * p.population AS "index"
FROM g LEFT JOIN f USING (region_code, year) LEFT JOIN p USING (region_code, year)
"""
