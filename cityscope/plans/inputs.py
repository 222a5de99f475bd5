"""Cleaned inputs shared by the jobs, derived from the raw tables with Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityscope.functions import region_code, utc_year
from cityscope.operators.clean import clean_census, clean_weather, flatten_weather, weather_readings
from cityscope.tables import read_table, spread


def clean_weather_rows(spark: SparkSession, root: str, extra: dict[str, Column] | None = None,
                       rain: bool = False) -> DataFrame:
    """Typed weather rows of every landed document (repeats kept).

    ``extra`` adds columns of the raw row (such as ``fetched_at``), carried
    next to ``file_name``; ``rain`` adds the one-hour rain amount.
    """
    extra = extra or {}
    raw = spread(read_table(spark, root, "weather_raw"))
    raw = raw.select("file_name", "body", *[c.alias(k) for k, c in extra.items()])
    return clean_weather(raw, keep=("file_name", *extra), rain=rain)


def readings(spark: SparkSession, root: str, extra: dict[str, Column] | None = None,
             rain: bool = False) -> DataFrame:
    """One nested row per city reading ``(id, dt)``."""
    return weather_readings(clean_weather_rows(spark, root, extra, rain))


def flat_readings(spark: SparkSession, root: str) -> DataFrame:
    """One flat row per city reading ``(id, dt)``."""
    return flatten_weather(readings(spark, root))


def census_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned census rows (region code and population present, year and population as int)."""
    return clean_census(read_table(spark, root, "census_raw"))


def mapped_readings(clean: DataFrame) -> DataFrame:
    """Readings of the known cities with their region code and UTC year."""
    return (clean.select(region_code("name").alias("region_code"), utc_year("dt").alias("year"),
                         "id", "dt", F.col("main.temp").alias("temp"),
                         F.col("main.humidity").alias("humidity"), F.col("clouds.all").alias("clouds"))
            .filter(F.col("region_code").isNotNull() & F.col("year").isNotNull()))


def mapped_areas(areas: DataFrame) -> DataFrame:
    """Admin areas whose name maps exactly to a region code."""
    return (areas.select(region_code("name").alias("region_code"), "osm_id")
            .filter(F.col("region_code").isNotNull()))


def _num(path: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract_string(j, '{path}') AS DOUBLE) END")


def _int(path: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(j, '{path}') AS BIGINT) END")


# Reference SQL (DuckDB) of the cleaned weather rows: the declared fields of
# each landed document, with JSON type checks in place of the Spark parser.
CLEAN_WEATHER_ROWS_SQL = f"""
SELECT file_name, fetched_at, id, name,
       CASE WHEN dt_raw BETWEEN 0 AND 253402300799 THEN make_timestamp(dt_raw * 1000000) END AS dt,
       coord, main, wind, clouds, weather, rain
FROM (
  SELECT file_name, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
    {_int('$.id')} AS id,
    CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
    {_int('$.dt')} AS dt_raw,
    CASE WHEN json_type(j, '$.coord') = 'OBJECT'
         THEN struct_pack(lat := {_num('$.coord.lat')}, lon := {_num('$.coord.lon')}) END AS coord,
    CASE WHEN json_type(j, '$.main') = 'OBJECT'
         THEN struct_pack(temp := {_num('$.main.temp')}, temp_min := {_num('$.main.temp_min')},
                          temp_max := {_num('$.main.temp_max')}, humidity := {_int('$.main.humidity')}) END AS main,
    CASE WHEN json_type(j, '$.wind') = 'OBJECT'
         THEN struct_pack(speed := {_num('$.wind.speed')}, deg := {_int('$.wind.deg')}) END AS wind,
    CASE WHEN json_type(j, '$.clouds') = 'OBJECT' THEN struct_pack("all" := {_int('$.clouds.all')}) END AS clouds,
    CASE WHEN json_type(j, '$.weather') = 'ARRAY'
         THEN from_json(json_extract(j, '$.weather'), '[{{"main": "VARCHAR", "description": "VARCHAR"}}]') END AS weather,
    {_num('$.rain."1h"')} AS rain
  FROM (SELECT file_name, fetched_at,
               CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
        FROM weather_raw)
)
WHERE id IS NOT NULL OR name IS NOT NULL OR dt_raw IS NOT NULL OR coord IS NOT NULL OR main IS NOT NULL
   OR wind IS NOT NULL OR clouds IS NOT NULL OR weather IS NOT NULL
"""

# Reference SQL (DuckDB): one row per city reading, the copy from the greatest file name.
READINGS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id, dt ORDER BY file_name DESC) AS rn
  FROM ({CLEAN_WEATHER_ROWS_SQL}) WHERE id IS NOT NULL AND dt IS NOT NULL
) WHERE rn = 1
"""

# Reference SQL (DuckDB): flat readings.
FLAT_READINGS_SQL = f"""
SELECT id, dt, file_name, name, coord.lat AS lat, coord.lon AS lon, main.temp AS temp, main.temp_min AS temp_min,
       main.temp_max AS temp_max, main.humidity AS humidity, wind.speed AS wind_speed, wind.deg AS wind_deg,
       clouds."all" AS clouds, weather[1].main AS weather_main, weather[1].description AS weather_desc, rain
FROM ({READINGS_SQL})
"""

def int_text_sql(col: str) -> str:
    """DuckDB expression of :func:`cityscope.functions.parse_int_text` for one column."""
    t = f"trim({col}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
            f"THEN TRY_CAST((CASE WHEN starts_with({t}, '-') THEN '-' ELSE '' END) "
            f"|| coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END")


# Reference SQL (DuckDB) of the cleaned census rows.
CLEAN_CENSUS_SQL = f"""
SELECT region_code, {int_text_sql('year')} AS year, {int_text_sql('population')} AS population, source_file
FROM census_raw
WHERE region_code IS NOT NULL AND population IS NOT NULL
"""
