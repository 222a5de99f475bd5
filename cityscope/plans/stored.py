"""The tables that the daily jobs leave in the lake: each is computed, written once, and returned as stored.

Every function takes the folder to write to; without one the table goes to the session's shared work folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cityscope.plans import census, composite, osm, weather, yearly
from cityscope.session import fresh_dir
from cityscope.sinks.tables import write_append, write_overwrite, write_partitioned


def _stored(table: DataFrame, path: str | None, write: Callable[[DataFrame, str], str] = write_overwrite) -> DataFrame:
    spark = table.sparkSession
    path = path or fresh_dir(spark, "table")
    write(table, path)
    return spark.read.schema(table.schema).parquet(path).select(table.columns)


def clean_weather_files(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Append the parsed weather documents to the processed weather table."""
    return _stored(weather.clean_weather_files(spark, root), path, write_append)


def dedupe_weather_readings(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Replace the table of flat readings, one per city and time."""
    return _stored(weather.dedupe_weather_readings(spark, root), path)


def weather_quarantine(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Replace the table of rejected weather files and reasons."""
    return _stored(weather.weather_quarantine(spark, root), path)


def clean_census(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Replace the processed census table."""
    return _stored(census.clean_census(spark, root), path)


def census_quarantine(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Replace the table of rejected census lines and reasons."""
    return _stored(census.census_quarantine(spark, root), path)


def ingest_osm_nodes(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Append the extract's nodes to the node table."""
    return _stored(osm.ingest_osm_nodes(spark, root), path, write_append)


def uvi_grid_index(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Replace the table of the grid index."""
    return _stored(osm.uvi_grid_index(spark, root), path)


def uvi_yearly_index(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Replace the table of the yearly index, in a folder per region and year."""
    return _stored(yearly.uvi_yearly_index(spark, root), path, partial(write_partitioned, clustered=True))


def uvi_composite_index(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Replace the table of the composite index."""
    return _stored(composite.uvi_composite_index(spark, root), path)
