"""File-to-file jobs of the lake zones: raw -> processed -> curated.

Each job reads its inputs from paths, writes its output with the zone's
write mode, and returns the written table. Schedulers call these with the
paths of the day's run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityscope.operators.clean import clean_census, clean_weather
from cityscope.operators.quality import row_counts, year_coverage
from cityscope.plans import composite, osm, yearly
from cityscope.sinks.tables import write_append, write_overwrite, write_partitioned
from cityscope.sources.files import read_csv, read_or_empty, read_parquet
from cityscope.sources.weather import read_landed_files


def clean_weather_job(spark: SparkSession, raw: str, processed: str) -> DataFrame:
    """Landed weather documents -> cleaned rows appended to the processed weather table."""
    write_append(clean_weather(read_landed_files(spark, raw)), processed)
    return read_parquet(spark, processed)


def clean_census_job(spark: SparkSession, raw_csv: str, processed: str) -> DataFrame:
    """Census CSV files (header, all text) -> cleaned counts overwriting the processed table."""
    write_overwrite(clean_census(read_csv(spark, raw_csv)), processed)
    return read_parquet(spark, processed)


def grid_index_job(spark: SparkSession, weather: str, nodes: str, curated: str) -> DataFrame:
    """Processed weather and node tables -> grid index overwriting the curated table."""
    write_overwrite(osm.uvi_grid(read_parquet(spark, weather), read_parquet(spark, nodes)), curated)
    return read_parquet(spark, curated)


def yearly_index_job(spark: SparkSession, weather: str, census: str, boundaries: str, curated: str,
                     seed_from_history: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Processed inputs -> yearly index partitioned by region and year.

    Returns the written table, the row counts of inputs and result, and the
    rows per spine year.
    """
    w, c, b = read_parquet(spark, weather), read_parquet(spark, census), read_parquet(spark, boundaries)
    write_partitioned(yearly.uvi_yearly(w, c, b, seed_from_history), curated, clustered=True)
    out = read_parquet(spark, curated)
    counts = row_counts({"weather": w, "census": c, "boundaries": b, "yearly_index": out})
    spine = yearly.yearly_spine(yearly.mapped_readings(w), c, seed_from_history)
    return out, counts, year_coverage(spine)


def composite_index_job(spark: SparkSession, weather: str, census: str, geo: str, flood: str,
                        curated: str) -> DataFrame:
    """Processed inputs -> composite index overwriting the curated table.

    A missing input counts as an empty table; a failed write fails the job.
    """
    w = read_or_empty(spark, weather, clean_weather(spark.createDataFrame([], "file_name string, body string")).schema)
    c = read_or_empty(spark, census, "region_code string, year int, population int, source_file string")
    g = read_or_empty(spark, geo, "osm_id bigint")
    f = read_or_empty(spark, flood, composite.FLOOD_SCHEMA)
    write_overwrite(composite.uvi_composite(w, c, g, f), curated)
    return read_parquet(spark, curated)


def weather_quarantine_job(spark: SparkSession, raw: str, quarantine: str, processed: str) -> tuple[DataFrame, DataFrame]:
    """Validate landed weather files: bad ones (with their reason) to ``quarantine``, good rows appended to ``processed``.

    Each file is checked once; the split is materialised first so both
    writes come from one parse.
    """
    from pyspark.sql import functions as F

    from cityscope.plans.weather import weather_file_checks
    from cityscope.tables import materialize

    landed = read_landed_files(spark, raw)
    checked = materialize(weather_file_checks(landed), "weather_checks")
    bad = checked.filter(F.col("reason").isNotNull())
    good = checked.filter(F.col("reason").isNull()).drop("reason")
    write_append(bad, quarantine)
    write_append(good, processed)
    return read_parquet(spark, quarantine), read_parquet(spark, processed)


def census_quarantine_job(spark: SparkSession, raw_csv: str, quarantine: str) -> DataFrame:
    """Census lines that cannot be used, with the reason, overwriting the quarantine table."""
    from cityscope.plans.census import quarantine_census

    write_overwrite(quarantine_census(read_csv(spark, raw_csv)), quarantine)
    return read_parquet(spark, quarantine)


def dedupe_readings_job(spark: SparkSession, processed_weather: str, readings_table: str) -> DataFrame:
    """One flat row per city reading from the processed weather table, overwriting the readings table."""
    from cityscope.operators.clean import FLAT_WEATHER_COLUMNS, flatten_weather, weather_readings

    flat = flatten_weather(weather_readings(read_parquet(spark, processed_weather)))
    write_overwrite(flat.select(*FLAT_WEATHER_COLUMNS), readings_table)
    return read_parquet(spark, readings_table)
