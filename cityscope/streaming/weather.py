"""Streaming ingestion of landed weather documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityscope.functions import utc_hour
from cityscope.operators.clean import clean_weather
from cityscope.sources.weather import named_bodies, whole_files

DEFAULT_FILES_PER_BATCH = 20_000

# By default Spark looks up each new file in a task of its own and reads at most 32 files in a task;
# landed documents are small, so a few tasks take them all.
SMALL_FILES = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.files.openCostInBytes": str(64 * 1024),
}

# Spark skips files older than this, counted back from the newest one, and forgets their names;
# landed files may be late by any time, so none is too old.
MAX_FILE_AGE = "36500d"


def landed_weather_stream(spark: SparkSession, src: str, suffix: str = ".json",
                          files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """A stream of landed documents, one row per new file: ``file_name``, ``body``.

    The file source remembers every path it has taken (in the checkpoint), so
    a file name that lands again is not read again.
    """
    stream = (whole_files(spark.readStream, suffix).option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", MAX_FILE_AGE)
              .load(src))
    return named_bodies(stream)


def _run(spark: SparkSession, writer, available_now: bool, processing_time: str | None, wait: bool):
    """Start the stream with the settings for small files; they stay for a stream that is left running."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    before = {name: spark.conf.get(name) for name in SMALL_FILES}
    for name, value in SMALL_FILES.items():
        spark.conf.set(name, value)
    query = writer.start()
    if wait:
        try:
            query.awaitTermination()
        finally:
            for name, value in before.items():
                spark.conf.set(name, value)
    return query


def ingest_weather_incremental(spark: SparkSession, src: str, dst: str, checkpoint: str,
                               files_per_batch: int = DEFAULT_FILES_PER_BATCH, available_now: bool = True,
                               processing_time: str | None = None, wait: bool = True):
    """Clean newly landed weather files and append them to the processed Parquet table.

    The Parquet sink commits each micro-batch once (through its metadata
    log), so a restart after a failure neither loses nor repeats rows.
    """
    rows = clean_weather(landed_weather_stream(spark, src, files_per_batch=files_per_batch))
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _run(spark, writer.option("path", dst), available_now, processing_time, wait)


def city_hourly_partials(batch: DataFrame) -> DataFrame:
    """Readings per city id and UTC hour in one micro-batch."""
    rows = batch.filter(F.col("id").isNotNull() & F.col("dt").isNotNull())
    return rows.groupBy("id", utc_hour("dt").alias("hour")).agg(F.count(F.lit(1)).alias("readings"))


def stream_city_hourly_counts(spark: SparkSession, src: str, dst: str, checkpoint: str,
                              files_per_batch: int = DEFAULT_FILES_PER_BATCH, available_now: bool = True,
                              processing_time: str | None = None, wait: bool = True):
    """Maintain readings per city and hour as files land, late files included.

    Each micro-batch appends its partial counts under ``batch_id=<n>``,
    overwriting that folder if the batch is replayed, so the table is exact
    after restarts. No state store grows with the number of hours: an hour
    that a late file touches is updated by the next read of
    :func:`city_hourly_counts`, which sums the partials.
    """
    rows = clean_weather(landed_weather_stream(spark, src, files_per_batch=files_per_batch))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (city_hourly_partials(batch).write.mode("overwrite").parquet(f"{dst.rstrip('/')}/batch_id={batch_id}"))

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(spark, writer, available_now, processing_time, wait)


def city_hourly_counts(spark: SparkSession, dst: str) -> DataFrame:
    """Current readings per city and hour from the partial counts at ``dst``."""
    partials = spark.read.parquet(dst)
    return partials.groupBy("id", "hour").agg(F.sum("readings").alias("readings"))
