"""Streaming ingestion of service metrics and streaming alarm evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cityscope.functions import utc_date
from cityscope.operators import alarms
from cityscope.streaming.weather import MAX_FILE_AGE

METRIC_SCHEMA = "metric string, resource string, ts timestamp, value double, received_at timestamp"
DEFAULT_FILES_PER_BATCH = 100

# Datapoints whose time is this far behind the newest seen time are dropped.
LATENESS_LIMIT_SECONDS = 600


def metric_stream(spark: SparkSession, src: str, schema: StructType | str = METRIC_SCHEMA,
                  files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Metric datapoints from Parquet files landing under ``src``, in landing order."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).option(
        "maxFileAge", MAX_FILE_AGE).parquet(src)


def ingest_metrics_incremental(spark: SparkSession, src: str, dst: str, checkpoint: str,
                               files_per_batch: int = DEFAULT_FILES_PER_BATCH, wait: bool = True):
    """Append arriving datapoints to the metrics table, each distinct row once, however late it arrives.

    Exact repeats share ``received_at``, so a batch is held only against the
    days of the table on which its own rows were received. The table is kept
    in ``day=.../batch=...`` folders, and a batch that runs again after a stop
    replaces its own; :func:`ingested_metrics` reads it.
    """
    rows = metric_stream(spark, src, files_per_batch=files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Another checkpoint counts its batches from 0 again, so the stream's own id is part of the name.
        stream = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").select(F.get_json_object("value", "$.id")).first()[0]
        name = f"{stream}_{batch_id}"
        new = batch.dropDuplicates().withColumn("day", utc_date("received_at")).persist()
        try:
            days = [r.day for r in new.select("day").distinct().collect()]
            touched = F.col("day").isin([d for d in days if d is not None]) | (F.col("day").isNull() & F.lit(None in days))
            try:
                before = spark.read.schema(f"{METRIC_SCHEMA}, day date, batch string").parquet(dst)
                before = before.filter(touched & (F.col("batch") != name)).select(*[F.col(c).alias(f"_{c}") for c in batch.columns])
                same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in batch.columns]
                kept = new.join(before, same, "left_anti")
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err):
                    raise
                kept = new
            (kept.withColumn("batch", F.lit(name)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day", "batch").parquet(dst))
        finally:
            new.unpersist()

    query = (rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query


def ingested_metrics(spark: SparkSession, dst: str) -> DataFrame:
    """The metrics table that :func:`ingest_metrics_incremental` keeps in ``dst``."""
    return spark.read.schema(f"{METRIC_SCHEMA}, day date, batch string").parquet(dst).drop("day", "batch")


def drop_late(batch: DataFrame, watermark_before: F.Column, limit_seconds: int) -> DataFrame:
    """Drop rows whose ``ts`` is more than ``limit_seconds`` behind the newest earlier ``ts``.

    The newest earlier time of a row is the greatest ``ts`` of all rows that
    arrived strictly before it: ``watermark_before`` (from earlier batches)
    or rows of this batch with a smaller ``received_at``. The running maximum
    is taken within each hour of arrival and then, from one maximum per hour,
    across the hours before, so no task holds all arrival times.
    """
    arrivals = (batch.groupBy("received_at").agg(F.max("ts").alias("_max_ts"))
                .withColumn("_hour", F.floor(F.unix_micros("received_at") / F.lit(3_600_000_000))))
    earlier = lambda w: F.max("_max_ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
    hours = arrivals.groupBy("_hour").agg(F.max("_max_ts").alias("_max_ts")).select("_hour", earlier(Window.orderBy("_hour")).alias("_before"))
    arrivals = (arrivals.withColumn("_within", earlier(Window.partitionBy("_hour").orderBy("received_at"))).join(hours, "_hour")
                .withColumn("_seen", F.greatest("_within", "_before")))
    seen = F.greatest(F.col("_seen"), watermark_before)
    limit = F.expr(f"INTERVAL {int(limit_seconds)} SECONDS")
    return (batch.join(arrivals.select("received_at", "_seen"), "received_at")
            .filter(seen.isNull() | (F.col("ts") >= seen - limit))
            .select(*batch.columns))


def _partial_periods(kept: DataFrame) -> DataFrame:
    """Per metric, resource and 300-second period: count and sum of the non-NULL values, with its UTC day."""
    p = alarms.period_aggregates(kept)
    return p.select("metric", "resource", "period", "datapoints", "total",
                    F.date_from_unix_date(F.floor(F.col("period") / F.lit(86400)).cast("int")).alias("day"))


def _write_by_day(df: DataFrame, path: str) -> None:
    """Write into ``day=.../batch_id=...`` folders, replacing only the folders this batch writes."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch_id").parquet(path))


def _emit_new_alarms(spark: SparkSession, base: str, batch_id: int, days: list, rules: DataFrame) -> None:
    """Append the periods that fire now and were not emitted by an earlier batch.

    Only the days this batch touched (and the day before each, for runs that
    cross midnight) are read, so a batch costs what it touched, not the
    stream's whole history.
    """
    import datetime as dt

    wanted = sorted({d for day in days for d in (day, day - dt.timedelta(days=1))})
    partials = (spark.read.parquet(f"{base}/partials")
                .filter(F.col("day").isin(wanted) & (F.col("batch_id") <= batch_id)))
    periods = (partials.groupBy("metric", "resource", "period")
               .agg(F.sum("datapoints").alias("datapoints"), F.sum("total").alias("total"))
               .withColumn("average", F.col("total") / F.col("datapoints"))
               .withColumn("maximum", F.lit(None).cast("double")))
    firing = alarms.firing_periods(alarms.breaching_periods(periods, rules))
    firing = firing.withColumn("day", utc_date("period_start"))
    firing = firing.filter(F.col("day").isin(days))
    try:
        before = (spark.read.parquet(f"{base}/emitted")
                  .filter(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
                  .select("metric", "resource", "period_start"))
        firing = firing.join(before, ["metric", "resource", "period_start"], "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
    _write_by_day(firing.withColumn("batch_id", F.lit(batch_id)), f"{base}/emitted")


def stream_kept_metrics(spark: SparkSession, src: str, dst: str, checkpoint: str,
                        limit_seconds: int = LATENESS_LIMIT_SECONDS,
                        files_per_batch: int = DEFAULT_FILES_PER_BATCH, wait: bool = True):
    """Keep the datapoints that are not too late and emit alarms as periods start firing.

    Files must land in ``received_at`` order, with all rows of one
    ``received_at`` in one file. Each micro-batch ``n`` reads the newest time
    seen by batches before it from ``dst/seen``, writes its kept rows to
    ``dst/kept/batch_id=n``, their per-period sums to ``dst/partials`` (by
    day), its newest time to ``dst/seen``, and the periods that now fire for
    the first time to ``dst/emitted`` (by day). Every write replaces only its
    own ``batch_id`` folders, so a replayed batch after a restart gives the
    same result.
    """
    base = dst.rstrip("/")
    rows = metric_stream(spark, src, files_per_batch=files_per_batch)
    rules = alarms.rules_table(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            seen = spark.read.parquet(f"{base}/seen").filter(F.col("batch_id") < batch_id)
            before = seen.agg(F.max(F.unix_micros("max_ts"))).first()[0]
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            before = None
        mark = F.timestamp_micros(F.lit(before).cast("bigint"))
        kept_path = f"{base}/kept/batch_id={batch_id}"
        drop_late(batch, mark, limit_seconds).write.mode("overwrite").parquet(kept_path)
        kept = spark.read.parquet(kept_path)
        partials = _partial_periods(kept).withColumn("batch_id", F.lit(batch_id))
        _write_by_day(partials, f"{base}/partials")
        batch.agg(F.max("ts").alias("max_ts")).write.mode("overwrite").parquet(f"{base}/seen/batch_id={batch_id}")
        days = [r.day for r in spark.read.parquet(f"{base}/partials").filter(F.col("batch_id") == batch_id)
                .select("day").distinct().collect()]
        if days:
            _emit_new_alarms(spark, base, batch_id, days, rules)

    query = (rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query


def stream_threshold_alarms(spark: SparkSession, dst: str) -> DataFrame:
    """Firing periods of the service alarms over all rows the stream kept (exact statistics)."""
    kept = spark.read.parquet(f"{dst.rstrip('/')}/kept").drop("batch_id")
    return alarms.threshold_alarms(kept, alarms.rules_table(spark))


def emitted_alarms(spark: SparkSession, dst: str) -> DataFrame:
    """The alarm log: each firing period once, with the batch that first emitted it."""
    return spark.read.parquet(f"{dst.rstrip('/')}/emitted").drop("day")
