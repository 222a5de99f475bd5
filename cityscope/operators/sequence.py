"""Ordered-sequence operators that stay balanced when one key is very hot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def consecutive_pairs(df: DataFrame, key: str, order: str, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Every pair of consecutive ``order`` values per ``key``: ``(key, prev, next)``.

    ``df`` holds distinct ``(key, order)`` rows with a timestamp ``order``. A
    plain window per key would sort all of a hot key's rows in one task, so
    rows are windowed per (key, time bucket) instead, and the pairs that cross
    a bucket boundary come from a small table of each bucket's first and last
    value. The result is exact.
    """
    micros = F.unix_micros(F.col(order))
    rows = df.select(key, order).withColumn("_bucket", F.floor(micros / F.lit(bucket_seconds * 1_000_000)))
    w = Window.partitionBy(key, "_bucket").orderBy(order)
    inside = (rows.withColumn("_next", F.lead(order).over(w))
              .filter(F.col("_next").isNotNull())
              .select(key, F.col(order).alias("prev"), F.col("_next").alias("next")))
    ends = rows.groupBy(key, "_bucket").agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    across = (ends.withColumn("_next_first", F.lead("_first").over(wb))
              .filter(F.col("_next_first").isNotNull())
              .select(key, F.col("_last").alias("prev"), F.col("_next_first").alias("next")))
    return inside.unionByName(across)


def trailing_sums(df: DataFrame, key: str, order: str, cols: list[str], seconds: int,
                  bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Per row, the sums of ``cols`` over rows of the same key with ``order`` in ``(t - seconds, t]``.

    A range window per key would hold all of a hot key's rows in one task.
    Rows are windowed per (key, time bucket) instead; the rows of the last
    ``seconds`` of each bucket are copied into the next bucket as context
    (and dropped from the output), so every window is complete and the
    result is exact. ``seconds`` must not exceed ``bucket_seconds``.
    """
    if seconds > bucket_seconds:
        raise ValueError("the window must fit in one bucket")
    bucket_us = bucket_seconds * 1_000_000
    micros = F.unix_micros(F.col(order))
    rows = df.withColumns({"_us": micros, "_bucket": F.floor(micros / F.lit(bucket_us)), "_context": F.lit(False)})
    tail = rows.filter(F.col("_us") > (F.col("_bucket") + 1) * F.lit(bucket_us) - F.lit(seconds * 1_000_000))
    context = tail.withColumns({"_bucket": F.col("_bucket") + 1, "_context": F.lit(True)})
    w = (Window.partitionBy(key, "_bucket").orderBy("_us")
         .rangeBetween(-(seconds * 1_000_000 - 1), 0))
    summed = rows.unionByName(context).withColumns({f"{c}_sum": F.sum(c).over(w) for c in cols})
    return summed.filter(~F.col("_context")).drop("_us", "_bucket", "_context")
