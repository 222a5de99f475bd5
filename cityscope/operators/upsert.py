"""Keyed upserts into Parquet tables: newest row per key wins, reruns change nothing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from cityscope.operators.clean import latest_per_key
from cityscope.sinks.tables import write_overwrite
from cityscope.tables import materialize


def merge_newest(current: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the first row of ``current`` and ``batch`` together by ``order``.

    With a total order the merge is associative, commutative and idempotent:
    batches can come in any order, split any way, and more than once.
    """
    return latest_per_key(current.unionByName(batch), list(keys), list(order))


def upsert_parquet(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
                   order: Sequence[Column]) -> DataFrame:
    """Merge ``batch`` into the Parquet table at ``path`` and return the new table.

    The merged rows are first written to the shared work folder, so they no
    longer depend on the files at ``path`` when those are replaced.
    """
    try:
        current = spark.read.schema(batch.schema).parquet(path)
        current.inputFiles()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        current = spark.createDataFrame([], batch.schema)
    merged = materialize(merge_newest(current, batch, keys, order), "upsert")
    write_overwrite(merged, path)
    return spark.read.parquet(path)
