"""Parquet and catalog sinks.

Spark's file commit protocol makes each write atomic per job: a failed or
retried task leaves no partial files in the committed dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_overwrite(df: DataFrame, path: str) -> str:
    """Replace a Parquet dataset; a failed write raises and fails the job."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_append(df: DataFrame, path: str) -> str:
    """Append a batch to a Parquet dataset (acts as UNION ALL across runs)."""
    df.write.mode("append").parquet(path)
    return path


# How many folders a task writes at once; for more, Spark sorts the rest of its rows.
OPEN_FOLDERS = "spark.sql.maxConcurrentOutputFileWriters"


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] = ("region_code", "year"), clustered: bool = False) -> str:
    """Overwrite the whole dataset, laid out as ``key=value`` folders.

    Rows are clustered by the partition keys first so each task writes few
    folders instead of one file per key per task; adaptive execution splits the
    rows of a frequent key over several tasks. Rows that are ``clustered``
    already are written as they come, neither shuffled nor sorted.
    """
    spark = df.sparkSession
    before = spark.conf.get(OPEN_FOLDERS)
    if clustered:
        spark.conf.set(OPEN_FOLDERS, "20")
    else:
        df = df.hint("rebalance", *by)
    try:
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(path)
    finally:
        spark.conf.set(OPEN_FOLDERS, before)
    return path


def compact(spark: SparkSession, src: str, dst: str, files: int = 10) -> str:
    """Rewrite a Parquet dataset as at most ``files`` files in another folder.

    ``coalesce`` merges input partitions without a shuffle; ``dst`` must lie
    outside ``src`` so later reads of ``src`` do not pick it up.
    """
    if dst.rstrip("/").startswith(src.rstrip("/") + "/") or dst.rstrip("/") == src.rstrip("/"):
        raise ValueError("the compacted copy must be written outside the source folder")
    spark.read.parquet(src).coalesce(files).write.mode("overwrite").parquet(dst)
    return dst


def export_query_csv(spark: SparkSession, sql: str, path: str) -> DataFrame:
    """Run a SQL query and store its rows as CSV with a header line.

    The result is computed once and written as a single file; the returned
    frame reads the file back.
    """
    result = spark.sql(sql)
    result.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return spark.read.schema(result.schema).option("header", True).csv(path)


def register_table(spark: SparkSession, table: str, path: str, partitioned: bool = True) -> None:
    """Create or replace a catalog table over a Parquet folder and expose all partitions."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(table)


def refresh_partitions(spark: SparkSession, table: str) -> None:
    """Make partitions written since the table was registered queryable by name."""
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def load_table(spark: SparkSession, df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Bulk-load rows into an existing table, matching columns by position."""
    df.write.insertInto(table, overwrite=overwrite)
