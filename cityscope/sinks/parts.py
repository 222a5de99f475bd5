"""Tables whose parts are replaced as a whole, with no moment in which a reader finds half of one.

A table is a folder with two Parquet datasets. ``data`` holds the rows of every run in
a folder of their own; files in it never change. ``log`` tells for each run and part
where the part's rows are, or that it has none. One small file is added to it once all rows
are written, so a run counts in full from then on, and not at all if it fails earlier.
The latest entry of a part is its current one. Rows of older runs stay in ``data`` until
the table's owner clears them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cityscope.operators.joins import join_small
from cityscope.tables import materialize

_LOG = "run long, folder string, part string, has_rows boolean"


def _log(spark: SparkSession, path: str) -> DataFrame:
    try:
        log = spark.read.schema(_LOG).parquet(f"{path}/log")
        log.inputFiles()
        return log
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOG)


def replace_parts(rows: DataFrame, parts: DataFrame, path: str, by: str) -> None:
    """Replace the parts listed in ``parts`` (one column, ``by``) by the rows that have these values in ``by``.

    Rows of other parts, or of none, are an error, as they would get lost. A listed part
    without rows becomes empty. Runs on different parts may overlap in time; of two
    that replace the same part at once, one wins as a whole.
    """
    spark, folder, part = rows.sparkSession, uuid.uuid4().hex, F.coalesce(F.col(by).cast("string"), F.lit("")).alias("part")
    rows.hint("rebalance", by).sortWithinPartitions(by).write.parquet(f"{path}/data/folder={folder}")
    stored = spark.read.schema(rows.schema).parquet(f"{path}/data/folder={folder}").select(part).distinct()
    listed = parts.select(part).distinct().withColumn("listed", F.lit(True))
    both = stored.withColumn("has_rows", F.lit(True)).join(listed, "part", "full").persist()
    if both.filter("listed is null").count():
        raise ValueError(f"some rows have a {by} that this run does not replace")
    run = (_log(spark, path).agg(F.max("run")).first()[0] or 0) + 1
    entries = both.select(F.lit(run).cast("long").alias("run"), F.lit(folder).alias("folder"), "part",
                          F.coalesce("has_rows", F.lit(False)).alias("has_rows"))
    entries.coalesce(1).write.mode("append").parquet(f"{path}/log")
    both.unpersist()


def read_parts(spark: SparkSession, path: str, schema: StructType | str, by: str) -> DataFrame:
    """The table's current rows. Folders in which nothing is current any more aren't read."""
    latest = _log(spark, path).groupBy("part").agg(F.max(F.struct("run", "folder", "has_rows")).alias("last"))
    current = materialize(latest.filter("last.has_rows").select("last.folder", "part"), "current_parts")
    folders = [f"{path}/data/folder={r.folder}" for r in current.select("folder").distinct().collect()]
    empty = spark.createDataFrame([], schema)
    if not folders:
        return empty
    stored = StructType([*empty.schema.fields, StructField("folder", StringType())])
    rows = spark.read.schema(stored).option("basePath", f"{path}/data").parquet(*folders)
    return join_small(rows.withColumn("part", F.coalesce(F.col(by).cast("string"), F.lit(""))), current, ["folder", "part"]).select(empty.columns)
