"""Access to the raw input tables, stored as ``{root}/{name}.parquet``.

Reads are lazy, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "weather_raw", "census_raw", "flood_zones", "admin_areas",
    "osm_nodes", "osm_ways", "osm_relations", "service_metrics",
)

# Whether Spark removes a query's shuffle files when it ends, instead of some time after the query is forgotten.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan with fewer splits than the cluster has cores before CPU-heavy work.

    A large input already arrives in many splits and is returned unchanged (no
    shuffle). A small input stored as one row group would otherwise be parsed
    by a single task; a round-robin repartition lets every core share it.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan as it is
        return df
    if splits >= target:
        return df
    return df.repartition(target)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet to a new folder under the shared work folder and read it back.

    Cuts the lineage (a lost executor recomputes nothing upstream) and
    computes ``df`` exactly once, where an eager ``checkpoint()`` of an
    uncached frame computes it twice. The read-back table also carries exact
    size statistics for the planner. Its shuffle files are removed as soon as it
    is written, so a job of many steps holds those of one step at a time.
    """
    from cityscope.session import fresh_dir

    spark = df.sparkSession
    path = fresh_dir(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)
