"""Choose as many of a table's most frequent rows as fit a bound, without sorting the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(rows: DataFrame, count: str, most: int) -> DataFrame:
    """The rows whose ``count`` (1 or more) lies above the lowest level that at most ``most`` rows reach.

    Levels are quarters of a power of two, so only a few hundred totals reach the driver.
    """
    level = F.floor(F.log2(F.col(count)) * 4)
    total, least = 0, None
    for row in rows.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).orderBy(F.desc("level")).collect():
        total += row.rows
        if total > most:
            break
        least = row.level
    return rows.filter(F.lit(False) if least is None else level >= least)
