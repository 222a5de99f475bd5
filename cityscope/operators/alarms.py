"""Threshold alarms over fixed periods of metric datapoints.

An alarm rule names a metric, a statistic (``sum`` or ``avg``) over each
period, a threshold that must be strictly exceeded, and the number of
consecutive breaching periods that fire it. A period with no non-NULL value
does not exist, so it breaks a run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityscope.functions import epoch_seconds

PERIOD_SECONDS = 300


@dataclass(frozen=True)
class AlarmRule:
    metric: str
    statistic: str  # "sum" or "avg"
    threshold: float
    periods: int


# The six service alarms: metric, statistic, threshold (strictly above) and
# the number of consecutive breaching periods, all over 300-second periods.
DEFAULT_RULES = (
    AlarmRule("failed_queries", "sum", 0.0, 1),
    AlarmRule("cpu_utilization", "avg", 80.0, 2),
    AlarmRule("http_4xx_errors", "sum", 10.0, 1),
    AlarmRule("http_5xx_errors", "sum", 1.0, 1),
    AlarmRule("failed_steps", "sum", 0.0, 1),
    AlarmRule("function_errors", "sum", 1.0, 1),
)


def rules_table(spark: SparkSession, rules=DEFAULT_RULES) -> DataFrame:
    return spark.createDataFrame([(r.metric, r.statistic, float(r.threshold), int(r.periods)) for r in rules],
                                 "metric string, statistic string, threshold double, periods int")


def period_aggregates(metrics: DataFrame, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Count, sum, mean and maximum of the values per metric, resource and period.

    Every row counts, repeated deliveries included. ``period`` is the UTC epoch
    second the period starts at.
    """
    secs = epoch_seconds("ts")
    period = secs - F.pmod(secs, F.lit(seconds))
    return (metrics.groupBy("metric", "resource", period.alias("period"))
            .agg(F.count("value").alias("datapoints"), F.sum("value").alias("total"),
                 F.avg("value").alias("average"), F.max("value").alias("maximum")))


def breaching_periods(periods: DataFrame, rules: DataFrame) -> DataFrame:
    """Existing periods of ruled metrics with their statistic and whether they breach."""
    p = periods.filter(F.col("datapoints") > 0)
    p = p.join(F.broadcast(rules), "metric")
    stat = F.when(F.col("statistic") == "avg", F.col("average")).otherwise(F.col("total"))
    return p.select("metric", "resource", "period", stat.alias("statistic"), "threshold", "periods",
                    (stat > F.col("threshold")).alias("breach"))


def firing_periods(breaches: DataFrame, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Breaching periods whose ``periods - 1`` predecessors also exist and breach.

    Each breaching period votes for itself and the next ``periods - 1``
    periods; a period fires when it collects ``periods`` votes. This is one
    aggregation, with no window over a metric's whole history.
    """
    b = breaches.filter("breach")
    votes = b.select("metric", "resource", "periods", F.col("statistic"),
                     F.explode(F.sequence(F.lit(0), F.col("periods") - 1)).alias("k"),
                     "period")
    votes = votes.withColumn("target", F.col("period") + F.col("k") * F.lit(seconds))
    fired = (votes.groupBy("metric", "resource", "target")
             .agg(F.count(F.lit(1)).alias("votes"), F.max("periods").alias("periods"),
                  F.max(F.when(F.col("k") == 0, F.col("statistic"))).alias("statistic"),
                  F.max(F.when(F.col("k") == 0, F.lit(True))).alias("self_breach")))
    return (fired.filter((F.col("votes") == F.col("periods")) & F.col("self_breach"))
            .select("metric", "resource", F.timestamp_seconds("target").alias("period_start"), "statistic"))


def threshold_alarms(metrics: DataFrame, rules: DataFrame, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Every period in which an alarm fires: metric, resource, period start, statistic."""
    return firing_periods(breaching_periods(period_aggregates(metrics, seconds), rules), seconds)


def alarm_episodes(metrics: DataFrame, rules: DataFrame, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Maximal runs of consecutive breaching periods, with length and whether the alarm fired.

    Runs are found by the gaps-and-islands rule on the period table (one row
    per metric, resource and period, so its size follows the time span, not
    the data volume).
    """
    from pyspark.sql import Window

    b = breaching_periods(period_aggregates(metrics, seconds), rules).filter("breach")
    w = Window.partitionBy("metric", "resource").orderBy("period")
    island = (F.col("period") / F.lit(seconds)).cast("long") - F.row_number().over(w)
    runs = (b.withColumn("_island", island)
            .groupBy("metric", "resource", "_island")
            .agg(F.min("period").alias("_first"), F.max("period").alias("_last"),
                 F.count(F.lit(1)).alias("periods"), F.max("periods").alias("_need")))
    return runs.select("metric", "resource", F.timestamp_seconds("_first").alias("first_period"),
                       F.timestamp_seconds("_last").alias("last_period"), "periods",
                       (F.col("periods") >= F.col("_need")).alias("fired"))


def alarm_state_changes(metrics: DataFrame, rules: DataFrame, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """State changes of each alarm: the periods where it turns ``ALARM`` or back to ``OK``.

    Every existing period of a ruled metric has a state, ``ALARM`` when it
    fires and ``OK`` otherwise; a row is emitted where the state differs from
    the previous existing period's (the first period only when it is
    ``ALARM``). The window runs over the period table, whose length per
    metric and resource follows the time span, not the data volume.
    """
    from pyspark.sql import Window

    periods = breaching_periods(period_aggregates(metrics, seconds), rules)
    fired = firing_periods(periods, seconds).select(
        "metric", "resource", F.unix_seconds("period_start").alias("period"), F.lit(True).alias("_fires"))
    states = (periods.select("metric", "resource", "period", "statistic")
              .join(fired, ["metric", "resource", "period"], "left")
              .withColumn("state", F.when(F.col("_fires"), "ALARM").otherwise("OK")))
    prev = F.lag("state").over(Window.partitionBy("metric", "resource").orderBy("period"))
    changes = states.withColumn("_prev", prev).filter(
        (F.col("_prev").isNull() & (F.col("state") == "ALARM")) | (F.col("_prev") != F.col("state")))
    return changes.select("metric", "resource", F.timestamp_seconds("period").alias("period_start"), "state",
                          "statistic")
