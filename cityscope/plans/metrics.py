"""Service-metric jobs: period aggregates, alarms, lateness and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityscope.functions import utc_date, utc_hour
from cityscope.operators import alarms
from cityscope.operators.sequence import trailing_sums
from cityscope.tables import read_table

LATE_LIMIT_SECONDS = 300
ROLLING_WINDOW_SECONDS = 900


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "service_metrics")


def metric_period_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Datapoints, sum, mean and maximum per metric, resource and 300-second period."""
    p = alarms.period_aggregates(_metrics(spark, root))
    return p.select("metric", "resource", F.timestamp_seconds("period").alias("period_start"),
                    "datapoints", "total", "average", "maximum")


def threshold_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which one of the six service alarms fires."""
    return alarms.threshold_alarms(_metrics(spark, root), alarms.rules_table(spark))


def alarm_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of breaching periods per metric and resource, with whether the alarm fired."""
    return alarms.alarm_episodes(_metrics(spark, root), alarms.rules_table(spark))


def alarm_state_timeline(spark: SparkSession, root: str) -> DataFrame:
    """OK/ALARM state changes of the six service alarms per metric and resource, as consoles show them."""
    return alarms.alarm_state_changes(_metrics(spark, root), alarms.rules_table(spark))


def late_metric_datapoints(spark: SparkSession, root: str, limit_seconds: int = LATE_LIMIT_SECONDS) -> DataFrame:
    """Arrival delay of datapoints per metric, resource and UTC day."""
    m = _metrics(spark, root)
    delay = F.expr("(unix_micros(received_at) - unix_micros(ts)) div 1000000")
    return (m.withColumn("_delay", delay)
            .groupBy("metric", "resource", utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_delay") > limit_seconds).alias("late"),
                 F.max("_delay").alias("max_delay")))


def cpu_rolling_average(spark: SparkSession, root: str, seconds: int = ROLLING_WINDOW_SECONDS) -> DataFrame:
    """Trailing ``seconds`` mean of CPU utilisation per resource at each reported minute.

    Datapoints are first reduced to one count and sum per resource and
    timestamp (map-side combined); the trailing sums then run per resource
    and day with the previous day's tail as context, so a hot resource is
    spread over many tasks.
    """
    m = _metrics(spark, root).filter(F.col("metric") == "cpu_utilization")
    per_ts = m.groupBy("resource", "ts").agg(F.count("value").alias("_n"), F.sum("value").alias("_s"))
    sums = trailing_sums(per_ts, "resource", "ts", ["_n", "_s"], seconds)
    n, s = F.col("_n_sum"), F.col("_s_sum")
    return sums.select("resource", "ts", n.alias("points"), F.when(n > 0, s / n).alias("rolling_avg"))


def metrics_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals of each metric per resource; exact repeated rows count once."""
    m = _metrics(spark, root).dropDuplicates()
    return (m.groupBy("metric", "resource", utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls"),
                 F.sum("value").alias("total"), F.min("value").alias("minimum"),
                 F.max("value").alias("maximum"), F.avg("value").alias("average")))


def approx_metric_percentiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Approximate hourly 95th percentile of each metric per resource."""
    m = _metrics(spark, root).filter(F.col("value").isNotNull())
    return (m.groupBy("metric", "resource", utc_hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("datapoints"),
                 F.percentile_approx("value", 0.95, accuracy).alias("p95")))


# Reference SQL (DuckDB) over the raw metrics table.
METRIC_PERIOD_AGGREGATES_SQL = """
SELECT metric, resource,
       make_timestamp((epoch_us(ts) // 1000000 - (epoch_us(ts) // 1000000) % 300) * 1000000) AS period_start,
       count(value) AS datapoints, sum(value) AS total, avg(value) AS average, max(value) AS maximum
FROM service_metrics GROUP BY ALL
"""

LATE_METRIC_DATAPOINTS_SQL = """
SELECT metric, resource, CAST(CAST(ts AS TIMESTAMP) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE trunc((epoch_us(received_at) - epoch_us(ts)) / 1000000) > 300) AS late,
       CAST(max(trunc((epoch_us(received_at) - epoch_us(ts)) / 1000000)) AS BIGINT) AS max_delay
FROM service_metrics GROUP BY ALL
"""

METRICS_DAILY_SUMMARY_SQL = """
SELECT metric, resource, CAST(CAST(ts AS TIMESTAMP) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS nulls, sum(value) AS total, min(value) AS minimum,
       max(value) AS maximum, avg(value) AS average
FROM (SELECT DISTINCT * FROM service_metrics) GROUP BY ALL
"""

THRESHOLD_ALARMS_SQL = """
WITH rules(metric, stat, threshold, periods) AS (VALUES
  ('failed_queries', 'sum', 0.0, 1), ('cpu_utilization', 'avg', 80.0, 2), ('http_4xx_errors', 'sum', 10.0, 1),
  ('http_5xx_errors', 'sum', 1.0, 1), ('failed_steps', 'sum', 0.0, 1), ('function_errors', 'sum', 1.0, 1)),
p AS (
  SELECT m.metric, m.resource, epoch_us(m.ts) // 1000000 - (epoch_us(m.ts) // 1000000) % 300 AS period,
         CASE WHEN any_value(r.stat) = 'avg' THEN avg(m.value) ELSE sum(m.value) END AS statistic,
         any_value(r.threshold) AS threshold, any_value(r.periods) AS periods
  FROM service_metrics m JOIN rules r USING (metric)
  GROUP BY ALL HAVING count(m.value) > 0),
b AS (SELECT * FROM p WHERE statistic > threshold)
SELECT b.metric, b.resource, make_timestamp(b.period * 1000000) AS period_start, b.statistic
FROM b
WHERE (SELECT count(*) FROM b AS e WHERE e.metric = b.metric AND e.resource = b.resource
         AND e.period BETWEEN b.period - (b.periods - 1) * 300 AND b.period) = b.periods
"""

CPU_ROLLING_AVERAGE_SQL = """
SELECT DISTINCT resource, CAST(ts AS TIMESTAMP) AS ts,
       count(value) OVER w AS points, avg(value) OVER w AS rolling_avg
FROM service_metrics WHERE metric = 'cpu_utilization'
WINDOW w AS (PARTITION BY resource ORDER BY epoch_us(ts) RANGE BETWEEN 899999999 PRECEDING AND CURRENT ROW)
"""

ALARM_EPISODES_SQL = """
WITH rules(metric, stat, threshold, periods) AS (VALUES
  ('failed_queries', 'sum', 0.0, 1), ('cpu_utilization', 'avg', 80.0, 2), ('http_4xx_errors', 'sum', 10.0, 1),
  ('http_5xx_errors', 'sum', 1.0, 1), ('failed_steps', 'sum', 0.0, 1), ('function_errors', 'sum', 1.0, 1)),
p AS (
  SELECT m.metric, m.resource, epoch_us(m.ts) // 1000000 - (epoch_us(m.ts) // 1000000) % 300 AS period,
         CASE WHEN any_value(r.stat) = 'avg' THEN avg(m.value) ELSE sum(m.value) END AS statistic,
         any_value(r.threshold) AS threshold, any_value(r.periods) AS need
  FROM service_metrics m JOIN rules r USING (metric)
  GROUP BY ALL HAVING count(m.value) > 0),
b AS (SELECT *, period // 300 - row_number() OVER (PARTITION BY metric, resource ORDER BY period) AS island
      FROM p WHERE statistic > threshold)
SELECT metric, resource, make_timestamp(min(period) * 1000000) AS first_period,
       make_timestamp(max(period) * 1000000) AS last_period, count(*) AS periods, count(*) >= any_value(need) AS fired
FROM b GROUP BY metric, resource, island
"""

ALARM_STATE_TIMELINE_SQL = """
WITH rules(metric, stat, threshold, periods) AS (VALUES
  ('failed_queries', 'sum', 0.0, 1), ('cpu_utilization', 'avg', 80.0, 2), ('http_4xx_errors', 'sum', 10.0, 1),
  ('http_5xx_errors', 'sum', 1.0, 1), ('failed_steps', 'sum', 0.0, 1), ('function_errors', 'sum', 1.0, 1)),
p AS (
  SELECT m.metric, m.resource, epoch_us(m.ts) // 1000000 - (epoch_us(m.ts) // 1000000) % 300 AS period,
         CASE WHEN any_value(r.stat) = 'avg' THEN avg(m.value) ELSE sum(m.value) END AS statistic,
         any_value(r.threshold) AS threshold, any_value(r.periods) AS periods
  FROM service_metrics m JOIN rules r USING (metric)
  GROUP BY ALL HAVING count(m.value) > 0),
s AS (
  SELECT p.*, CASE WHEN (SELECT count(*) FROM p AS e WHERE e.metric = p.metric AND e.resource = p.resource
                          AND e.statistic > e.threshold
                          AND e.period BETWEEN p.period - (p.periods - 1) * 300 AND p.period) = p.periods
                   THEN 'ALARM' ELSE 'OK' END AS state
  FROM p),
c AS (SELECT *, lag(state) OVER (PARTITION BY metric, resource ORDER BY period) AS prev FROM s)
SELECT metric, resource, make_timestamp(period * 1000000) AS period_start, state, statistic
FROM c WHERE (prev IS NULL AND state = 'ALARM') OR prev <> state
"""
