import datetime as dt
import random

from pyspark.sql import functions as F

from cityscope.operators import alarms

BASE = 1_750_000_200  # a multiple of 300


def metrics(spark, rows):
    df = spark.createDataFrame(rows, "metric string, resource string, s long, value double")
    return df.select("metric", "resource", F.timestamp_seconds("s").alias("ts"), "value",
                     F.timestamp_seconds("s").alias("received_at"))


def test_cpu_run_broken_by_gap(spark):
    rows = [("cpu_utilization", "r", BASE + i * 300 + 10, v) for i, v in [(0, 81.0), (1, 81.0), (3, 81.0), (4, 80.0)]]
    out = alarms.threshold_alarms(metrics(spark, rows), alarms.rules_table(spark)).collect()
    assert [(r.period_start, r.statistic) for r in out] == [
        (dt.datetime.fromtimestamp(BASE + 300, dt.timezone.utc).replace(tzinfo=None), 81.0)]


def test_null_only_period_does_not_exist(spark):
    rows = [("cpu_utilization", "r", BASE + 10, 90.0), ("cpu_utilization", "r", BASE + 310, None),
            ("cpu_utilization", "r", BASE + 610, 95.0), ("cpu_utilization", "r", BASE + 620, 85.0)]
    assert alarms.threshold_alarms(metrics(spark, rows), alarms.rules_table(spark)).count() == 0
    eps = alarms.alarm_episodes(metrics(spark, rows), alarms.rules_table(spark)).orderBy("first_period").collect()
    assert [(r.periods, r.fired) for r in eps] == [(1, False), (1, False)]


def brute_force(rows, rules):
    periods = {}
    for m, r, s, v in rows:
        if v is None:
            continue
        periods.setdefault((m, r, s - s % 300), []).append(v)
    rule = {x.metric: x for x in rules}
    stat = {}
    for (m, r, p), vals in periods.items():
        if m in rule:
            stat[(m, r, p)] = sum(vals) / len(vals) if rule[m].statistic == "avg" else sum(vals)
    fired = set()
    for (m, r, p), v in stat.items():
        need = rule[m].periods
        if all((m, r, p - k * 300) in stat and stat[(m, r, p - k * 300)] > rule[m].threshold for k in range(need)):
            fired.add((m, r, p))
    return fired


def test_alarms_match_brute_force(spark):
    rng = random.Random(3)
    names = [r.metric for r in alarms.DEFAULT_RULES] + ["unruled"]
    rows = []
    for _ in range(1500):
        m = rng.choice(names)
        v = None if rng.random() < 0.05 else (rng.uniform(60, 100) if m == "cpu_utilization" else float(rng.randint(0, 12)))
        rows.append((m, rng.choice(["a", "b"]), BASE + rng.randint(0, 60) * 300 + rng.randint(0, 299), v))
    got = {(r.metric, r.resource, int(r.period_start.replace(tzinfo=dt.timezone.utc).timestamp()))
           for r in alarms.threshold_alarms(metrics(spark, rows), alarms.rules_table(spark)).collect()}
    assert got == brute_force(rows, alarms.DEFAULT_RULES)


def test_state_changes(spark):
    values = {0: 81.0, 1: 81.0, 3: 81.0, 4: 80.0, 5: 95.0, 6: 95.0}  # period 2 has no datapoint
    rows = [("cpu_utilization", "r", BASE + i * 300 + 5, v) for i, v in values.items()]
    out = alarms.alarm_state_changes(metrics(spark, rows), alarms.rules_table(spark)).orderBy("period_start").collect()
    start = dt.datetime.fromtimestamp(BASE, dt.timezone.utc).replace(tzinfo=None)
    assert [((r.period_start - start).seconds // 300, r.state) for r in out] == [(1, "ALARM"), (3, "OK"), (6, "ALARM")]
