"""Judge urls by allow and block rules on hosts and path beginnings, as a sort-merge range join.

A host is turned round, label by label (``blog.example.net`` becomes
``net.example.blog.``), so that a host and all its subdomains form one interval
of keys, and the intervals of two rules are either nested or apart. Urls and the
intervals' ends are sorted together; while the sorted rows go by, each end
carries the stack of rules that are active from there on, and a url takes the
stack of the last end before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _boundaries(rules: DataFrame) -> DataFrame:
    """``(key, active)``: each end of a rule host's interval, with the rules that are active after it."""
    own = (rules.filter("host <> '' and path is not null and action is not null")
           .groupBy("host").agg(F.sort_array(F.collect_set(F.struct("host", "path", "action"))).alias("own")))
    labels = F.split("host", r"\.")
    wider = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    stacks = (own.select(F.col("host").alias("inner"), F.explode(wider).alias("host")).join(own, "host")
              .groupBy("inner").agg(F.flatten(F.collect_list("own")).alias("active")))
    key = _host_key(F.col("inner"))
    # "/" is the character after ".", and no host holds it: the first key behind all subdomains.
    after = F.concat(F.expr("substr(key, 1, length(key) - 1)"), F.lit("/"))
    outer = F.filter("active", lambda r: r.host != F.col("inner"))
    return (stacks.withColumn("key", key)
            .select(F.inline(F.array(F.struct("key", "active"), F.struct(after.alias("key"), outer.alias("active"))))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", shares: int | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` and ``action``. A rule fits its host and all
    subdomains if the url's path starts with the rule's path. Of several, the
    longest (host and path together) decides, then the one with the longer host,
    then "block" before "allow". Urls without a fitting rule, also null ones, get
    a null ``rule`` and the ``default`` verdict. Rules with a null or an empty
    host are ignored.

    Urls of one top-level domain are dealt at random to ``shares`` separate
    sweeps (by default as many as there are shuffle partitions), and that
    domain's rules go to each of them, so no host or domain can crowd a task.
    """
    shares = shares or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    top = F.substring_index("key", ".", 1).alias("top")
    events = (_boundaries(rules).select(F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
                                        F.regexp_extract("key", "^[^./]*", 0).alias("top"), "key", "active"))
    dealt = F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(shares)).cast("int").alias("share")
    rows = urls.withColumn("key", _host_key(F.col("host"))).select(dealt, top, "key", "page_id", "host", "path",
                                                                  F.lit(True).alias("is_url"))
    sweep = Window.partitionBy("top", "share").orderBy("key", F.col("is_url").asc_nulls_first())
    active = F.last("active", ignorenulls=True).over(sweep.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fitting = F.filter("stack", lambda r: F.startswith("path", r.path))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(
        (F.length(r.host) + F.length(r.path)).alias("length"), F.length(r.host).alias("host_length"),
        r.action.alias("action"), F.concat(r.host, r.path).alias("rule"))))
    return (rows.unionByName(events, allowMissingColumns=True).withColumn("stack", active).filter("is_url")
            .withColumn("best", best)
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.action", F.lit(default)).alias("verdict")))
