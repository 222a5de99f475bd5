"""Data-quality checks: column presence, NULL counts, ranges, and a profile.

All value rules of a suite are computed in one aggregation, so a suite costs
one scan of the table whatever its length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "expectation string, column string, success boolean, element_count bigint, unexpected_count bigint"


@dataclass(frozen=True)
class Expectation:
    kind: str
    column: str
    low: float | None = None
    high: float | None = None


def expect_column(column: str) -> Expectation:
    return Expectation("expect_column_to_exist", column)


def expect_not_null(column: str) -> Expectation:
    return Expectation("expect_column_values_to_not_be_null", column)


def expect_between(column: str, low: float, high: float) -> Expectation:
    """Values in ``[low, high]``, bounds included; NULLs are not counted."""
    return Expectation("expect_column_values_to_be_between", column, low, high)


def _unexpected(e: Expectation, df: DataFrame):
    if e.kind == "expect_column_to_exist":
        return F.lit(0).cast("bigint")
    if e.column not in df.columns:
        return F.lit(None).cast("bigint")
    c = F.col(e.column)
    if e.kind == "expect_column_values_to_not_be_null":
        return F.count_if(c.isNull())
    return F.count_if(c.isNotNull() & ~c.between(e.low, e.high))


def validate(df: DataFrame, expectations: list[Expectation], fail: bool = False) -> DataFrame:
    """Run a suite and return one report row per rule.

    With ``fail=True`` a failed rule raises ``ValueError`` after the report is
    computed.
    """
    aggs = [F.count(F.lit(1)).alias("_n")] + [_unexpected(e, df).alias(f"_u{i}") for i, e in enumerate(expectations)]
    counts = df.agg(*aggs)
    rows = []
    for i, e in enumerate(expectations):
        present = e.column in df.columns
        unexpected = F.col(f"_u{i}")
        success = F.lit(present) & F.coalesce(unexpected == 0, F.lit(False))
        rows.append(F.struct(F.lit(e.kind).alias("expectation"), F.lit(e.column).alias("column"),
                             success.alias("success"), F.col("_n").alias("element_count"),
                             unexpected.alias("unexpected_count")))
    report = counts.select(F.inline(F.array(*rows)))
    if fail:
        failed = [r for r in report.collect() if not r["success"]]
        if failed:
            raise ValueError(f"data-quality rules failed: {[(r['expectation'], r['column']) for r in failed]}")
    return report


def profile(df: DataFrame, sample_rows: int = 5, show: bool = True) -> DataFrame:
    """Schema and row count of a table, one row per column; optionally shows a sample."""
    if show:
        df.show(sample_rows, truncate=False)
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                     F.lit(f.dataType.simpleString()).alias("data_type"), F.col("row_count"))
            for i, f in enumerate(df.schema.fields)]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.inline(F.array(*rows)))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one row per name."""
    parts = [t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("stage"), "rows")
             for n, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_summary(df: DataFrame, col: str) -> DataFrame:
    """Row count and the least and greatest score."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.min(col).alias("min_score"), F.max(col).alias("max_score"))


def year_coverage(df: DataFrame, col: str = "year") -> DataFrame:
    """Rows per year, sorted by year."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows")).orderBy(col)
