"""Year alignment: bounds, a dense region-by-year spine and forward fill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_regions(df: DataFrame, col: str = "region_code") -> DataFrame:
    return df.select(col).filter(F.col(col).isNotNull()).distinct()


def year_bounds(df: DataFrame, col: str = "year") -> DataFrame:
    """A one-row table of ``min_year`` and ``max_year``; both NULL for no rows."""
    return df.agg(F.min(col).alias("min_year"), F.max(col).alias("max_year"))


def bounds_of(bounds: DataFrame) -> tuple[int, int] | None:
    """The ``(min_year, max_year)`` of a one-row bounds table; None when empty."""
    row = bounds.first()
    if row is None or row["min_year"] is None:
        return None
    return int(row["min_year"]), int(row["max_year"])


def year_spine(regions: DataFrame, years: tuple[int, int] | None) -> DataFrame:
    """Every region times every year from ``years[0]`` to ``years[1]`` inclusive.

    Each region row fans out to its years in place (``explode`` of a
    sequence), so no join is needed. No years gives an empty spine.
    """
    if years is None:
        return regions.select("region_code", F.lit(None).cast("int").alias("year")).limit(0)
    lo, hi = years
    return regions.select("region_code", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("year"))


def forward_fill(df: DataFrame, cols: Sequence[str], by: Sequence[str], order: str) -> DataFrame:
    """Carry the last non-NULL value of each column forward within a group.

    Leading gaps stay NULL. Adds ``{col}_from``, the order value the filled
    value came from.
    """
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = {}
    for c in cols:
        out[c] = F.last(F.col(c), ignorenulls=True).over(w)
        out[f"{c}_from"] = F.last(F.when(F.col(c).isNotNull(), F.col(order)), ignorenulls=True).over(w)
    return df.withColumns(out)


def densify_years(counts: DataFrame, regions: DataFrame, years: tuple[int, int] | None,
                  seed_from_history: bool = False) -> DataFrame:
    """Align yearly counts to a full region-by-year grid with forward fill.

    ``counts`` has one row per ``(region_code, year)`` with ``population``.
    By default only counts inside the spine seed the fill, so years before the
    first are ignored; with ``seed_from_history`` the latest earlier count
    seeds it. Adds ``carried``: whether the value came from an earlier year.
    The spine is regions x years, a small table, so the window per region is cheap.
    """
    spine = year_spine(regions, years)
    base = (spine.join(counts, ["region_code", "year"], "left")
            .select("region_code", "year", "population", F.lit(True).alias("_spine")))
    if seed_from_history and years is not None:
        # Earlier counts join the fill as extra rows and are dropped after it.
        history = (counts.filter(F.col("year") < F.lit(years[0]))
                   .select("region_code", "year", "population", F.lit(False).alias("_spine")))
        base = base.unionByName(history)
    filled = forward_fill(base, ["population"], ["region_code"], "year").filter("_spine")
    return filled.select(
        "region_code", "year", "population",
        F.when(F.col("population").isNotNull(), F.col("population_from") < F.col("year")).alias("carried"))
