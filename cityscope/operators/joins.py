"""Joins: size-checked broadcast joins, optional joins and the grid join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityscope.functions import snap_to_grid
from cityscope.tables import materialize

# Largest size of a dimension that is broadcast to every task, in bytes as compressed Parquet; several times that in memory.
BROADCAST_BYTES = 32 << 20


def stored_bytes(table: DataFrame) -> int:
    """Size of the files that a table was read from; their contents aren't read."""
    files = table.inputFiles()
    return table.sparkSession.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] if files else 0


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join a large fact table to a dimension, broadcasting it when it is small.

    The dimension is small by design (region codes, years, reference
    polygons, per-city aggregates) but its size is checked, not assumed: it
    is written once to the shared work folder (lineage cut), whose files
    tell its size. Broadcasting avoids shuffling the facts on keys like
    ``region_code`` that have a handful of values and one very hot one. Past
    ``max_bytes`` a shuffle join is used and adaptive execution splits skewed
    partitions.
    """
    if how in ("inner", "left", "left_semi", "left_anti", "semi", "anti"):
        small = materialize(small, "dimension")
        if stored_bytes(small) <= max_bytes:
            small = F.broadcast(small)
    return big.join(small, on, how)


def join_region_year(readings: DataFrame, spine: DataFrame, areas: DataFrame) -> DataFrame:
    """Readings joined on ``(region_code, year)`` to the spine, then on ``region_code`` to areas.

    Both dimensions are combined first (regions x years x areas is small), so
    the readings are joined once, without a shuffle.
    """
    dims = spine.join(areas, "region_code")
    return join_small(readings, dims, ["region_code", "year"])


def enrich_left(facts: DataFrame, dims: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Left-join each dimension on ``keys``; every fact row survives."""
    out = facts
    for d in dims:
        out = join_small(out, d, list(keys), "left")
    return out


def join_optional(df: DataFrame, other: DataFrame, keys: Sequence[str],
                  defaults: Mapping[str, object]) -> DataFrame:
    """Left-join ``other``; if it has no rows, stamp ``defaults`` instead.

    An empty table is detected with one cheap ``isEmpty`` job.
    """
    if other.isEmpty():
        return df.withColumns({k: F.lit(v) for k, v in defaults.items()})
    return join_small(df, other, list(keys), "left")


def copartition(dfs: Sequence[DataFrame], keys: Sequence[str], n: int = 4) -> list[DataFrame]:
    """Hash-partition each input on the join keys; rows unchanged."""
    return [d.repartition(n, *keys) for d in dfs]


def grid_cells(df: DataFrame, lat: str = "lat", lon: str = "lon", decimals: int = 2) -> DataFrame:
    """Add ``lat_round`` and ``lon_round``, the grid cell of each point."""
    return df.withColumns({"lat_round": snap_to_grid(lat, decimals), "lon_round": snap_to_grid(lon, decimals)})


def grid_pair_counts(left: DataFrame, right: DataFrame, decimals: int = 2) -> DataFrame:
    """Number of (left, right) row pairs per grid cell, without forming the pairs.

    Equivalent to an equi-join on the rounded cell followed by ``count(*)``,
    but each side is first reduced to one count per cell (a map-side combined
    aggregate), so a crowded cell costs one row instead of a pair blow-up.
    """
    keys = ["lat_round", "lon_round"]

    def per_cell(df: DataFrame, name: str) -> DataFrame:
        cells = grid_cells(df, decimals=decimals)
        return (cells.filter(F.col("lat_round").isNotNull() & F.col("lon_round").isNotNull())
                .groupBy(*keys).agg(F.count(F.lit(1)).alias(name)))

    return (per_cell(left, "_left").join(per_cell(right, "_right"), keys)
            .select(*keys, (F.col("_left") * F.col("_right")).alias("pairs")))


def grid_join(left: DataFrame, right: DataFrame, decimals: int = 2) -> DataFrame:
    """Equi-join of two point sets on their rounded grid cell; neighbouring cells never match.

    Forms every pair in a cell, so prefer :func:`grid_pair_counts` when only
    the number of pairs is needed.
    """
    keys = ["lat_round", "lon_round"]
    a = grid_cells(left, decimals=decimals).drop("lat", "lon")
    b = grid_cells(right, decimals=decimals).drop("lat", "lon")
    return a.join(b, keys)


def cell_density(joined: DataFrame) -> DataFrame:
    """Rows per grid cell of a grid join: ``geo_density``."""
    return joined.groupBy("lat_round", "lon_round").agg(F.count(F.lit(1)).alias("geo_density"))
