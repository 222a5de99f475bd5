"""Nearest-neighbour join on the globe, exact at any distance."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityscope.functions import haversine_m
from cityscope.functions.scalars import EARTH_RADIUS_M
from cityscope.tables import materialize

# Edge of the cubes whose points look for sites together, in metres.
CELL_M = 500.0
# Sites this close to the nearest one count as equally near.
TIE_M = 1e-6
_AXES = ("x", "y", "z")


def _position(lon: str = "lon", lat: str = "lat") -> list[Column]:
    """A place in space, in metres from the earth's centre. Cubes there know no poles and no 180th meridian."""
    lon, lat = F.radians(lon), F.radians(lat)
    return [(c * F.lit(EARTH_RADIUS_M)).alias(axis) for axis, c in zip(_AXES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))]


def _cube(edge: float, name: str) -> list[Column]:
    return [F.floor(F.col(axis) / F.lit(edge)).alias(f"{name}_{axis}") for axis in _AXES]


def _candidates(cells: DataFrame, sites: DataFrame, edge: float) -> DataFrame:
    """For each occupied cell the sites that can be nearest to some point in it.

    A cell looks at the sites in its own and all adjacent cubes of some size. If the nearest one is so near
    that all others of interest must be in there too, it is done. Otherwise it looks again, at larger cubes.
    """
    own = [f"cell_{axis}" for axis in _AXES]
    across = edge * math.sqrt(3)  # between the farthest points of a cell
    left = cells.select(*own, *[((F.col(f"cell_{axis}") + 0.5) * edge).alias(axis) for axis in _AXES])
    found, reach = None, 4 * edge
    while True:
        near = left.select(*own, *_AXES, *_cube(reach, "cube"))
        for axis in _AXES:
            near = near.withColumn(f"cube_{axis}", F.explode(F.array(*[F.col(f"cube_{axis}") + k for k in (-1, 0, 1)])))
        there = sites.select("site_id", "site_lon", "site_lat", *[F.col(axis).alias(f"site_{axis}") for axis in _AXES], *_cube(reach, "cube"))
        apart = F.sqrt(sum((F.pow(F.col(axis) - F.col(f"site_{axis}"), 2) for axis in _AXES), F.lit(0.0)))
        best = F.min("apart").over(Window.partitionBy(*own))
        done = materialize(near.join(there, [f"cube_{axis}" for axis in _AXES]).withColumn("apart", apart).withColumn("best", best)
                           .filter((F.col("best") + across + 1 <= reach) & (F.col("apart") <= F.col("best") + across + 1))
                           .select(*own, "site_id", "site_lon", "site_lat"), "near_sites")
        found = done if found is None else found.unionByName(done)
        left = materialize(left.join(done.select(*own).distinct(), own, "left_anti"), "far_cells")
        if left.isEmpty() or reach > 4 * EARTH_RADIUS_M:
            return found
        reach *= 4


def nearest_sites(points: DataFrame, sites: DataFrame, keys: Sequence[str], edge: float = CELL_M) -> DataFrame:
    """``(*keys, site_id, distance_m)``: the nearest site to any of a key's points, however far.

    ``points`` has ``lon`` and ``lat`` and any number of rows per key; ``sites`` has ``site_id``, ``lon`` and ``lat``.
    Of equally near sites the least id counts. There are no rows if there are no sites. Points only meet the few sites
    that can be nearest to their cell, which is worked out once per cell and not per point.
    """
    keys = list(keys)
    own = [f"cell_{axis}" for axis in _AXES]
    known = materialize(sites.select("site_id", F.col("lon").alias("site_lon"), F.col("lat").alias("site_lat"), *_position()), "sites")
    placed = points.select(*keys, "lon", "lat", *_position()).select(*keys, "lon", "lat", *_cube(edge, "cell"))
    if known.isEmpty():
        return placed.limit(0).select(*keys, F.lit(None).cast(known.schema["site_id"].dataType).alias("site_id"), F.lit(None).cast("double").alias("distance_m"))
    placed = materialize(placed, "placed_points")
    pairs = placed.join(_candidates(placed.select(*own).distinct(), known, edge), own).select(
        *keys, "site_id", haversine_m(F.col("lat"), F.col("lon"), F.col("site_lat"), F.col("site_lon")).alias("apart"))
    least = F.min("apart").over(Window.partitionBy(*keys))
    return (pairs.withColumn("distance_m", least).filter(F.col("apart") <= F.col("distance_m") + TIE_M)
            .groupBy(*keys).agg(F.min("site_id").alias("site_id"), F.min("distance_m").alias("distance_m")))
