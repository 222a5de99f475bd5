"""OpenStreetMap operators: current versions, upserts, way geometry, box
extracts, reference checks and road-network components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityscope.functions import haversine_m
from cityscope.operators.clean import filter_bbox, latest_per_key, valid_locations

# Default extract box (min_lon, min_lat, max_lon, max_lat): Greater London.
LONDON_BOX = (-0.489, 51.28, 0.236, 51.686)


def latest_versions(df: DataFrame, key: str = "id", version: str = "version") -> DataFrame:
    """The row of highest version per id (copies of one version count once)."""
    return latest_per_key(df, [key], [F.col(version).desc()])


def merge_latest(current: DataFrame, batch: DataFrame, key: str = "id", version: str = "version") -> DataFrame:
    """Upsert ``batch`` into ``current``: a row replaces its id only with a greater version.

    Merging is associative and idempotent, so batches can be applied in any
    split, in any order and more than once.
    """
    return latest_versions(current.unionByName(batch), key, version)


def current_nodes(nodes: DataFrame) -> DataFrame:
    """Current version of each node with a valid location."""
    return valid_locations(latest_versions(nodes))


def ingest_nodes(nodes: DataFrame, bbox: Sequence[float] | None = None) -> DataFrame:
    """Decoded nodes to the node table: valid locations, optional box, tags as JSON text."""
    from cityscope.functions import tags_to_json
    kept = filter_bbox(valid_locations(nodes), bbox)
    return kept.select("id", "lat", "lon", tags_to_json("tags").alias("tags"))


def way_refs(ways: DataFrame) -> DataFrame:
    """One row per distinct way ``(id, version)`` and position (1-based) of its refs."""
    return (ways.select("id", "version", "refs").dropDuplicates(["id", "version"])
            .select("id", "version", F.posexplode("refs").alias("pos", "ref"))
            .withColumn("position", (F.col("pos") + 1).cast("int")).drop("pos"))


def way_coordinates(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Coordinate lists of ways whose refs all resolve to current nodes with a location.

    ``lons``/``lats`` follow refs order, repeats kept; ``closed`` is true for
    at least four refs with the first equal to the last.
    """
    refs = way_refs(ways)
    sizes = ways.select("id", "version", F.size("refs").alias("_n"),
                        (F.size("refs") >= 4) & (F.get("refs", 0) == F.get("refs", F.size("refs") - 1))
                        ).dropDuplicates(["id", "version"])
    sizes = sizes.withColumnRenamed(sizes.columns[-1], "closed")
    located = current_nodes(nodes).select(F.col("id").alias("ref"), "lon", "lat")
    coords = refs.join(located, "ref")
    grouped = (coords.groupBy("id", "version")
               .agg(F.count(F.lit(1)).alias("_resolved"),
                    F.sort_array(F.collect_list(F.struct("position", "lon", "lat"))).alias("_pts")))
    out = grouped.join(sizes, ["id", "version"]).filter(F.col("_resolved") == F.col("_n"))
    return out.select("id", "version", F.coalesce("closed", F.lit(False)).alias("closed"),
                      F.col("_pts.lon").alias("lons"), F.col("_pts.lat").alias("lats"))


def line_length_m(lons: str = "lons", lats: str = "lats") -> F.Column:
    """Sum of great-circle distances between consecutive coordinates."""
    n = F.size(lons)
    steps = F.when(n > 1, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, F.lit(0.0), lambda acc, i: acc + haversine_m(
        F.col(lats)[i - 1], F.col(lons)[i - 1], F.col(lats)[i], F.col(lons)[i]))


def dangling_refs(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Way positions whose ref matches no node id in the extract."""
    ids = nodes.select(F.col("id").alias("ref")).distinct()
    return (way_refs(ways).join(ids, "ref", "left_anti")
            .select(F.col("id").alias("way_id"), "version", "position", "ref"))


def incomplete_relations(relations: DataFrame, nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Relations with members absent from the extract: missing and total member entries."""
    present = (nodes.select(F.lit("node").alias("type"), F.col("id").alias("ref"))
               .unionByName(ways.select(F.lit("way").alias("type"), F.col("id").alias("ref")))
               .unionByName(relations.select(F.lit("relation").alias("type"), F.col("id").alias("ref")))
               .distinct().withColumn("_present", F.lit(True)))
    members = relations.select("id", F.explode("members").alias("m")).select(
        "id", F.col("m.type").alias("type"), F.col("m.ref").alias("ref"))
    checked = members.join(present, ["type", "ref"], "left")
    return (checked.groupBy("id")
            .agg(F.count_if(F.col("_present").isNull()).cast("int").alias("missing"),
                 F.count(F.lit(1)).cast("int").alias("total"))
            .filter(F.col("missing") > 0))


def extract_bbox(nodes: DataFrame, ways: DataFrame, relations: DataFrame,
                 bbox: Sequence[float] = LONDON_BOX) -> DataFrame:
    """Entities kept by a box cut: ``(kind, id, version)``.

    Nodes inside the box; ways touching them; every node those ways refer
    to; relations with a node or way member among the kept ones. Each step
    is a semi join, so nothing is collected to the driver.
    """
    inside = filter_bbox(nodes.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()), bbox)
    inside_ids = inside.select(F.col("id").alias("ref")).distinct()
    refs = ways.select("id", "version", F.explode("refs").alias("ref"))
    kept_ways = refs.join(inside_ids, "ref", "left_semi").select("id", "version").distinct()
    way_node_ids = refs.join(kept_ways, ["id", "version"], "left_semi").select("ref").distinct()
    kept_nodes = (inside.select("id", "version")
                  .unionByName(nodes.join(way_node_ids.withColumnRenamed("ref", "id"), "id", "left_semi")
                               .select("id", "version"))
                  .distinct())
    kept_ids = (kept_nodes.select(F.lit("node").alias("type"), F.col("id").alias("ref"))
                .unionByName(kept_ways.select(F.lit("way").alias("type"), F.col("id").alias("ref")))
                .distinct())
    members = relations.select("id", "version", F.explode("members").alias("m")).select(
        "id", "version", F.col("m.type").alias("type"), F.col("m.ref").alias("ref"))
    kept_rel = members.join(kept_ids, ["type", "ref"], "left_semi").select("id", "version").distinct()
    return (kept_nodes.select(F.lit("node").alias("kind"), "id", "version")
            .unionByName(kept_ways.select(F.lit("way").alias("kind"), "id", "version"))
            .unionByName(kept_rel.select(F.lit("relation").alias("kind"), "id", "version")))
