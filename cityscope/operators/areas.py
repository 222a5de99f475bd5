"""Area features from OSM ways and relations, as WKB MultiPolygons in lon/lat."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityscope.functions import rings as R
from cityscope.functions import wkb
from cityscope.operators import osm

# Tag keys that make a closed way an area (the convention of common OSM
# converters); ``area=yes`` also does, ``area=no`` never.
AREA_KEYS = ("aeroway", "amenity", "boundary", "building", "craft", "geological", "historic", "landuse",
             "leisure", "military", "natural", "office", "place", "shop", "sport", "tourism")

# Relation types whose way members form area rings.
AREA_RELATION_TYPES = ("multipolygon", "boundary")

FEATURE_SCHEMA = ("id bigint, kind string, name string, tags map<string,string>, geometry binary, srid int, "
                  "problem string")


def resolved_ways(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Current version of each way whose refs all resolve: refs, coordinates and tags."""
    latest = osm.latest_versions(ways)
    coords = osm.way_coordinates(latest, nodes)
    return coords.join(latest.select("id", "version", "refs", "tags"), ["id", "version"])


def _is_area(tags) -> F.Column:
    keyed = F.exists(F.map_keys(tags), lambda k: k.isin(*AREA_KEYS))
    area = tags.getItem("area")
    return (keyed | (area == "yes")) & (area.isNull() | (area != "no"))


def _other_tags(tags) -> F.Column:
    return F.map_filter(tags, lambda k, v: ~k.isin("name", "type", "area"))


def _encode_ways(batches):
    for pdf in batches:
        geoms = []
        for lons, lats in zip(pdf["lons"], pdf["lats"]):
            ring = np.column_stack([np.asarray(lons, float), np.asarray(lats, float)])
            geoms.append(wkb.encode_polygonal(wkb.WKB_MULTIPOLYGON, [[ring]]))
        yield pd.DataFrame({"id": pdf["id"], "kind": "way", "name": pdf["name"], "tags": pdf["tags"],
                            "geometry": geoms, "srid": 4326, "problem": None})


def _assemble_relations(batches):
    for pdf in batches:
        out = []
        for rid, name, tags, members, complete in zip(pdf["id"], pdf["name"], pdf["tags"], pdf["members"],
                                                      pdf["complete"]):
            geometry, problem = None, None
            if not complete:
                problem = "missing_members"
            else:
                by_role = {"outer": [], "inner": []}
                for m in sorted(members, key=lambda m: m["pos"]):
                    role = "inner" if m["role"] == "inner" else "outer"
                    xy = np.column_stack([np.asarray(m["lons"], float), np.asarray(m["lats"], float)])
                    by_role[role].append((list(m["refs"]), xy))
                outers = R.stitch_rings(by_role["outer"])
                inners = R.stitch_rings(by_role["inner"])
                if not outers or inners is None:
                    problem = "open_ring"
                else:
                    polygons = R.assemble_polygons([xy for _, xy in outers], [xy for _, xy in inners])
                    if polygons is None:
                        problem = "stray_inner_ring"
                    else:
                        geometry = wkb.encode_polygonal(wkb.WKB_MULTIPOLYGON, polygons)
            out.append((rid, "relation", name, tags, geometry, 4326, problem))
        yield pd.DataFrame(out, columns=["id", "kind", "name", "tags", "geometry", "srid", "problem"])


def assemble_areas(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """Area features with ``name`` and the other tags; relations that cannot be built carry a ``problem``.

    Closed ways tagged as areas become one-ring polygons. Ways and nodes are
    resolved with joins; the member ways of each area relation (bounded in
    size by the OSM format) are gathered per relation and stitched into rings
    in Arrow-batched tasks.
    """
    rw = resolved_ways(ways, nodes)
    way_areas = (rw.filter(F.col("closed") & _is_area(F.col("tags")))
                 .select("id", "lons", "lats", F.col("tags").getItem("name").alias("name"),
                         _other_tags(F.col("tags")).alias("tags"))
                 .mapInPandas(_encode_ways, FEATURE_SCHEMA))
    rels = osm.latest_versions(relations).filter(F.col("tags").getItem("type").isin(*AREA_RELATION_TYPES))
    members = rels.select(F.col("id").alias("rid"), F.posexplode("members").alias("pos", "m")).select(
        "rid", "pos", F.col("m.type").alias("type"), F.col("m.ref").alias("ref"), F.col("m.role").alias("role"))
    way_members = members.filter(F.col("type") == "way")
    joined = way_members.join(rw.select(F.col("id").alias("ref"), "refs", "lons", "lats"), "ref", "left")
    gathered = (joined.groupBy("rid")
                .agg(F.collect_list(F.struct("pos", "role", "refs", "lons", "lats")).alias("_members"),
                     F.bool_and(F.col("refs").isNotNull()).alias("complete")))
    rel_rows = (rels.select(F.col("id").alias("rid"), "tags").join(gathered, "rid", "left")
                .select(F.col("rid").alias("id"), F.col("tags").getItem("name").alias("name"),
                        _other_tags(F.col("tags")).alias("tags"),
                        F.coalesce("_members", F.array().cast(gathered.schema["_members"].dataType)).alias("members"),
                        F.coalesce("complete", F.lit(False)).alias("complete")))
    rel_areas = rel_rows.mapInPandas(_assemble_relations, FEATURE_SCHEMA)
    return way_areas.unionByName(rel_areas)
