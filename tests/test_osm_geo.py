import math
import random
import struct

import numpy as np
import pyarrow.parquet as pq

from cityscope.functions import wkb
from cityscope.operators import graph, osm

NODE_SCHEMA = "id bigint, version int, lat double, lon double, ts timestamp, tags map<string,string>"


def nodes_df(spark, rows):
    return spark.createDataFrame([(i, v, la, lo, None, t or {}) for i, v, la, lo, t in rows], NODE_SCHEMA)


def test_merge_any_split_order_and_replay(spark):
    rng = random.Random(1)
    rows = [(i % 40, rng.randint(1, 5), float(i), 0.0, None) for i in range(200)]
    expected = {r.id: r.version for r in osm.latest_versions(nodes_df(spark, rows)).collect()}
    batches = [rows[i::3] for i in range(3)]
    current = nodes_df(spark, [])
    for b in [batches[2], batches[0], batches[2], batches[1], batches[0]]:
        current = osm.merge_latest(current, nodes_df(spark, b))
    got = {r.id: r.version for r in current.collect()}
    assert got == expected and len(got) == 40


def test_extract_box_keeps_whole_ways(spark):
    nodes = nodes_df(spark, [(1, 1, 51.5, 0.0, None), (2, 1, 10.0, 10.0, None), (3, 1, 11.0, 11.0, None),
                             (4, 1, None, None, None), (5, 2, 51.4, -0.1, None)])
    ways = spark.createDataFrame([(10, 1, [1, 2], {}), (11, 1, [3, 99], {}), (12, 3, [5], {})],
                                 "id bigint, version int, refs array<bigint>, tags map<string,string>")
    rels = spark.createDataFrame(
        [(20, 1, [("way", 10, "outer")], {}), (21, 1, [("way", 11, "outer")], {}), (22, 1, [("node", 2, "x")], {}),
         (23, 1, [("relation", 20, "")], {})],
        "id bigint, version int, members array<struct<type:string,ref:bigint,role:string>>, tags map<string,string>")
    got = {(r.kind, r.id) for r in osm.extract_bbox(nodes, ways, rels).collect()}
    assert got == {("node", 1), ("node", 2), ("node", 5), ("way", 10), ("way", 12), ("relation", 20),
                   ("relation", 22)}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(250)] + [(i, i + 1) for i in range(400, 480)]
    vertices = sorted({v for e in edges for v in e} | {999})
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    expected = {v: min(g) for g in groups.values() for v in g}
    vdf = spark.createDataFrame([(v,) for v in vertices], "vertex bigint")
    edf = spark.createDataFrame(edges, "a bigint, b bigint")
    got = dict(graph.connected_components(vdf, edf).collect())
    assert got == expected


def polygon_wkb(rings, big_endian=False):
    """Hand-assembled WKB Polygon bytes, independent of the library encoder."""
    o = ">" if big_endian else "<"
    out = struct.pack(o + "BII", 0 if big_endian else 1, 3, len(rings))
    for ring in rings:
        out += struct.pack(o + "I", len(ring))
        for x, y in ring:
            out += struct.pack(o + "dd", x, y)
    return out


def test_wkb_decode_polygon_multipolygon_and_junk():
    square = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]
    hole = [(1, 1), (2, 1), (2, 2), (1, 1)]
    gtype, polys = wkb.decode_polygonal(polygon_wkb([square, hole]))
    assert gtype == 3 and len(polys) == 1 and [len(r) for r in polys[0]] == [5, 4]
    gtype, polys = wkb.decode_polygonal(polygon_wkb([square], big_endian=True))
    assert polys[0][0][1].tolist() == [4.0, 0.0]
    multi = struct.pack("<BII", 1, 6, 2) + polygon_wkb([square]) + polygon_wkb([hole], big_endian=True)
    gtype, polys = wkb.decode_polygonal(multi)
    assert gtype == 6 and len(polys) == 2
    assert wkb.decode_polygonal(polygon_wkb([square])[:-3]) is None
    assert wkb.decode_polygonal(struct.pack("<BIdd", 1, 1, 0.0, 0.0)) is None
    assert wkb.decode_polygonal(None) is None
    again = wkb.decode_polygonal(wkb.encode_polygonal(6, polys))
    assert again[0] == 6 and np.array_equal(again[1][1][0], polys[1][0])


def areas_df(spark, rows):
    return spark.createDataFrame(rows, "osm_id bigint, name string, admin_level string, boundary string, "
                                       "other_tags string, srid int, geometry binary")


def ray_inside(px, py, ring):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def test_assemble_relation_rings_and_way_areas(spark):
    from cityscope.operators.areas import assemble_areas

    pts = {1: (0.0, 0.0), 2: (4.0, 0.0), 3: (4.0, 4.0), 4: (0.0, 4.0),
           5: (1.0, 1.0), 6: (2.0, 1.0), 7: (2.0, 2.0), 8: (9.0, 9.0), 9: (9.5, 9.0), 10: (9.5, 9.5)}
    nodes = nodes_df(spark, [(i, 1, lat, lon, None) for i, (lon, lat) in pts.items()])
    ways = spark.createDataFrame(
        [(100, 1, [1, 2, 3], {}), (101, 1, [1, 4, 3], {}),           # outer ring split, second way reversed
         (102, 1, [5, 6, 7, 5], {}),                                   # inner ring
         (103, 1, [8, 9, 10, 8], {"building": "yes", "name": "Hall"}),  # closed area way
         (104, 1, [8, 9, 10, 8], {"highway": "service"}),               # closed, not an area
         (105, 1, [1, 2], {})],                                         # open segment
        "id bigint, version int, refs array<bigint>, tags map<string,string>")
    rels = spark.createDataFrame(
        [(200, 1, [("way", 100, "outer"), ("way", 101, "outer"), ("way", 102, "inner")],
          {"type": "multipolygon", "name": "Park", "leisure": "park"}),
         (201, 1, [("way", 100, "outer"), ("way", 999, "outer")], {"type": "boundary"}),
         (202, 1, [("way", 105, "outer")], {"type": "multipolygon"}),
         (203, 1, [("way", 100, "outer")], {"type": "route"})],
        "id bigint, version int, members array<struct<type:string,ref:bigint,role:string>>, tags map<string,string>")
    out = {(r.kind, r.id): r for r in assemble_areas(nodes, ways, rels).collect()}
    assert set(out) == {("way", 103), ("relation", 200), ("relation", 201), ("relation", 202)}
    assert out[("way", 103)].name == "Hall" and out[("way", 103)].tags == {"building": "yes"}
    park = out[("relation", 200)]
    assert park.name == "Park" and park.tags == {"leisure": "park"} and park.problem is None
    gtype, polys = wkb.decode_polygonal(park.geometry)
    assert gtype == 6 and len(polys) == 1 and len(polys[0]) == 2
    assert sorted(map(tuple, polys[0][0].tolist())) == sorted([(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)])
    assert out[("relation", 201)].problem == "missing_members" and out[("relation", 201)].geometry is None
    assert out[("relation", 202)].problem == "open_ring"
