"""Queries without reference SQL checked by brute force on the sf0.01 tables."""

import math
import struct

import pyarrow.parquet as pq

from cityscope.plans import osm


def test_road_components_union_find(spark, sf001):
    ways = pq.read_table(f"{sf001}/osm_ways.parquet").to_pylist()
    latest = {}
    for w in ways:
        if w["id"] not in latest or w["version"] > latest[w["id"]]["version"]:
            latest[w["id"]] = w
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for w in latest.values():
        if not any(k == "highway" for k, _ in w["tags"]):
            continue
        refs = w["refs"]
        for r in refs:
            find(r)
        for a, b in zip(refs, refs[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r.node_id: (r.component, r.size) for r in osm.road_network_components(spark, sf001).collect()}
    assert got == {v: (c, sizes[c]) for v, c in comp.items()}


def independent_vertices(data, srid):
    """A second, plain-struct WKB reader for the check."""
    def ring_points(buf, pos, o):
        (n,) = struct.unpack_from(o + "I", buf, pos)
        pts = [struct.unpack_from(o + "dd", buf, pos + 4 + 16 * i) for i in range(n)]
        return pts, pos + 4 + 16 * n

    def polygon(buf, pos):
        o = "<" if buf[pos] == 1 else ">"
        (t,) = struct.unpack_from(o + "I", buf, pos + 1)
        assert t == 3
        (nr,) = struct.unpack_from(o + "I", buf, pos + 5)
        pos += 9
        rings = []
        for _ in range(nr):
            pts, pos = ring_points(buf, pos, o)
            rings.append(pts)
        return rings, pos

    o = "<" if data[0] == 1 else ">"
    (t,) = struct.unpack_from(o + "I", data, 1)
    if t == 3:
        polys = [polygon(data, 0)[0]]
    else:
        (n,) = struct.unpack_from(o + "I", data, 5)
        pos, polys = 9, []
        for _ in range(n):
            rings, pos = polygon(data, pos)
            polys.append(rings)
    out = []
    for pi, rings in enumerate(polys, 1):
        for ri, ring in enumerate(rings, 1):
            for k, (x, y) in enumerate(ring, 1):
                if srid == 3857:
                    x, y = x * 180 / 20037508.342789244, (2 * math.atan(math.exp(y / 6378137)) - math.pi / 2) * 180 / math.pi
                out.append((pi, ri, k, x, y))
    return out


def test_profile_and_sample_of_yearly_index(spark, sf001):
    from cityscope.plans import yearly

    index = yearly.uvi_yearly_index(spark, sf001)
    n = index.count()
    prof = [(r.position, r.column, r.data_type, r.row_count)
            for r in yearly.profile_yearly_index(spark, sf001, show=False).collect()]
    expected = ["id bigint", "dt timestamp", "osm_id bigint", "population int", "temp double", "humidity bigint",
                "clouds bigint", "uvi double", "region_code string", "year int"]
    assert [f"{c} {t}" for _, c, t, _ in prof] == expected
    assert [p for p, _, _, _ in prof] == list(range(1, 11)) and {rc for *_, rc in prof} == {n}
    sample = [tuple(r) for r in yearly.export_yearly_sample_csv(spark, sf001).collect()]
    pool = [tuple(r) for r in index.select("region_code", "year", "population", "uvi").collect()]
    assert len(sample) == min(10, n)
    for row in sample:
        assert row in pool
        pool.remove(row)
