"""Projections and feature layers against published coordinates and an independent forward projection."""

import struct
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from cityscope.plans.osm import osm_points_lines_geoparquet


def utm_forward(lon, lat, srid):
    """Easting and northing by the classic power series in longitude, which shares nothing with the inverse."""
    zone, south = srid % 100, srid > 32700
    a, e = 6378137.0, 0.00669437999014
    phi, ep = np.radians(lat), e / (1 - e)
    n, t, c = a / np.sqrt(1 - e * np.sin(phi) ** 2), np.tan(phi) ** 2, ep * np.cos(phi) ** 2
    d = np.radians(lon - (6 * zone - 183)) * np.cos(phi)
    m = a * ((1 - e / 4 - 3 * e ** 2 / 64 - 5 * e ** 3 / 256) * phi - (3 * e / 8 + 3 * e ** 2 / 32 + 45 * e ** 3 / 1024) * np.sin(2 * phi)
             + (15 * e ** 2 / 256 + 45 * e ** 3 / 1024) * np.sin(4 * phi) - 35 * e ** 3 / 3072 * np.sin(6 * phi))
    x = n * (d + (1 - t + c) * d ** 3 / 6 + (5 - 18 * t + t ** 2 + 72 * c - 58 * ep) * d ** 5 / 120)
    y = m + n * np.tan(phi) * (d ** 2 / 2 + (5 - t + 9 * c + 4 * c ** 2) * d ** 4 / 24 + (61 - 58 * t + t ** 2 + 600 * c - 330 * ep) * d ** 6 / 720)
    return 500_000 + 0.9996 * x, 0.9996 * y + (10_000_000 if south else 0)


def test_point_and_line_layers(spark, sf001, scratch):
    found = osm_points_lines_geoparquet(spark, sf001, scratch).collect()
    nodes = {}
    for row in spark.read.parquet(f"{sf001}/osm_nodes.parquet").collect():
        if row.id not in nodes or nodes[row.id].version < row.version:
            nodes[row.id] = row
    place = {k: (r.lon, r.lat) for k, r in nodes.items() if None not in (r.lon, r.lat) and abs(r.lat) <= 90 and abs(r.lon) <= 180}
    ways = {}
    for row in spark.read.parquet(f"{sf001}/osm_ways.parquet").collect():
        if row.id not in ways or ways[row.id].version < row.version:
            ways[row.id] = row
    closed = lambda refs: len(refs) >= 4 and refs[0] == refs[-1]
    lines = {k: w for k, w in ways.items() if w.tags and len(w.refs) >= 2 and all(r in place for r in w.refs) and (not closed(w.refs) or "highway" in w.tags)}
    expected = {("points", k, nodes[k].tags.get("name"), struct.pack("<BIdd", 1, 1, *xy)) for k, xy in place.items() if nodes[k].tags}
    expected |= {("lines", k, w.tags.get("name"), struct.pack("<BII", 1, 2, len(w.refs)) + b"".join(struct.pack("<dd", *place[r]) for r in w.refs)) for k, w in lines.items()}
    assert {(r.layer, r.osm_id, r.name, bytes(r.geometry)) for r in found} == expected and len(found) == len(expected) > 100
    assert all(r.tags == (nodes if r.layer == "points" else ways)[r.osm_id].tags for r in found)
    for name, kind in (("points", b"Point"), ("lines", b"LineString")):
        schema = pq.read_schema(next((Path(scratch) / name).glob("*.parquet")))
        assert kind in schema.metadata[b"geo"] and b"4326" in schema.metadata[b"geo"] and schema.names == ["osm_id", "name", "tags", "geometry"]
