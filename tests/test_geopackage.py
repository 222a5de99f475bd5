import os
import sqlite3
import struct

from cityscope.functions import wkb
from cityscope.sources.geopackage import gpkg_to_wkb, read_geopackage


def square_wkb():
    ring = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]
    return struct.pack("<BII", 1, 3, 1) + struct.pack("<I", len(ring)) + b"".join(struct.pack("<dd", *p) for p in ring)


def gpkg_geom(srs_id, body, envelope=1):
    """GeoPackage binary: magic, version, flags (little-endian, envelope kind), srs id, envelope, WKB."""
    flags = 1 | (envelope << 1)
    env = struct.pack("<4d", 0.0, 1.0, 0.0, 1.0) if envelope == 1 else b""
    return b"GP" + bytes([0, flags]) + struct.pack("<i", srs_id) + env + body


def make_gpkg(path, rows):
    # A made-up GeoPackage with the catalog tables a reader needs.
    conn = sqlite3.connect(path)
    conn.executescript("""
        CREATE TABLE gpkg_contents (table_name TEXT PRIMARY KEY, data_type TEXT, identifier TEXT, srs_id INTEGER);
        CREATE TABLE gpkg_geometry_columns (table_name TEXT, column_name TEXT, geometry_type_name TEXT,
                                            srs_id INTEGER, z TINYINT, m TINYINT);
        CREATE TABLE areas (fid INTEGER PRIMARY KEY, name TEXT, admin_level TEXT, score REAL, geom BLOB);
        INSERT INTO gpkg_contents VALUES ('areas', 'features', 'areas', 4326);
        INSERT INTO gpkg_geometry_columns VALUES ('areas', 'geom', 'MULTIPOLYGON', 4326, 0, 0);
    """)
    conn.executemany("INSERT INTO areas (fid, name, admin_level, score, geom) VALUES (?, ?, ?, ?, ?)", rows)
    conn.commit()
    conn.close()


def test_header_stripping():
    body = square_wkb()
    assert gpkg_to_wkb(gpkg_geom(4326, body)) == (body, 4326)
    assert gpkg_to_wkb(gpkg_geom(3857, body, envelope=0)) == (body, 3857)
    assert gpkg_to_wkb(b"XX123456") == (None, None)
    assert gpkg_to_wkb(None) == (None, None)


def test_read_layer_in_several_partitions(spark, scratch):
    rows = [(i, f"area {i}", "8", i / 2, gpkg_geom(4326, square_wkb())) for i in range(1, 26)]
    rows.append((40, None, None, None, None))
    make_gpkg(os.path.join(scratch, "a.gpkg"), rows)
    df = read_geopackage(spark, scratch, layer="areas", rows_per_partition=7)
    assert df.rdd.getNumPartitions() >= 4
    assert [f.name for f in df.schema.fields] == ["fid", "name", "admin_level", "score", "geom", "srid"]
    got = {r.fid: r for r in df.collect()}
    assert len(got) == 26
    assert got[3].name == "area 3" and got[3].score == 1.5 and got[3].srid == 4326
    assert wkb.decode_polygonal(got[3].geom)[0] == 3
    assert got[40].geom is None and got[40].srid is None
