import datetime as dt
import os

import pytest

from cityscope.sources.osm_pbf import decode_osm, read_osm
from tests.pbf_fixture import pbf_file


def write(folder, name, data):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_decode_entities(spark, scratch):
    write(scratch, "a.osm.pbf", pbf_file())
    rows = read_osm(spark, scratch, "node", min_bytes=0).collect()
    assert sorted(r.id for r in rows) == [101, 101, 102, 102, 105, 105]  # two data blocks carry the same nodes
    nodes = {r.id: r for r in rows}
    n = nodes[101]
    assert (n.lat, n.lon, n.version, n.tags) == (51.5, -0.1, 3, {"amenity": "cafe"})
    assert n.ts == dt.datetime(2020, 9, 13, 12, 26, 40)
    assert nodes[105].lat == -1e-6 and nodes[105].lon == 180.0 and nodes[105].tags == {}
    ways = read_osm(spark, scratch, "way", min_bytes=0).collect()
    assert [(w.id, w.version, w.refs, w.tags) for w in ways] == [(200, 4, [101, 102, 105, 101], {"highway": "residential"})] * 2
    rels = read_osm(spark, scratch, "relation", min_bytes=0).first()
    assert rels.id == 300 and rels.tags == {"type": "multipolygon"}
    assert [(m.type, m.ref, m.role) for m in rels.members] == [("way", 200, "outer"), ("node", 101, "")]


def test_size_threshold(spark, scratch):
    write(scratch, "small.osm.pbf", pbf_file(pad_to=49_999))
    write(scratch, "big.osm.pbf", pbf_file(pad_to=50_000))
    paths = lambda rows: {r.path.rsplit("/", 1)[-1] for r in rows.select("path").distinct().collect()}
    assert paths(decode_osm(spark, scratch)) == {"small.osm.pbf", "big.osm.pbf"}
    assert paths(decode_osm(spark, scratch, min_bytes=50_000)) == {"big.osm.pbf"}


def test_corrupt_block_reported_and_strict_raises(spark, scratch):
    write(scratch, "bad.osm.pbf", pbf_file(corrupt_second=True))
    rows = decode_osm(spark, scratch, min_bytes=0)
    kinds = {r.kind: r["count"] for r in rows.groupBy("kind").count().collect()}
    assert kinds["error"] == 1 and kinds["node"] == 3 and kinds["way"] == 1
    with pytest.raises(Exception):
        decode_osm(spark, scratch, min_bytes=0, strict=True).collect()
