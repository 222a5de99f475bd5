"""Nearest sites and the vulnerability map against brute force."""

import json
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from cityscope.operators.nearest import nearest_sites
from cityscope.plans.census import flood_risk_resolved
from cityscope.plans.osm import building_emergency_access, way_coordinates
from cityscope.sinks.geojson import write_geojson


def distances(lon, lat, other_lon, other_lat):
    lon, lat, other_lon, other_lat = map(np.radians, (lon[:, None], lat[:, None], other_lon, other_lat))
    a = np.sin((other_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(other_lat) * np.sin((other_lon - lon) / 2) ** 2
    return 2 * 6371008.8 * np.arcsin(np.minimum(1, np.sqrt(a)))


def nearest(keys, apart, ids):
    """Per key the least distance and the least id of the sites at it."""
    found = {}
    for key in np.unique(keys):
        own = apart[keys == key].min(axis=0)
        found[int(key)] = (int(ids[own <= own.min() + 1e-6].min()), own.min())
    return found


def test_nearest_sites_match_brute_force(spark):
    draw = np.random.default_rng(1)
    lon = np.r_[draw.uniform(-180, 180, 300), draw.normal(179.99, 0.05, 300), draw.normal(10, 0.01, 300), 10.0, 0.0]
    lon = (lon + 180) % 360 - 180
    lat = np.r_[np.degrees(np.arcsin(draw.uniform(-1, 1, 300))), draw.normal(-17, 0.05, 300), draw.normal(50, 0.01, 300), 50.0, 90.0]
    keys = np.arange(len(lon)) // 2
    site_lon = np.r_[(draw.normal(180, 0.05, 40) + 180) % 360 - 180, draw.normal(10, 0.02, 200), 10.0, 10.0, 170.0]
    site_lat = np.r_[draw.normal(-17, 0.05, 40), draw.normal(50, 0.02, 200), 50.0, 50.0, -90.0]
    ids = draw.permutation(len(site_lon))
    points = spark.createDataFrame(list(zip(keys.tolist(), lon.tolist(), lat.tolist())), "key long, lon double, lat double")
    sites = spark.createDataFrame(list(zip(ids.tolist(), site_lon.tolist(), site_lat.tolist())), "site_id long, lon double, lat double")
    found = {r.key: (r.site_id, r.distance_m) for r in nearest_sites(points, sites, ["key"]).collect()}
    expected = nearest(keys, distances(lon, lat, site_lon, site_lat), ids)
    assert found.keys() == expected.keys()
    assert all(found[k][0] == site and abs(found[k][1] - apart) < 1e-5 for k, (site, apart) in expected.items())
    assert nearest_sites(points, sites.limit(0), ["key"]).count() == 0


def test_every_building_has_its_nearest_site(spark, sf001):
    nodes = pq.read_table(f"{sf001}/osm_nodes.parquet").to_pandas().sort_values("version").drop_duplicates("id", keep="last")
    nodes = nodes[nodes.lat.between(-90, 90) & nodes.lon.between(-180, 180)]
    sites = nodes[nodes.tags.apply(lambda t: dict(t).get("amenity") in ("hospital", "fire_station"))]
    ways = pq.read_table(f"{sf001}/osm_ways.parquet").to_pandas().sort_values("version").drop_duplicates("id", keep="last")
    buildings = set(ways[ways.tags.apply(lambda t: "building" in dict(t))].id)
    latest = dict(zip(ways.id, ways.version))
    rows = [r for r in way_coordinates(spark, sf001).collect() if r.id in buildings and r.version == latest[r.id]]
    keys = np.concatenate([[r.id] * len(r.lons) for r in rows])
    apart = distances(np.concatenate([r.lons for r in rows]), np.concatenate([r.lats for r in rows]), sites.lon.to_numpy(), sites.lat.to_numpy())
    expected = nearest(keys, apart, sites.id.to_numpy())
    found = {r.way_id: (r.site_id, r.distance_m) for r in building_emergency_access(spark, sf001).collect()}
    assert found.keys() == expected.keys() and len(found) > 50
    assert all(found[k][0] == site and abs(found[k][1] - apart) < 1e-5 for k, (site, apart) in expected.items())
    nowhere = building_emergency_access(spark, sf001, amenities=("none",)).collect()
    assert {r.way_id for r in nowhere} == expected.keys() and all(r.site_id is r.distance_m is None for r in nowhere)


def test_geojson_of_several_tasks_and_of_none(spark, scratch):
    rows = spark.range(25).selectExpr("id", "cast(null as string) note", "'a\"b' as name", "if(id = 3, null, '{\"type\":\"Point\",\"coordinates\":[1,2]}') geometry")
    write_geojson(rows.repartition(3), f"{scratch}/some")
    files = [json.loads(f.read_text())["features"] for f in Path(scratch, "some").glob("part-*")]
    assert len(files) == 3 and sorted(f["properties"]["id"] for c in files for f in c) == list(range(25))
    assert {json.dumps(f["geometry"]) for c in files for f in c if f["properties"]["id"] == 3} == {"null"}
    assert files[0][0]["properties"] | {"id": 0} == {"id": 0, "note": None, "name": 'a"b'}
    write_geojson(spark.range(8, numPartitions=4).filter("id > 6").selectExpr("id", "cast(null as string) geometry"), f"{scratch}/last")
    assert sum(len(json.loads(f.read_text())["features"]) for f in Path(scratch, "last").glob("part-*")) == 1
    write_geojson(rows.limit(0), f"{scratch}/some")
    assert [json.loads(f.read_text()) for f in Path(scratch, "some").glob("part-*")] == [{"type": "FeatureCollection", "features": []}]
