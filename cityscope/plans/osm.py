"""OpenStreetMap jobs over the decoded node, way and relation tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityscope.operators import geo, graph, osm
from cityscope.operators.nearest import nearest_sites
from cityscope.operators.upsert import upsert_parquet
from cityscope.operators.joins import grid_cells, grid_pair_counts, join_small
from cityscope.plans.inputs import CLEAN_WEATHER_ROWS_SQL, clean_weather_rows
from cityscope.session import fresh_dir
from cityscope.sinks.geoparquet import write_geoparquet
from cityscope.sinks.tables import compact, write_append, write_overwrite
from cityscope.tables import materialize, read_table

NODE_COLUMNS = ["id", "version", "lat", "lon", "ts", "tags"]


def _nodes(spark, root):
    return read_table(spark, root, "osm_nodes")


def _ways(spark, root):
    return read_table(spark, root, "osm_ways")


def _relations(spark, root):
    return read_table(spark, root, "osm_relations")


def latest_node_versions(spark: SparkSession, root: str) -> DataFrame:
    """The current version of each node, locations unfiltered."""
    return osm.latest_versions(_nodes(spark, root)).select(*NODE_COLUMNS)


def merge_into_node_table(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Upsert a batch of node edits into the current node table at ``path``.

    Only a greater version replaces a stored row, so replaying a batch changes
    nothing.
    """
    return upsert_parquet(spark, batch.select(*NODE_COLUMNS), path, ["id"], [F.col("version").desc()])


def merge_node_versions(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Upsert the node edits into a current node table, then replay them (no change)."""
    path = path or fresh_dir(spark, "current_nodes")
    nodes = _nodes(spark, root)
    merge_into_node_table(spark, nodes, path)
    return merge_into_node_table(spark, nodes, path)


def node_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of current nodes carrying each tag key and value."""
    cur = osm.latest_versions(_nodes(spark, root))
    return (cur.select(F.explode("tags").alias("key", "value"))
            .groupBy("key", "value").agg(F.count(F.lit(1)).alias("nodes")))


def grid_node_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current nodes per 0.01-degree cell, and those with tags.

    Current nodes hold each id once, so plain counts are distinct counts and
    the aggregation combines map-side without a distinct-expansion shuffle.
    """
    cur = grid_cells(osm.current_nodes(_nodes(spark, root)))
    return (cur.groupBy("lat_round", "lon_round")
            .agg(F.count(F.lit(1)).alias("nodes"), F.count_if(F.size("tags") > 0).alias("tagged")))


def ingest_osm_nodes(spark: SparkSession, root: str, bbox: Sequence[float] | None = None) -> DataFrame:
    """Decoded nodes as node-table rows: valid locations, optional box, JSON tags."""
    return osm.ingest_nodes(_nodes(spark, root), bbox)


def write_node_table(spark: SparkSession, root: str, path: str, bbox: Sequence[float] | None = None) -> str:
    """Append the ingested nodes to the processed node table at ``path``."""
    return write_append(ingest_osm_nodes(spark, root, bbox), path)


def compact_node_table(spark: SparkSession, root: str, files: int = 10) -> DataFrame:
    """Write the node table, then rewrite it as at most ``files`` files elsewhere."""
    src = write_node_table(spark, root, fresh_dir(spark, "nodes"))
    dst = compact(spark, src, fresh_dir(spark, "nodes_compacted"), files)
    return spark.read.parquet(dst)


GRID_SCORE_PER_PAIR = 0.1


def uvi_grid(weather: DataFrame, nodes: DataFrame) -> DataFrame:
    """Grid index: reading x node pairs per 0.01-degree cell, scored as a tenth of the count.

    Each side is counted per cell before the join, so the pair product is
    computed, never materialised.
    """
    readings = (weather.filter(F.col("dt").isNotNull() & F.col("coord").isNotNull())
                .select(F.col("coord.lat").alias("lat"), F.col("coord.lon").alias("lon")))
    pairs = grid_pair_counts(readings, nodes.select("lat", "lon"))
    return pairs.select("lat_round", "lon_round", F.col("pairs").alias("geo_density"),
                        (F.col("pairs") * F.lit(GRID_SCORE_PER_PAIR)).alias("uvi"))


def uvi_grid_index(spark: SparkSession, root: str) -> DataFrame:
    """Grid index over the landed weather documents and the ingested node table."""
    return uvi_grid(clean_weather_rows(spark, root), ingest_osm_nodes(spark, root))


def write_uvi_grid_index(spark: SparkSession, root: str, path: str) -> str:
    return write_overwrite(uvi_grid_index(spark, root), path)


def way_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Ordered coordinate lists of the ways whose refs all resolve."""
    return osm.way_coordinates(_ways(spark, root), _nodes(spark, root))


def dangling_way_refs(spark: SparkSession, root: str) -> DataFrame:
    """Way references to nodes missing from the extract."""
    return osm.dangling_refs(_ways(spark, root), _nodes(spark, root))


def incomplete_relations(spark: SparkSession, root: str) -> DataFrame:
    """Relations with members missing from the extract."""
    return osm.incomplete_relations(_relations(spark, root), _nodes(spark, root), _ways(spark, root))


def extract_london_box(spark: SparkSession, root: str, bbox: Sequence[float] = osm.LONDON_BOX) -> DataFrame:
    """Entities of the box cut around London."""
    return osm.extract_bbox(_nodes(spark, root), _ways(spark, root), _relations(spark, root), bbox)


def _highway_ways(ways: DataFrame) -> DataFrame:
    latest = osm.latest_versions(ways)
    return latest.filter(F.col("tags").getItem("highway").isNotNull())


def way_lengths_by_highway(spark: SparkSession, root: str) -> DataFrame:
    """Number and total length (km) of resolvable highway ways per highway class."""
    ways = _highway_ways(_ways(spark, root))
    coords = osm.way_coordinates(ways, _nodes(spark, root))
    kinds = ways.select("id", "version", F.col("tags").getItem("highway").alias("highway"))
    lengths = coords.join(kinds, ["id", "version"]).select("highway", osm.line_length_m().alias("_m"))
    return lengths.groupBy("highway").agg(F.count(F.lit(1)).alias("ways"),
                                          (F.sum("_m") / F.lit(1000.0)).alias("length_km"))


def road_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Component (least node id) and component size of every node of the highway network."""
    ways = _highway_ways(_ways(spark, root)).select("id", "refs")
    vertices = ways.select(F.explode("refs").alias("vertex"))
    n = F.size("refs")
    edges = ways.select(F.explode(F.when(n > 1, F.arrays_zip(
        F.slice("refs", 1, n - 1).alias("a"), F.slice("refs", 2, n - 1).alias("b")))).alias("e")).select("e.a", "e.b")
    labels = graph.connected_components(vertices, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return join_small(labels, sizes, "component").select(
        F.col("vertex").alias("node_id"), "component", "size")


def point_features(nodes: DataFrame) -> DataFrame:
    """Tagged current nodes as WKB points: ``(osm_id, name, tags, geometry)``."""
    tagged = osm.current_nodes(nodes).filter(F.size("tags") > 0)
    return tagged.select(F.col("id").alias("osm_id"), F.col("tags").getItem("name").alias("name"), "tags", geo.point_geometry("lon", "lat").alias("geometry"))


def line_features(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Tagged current ways whose refs all resolve as WKB lines: ``(osm_id, name, tags, geometry)``.

    Closed ways are areas and left out, unless they are roads.
    """
    tagged = osm.latest_versions(ways).filter((F.size("tags") > 0) & (F.size("refs") >= 2))
    lines = osm.way_coordinates(tagged, nodes).join(tagged.select("id", "tags"), "id")
    kept = lines.filter(~F.col("closed") | F.map_contains_key("tags", F.lit("highway")))
    return kept.select(F.col("id").alias("osm_id"), F.col("tags").getItem("name").alias("name"), "tags", geo.line_geometry("lons", "lats").alias("geometry"))


def osm_points_lines_geoparquet(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the extract's tagged points and lines as GeoParquet layers ``points`` and ``lines`` under ``path``, and read both back."""
    path = path or fresh_dir(spark, "osm_layers")
    write_geoparquet(point_features(_nodes(spark, root)), f"{path}/points", geometry_types=("Point",))
    write_geoparquet(line_features(_ways(spark, root), _nodes(spark, root)), f"{path}/lines", geometry_types=("LineString",))
    layer = lambda name: spark.read.parquet(f"{path}/{name}").select(F.lit(name).alias("layer"), "*")
    return layer("points").unionByName(layer("lines"))


EMERGENCY_AMENITIES = ("hospital", "fire_station")


def building_emergency_access(spark: SparkSession, root: str, amenities: Sequence[str] = EMERGENCY_AMENITIES) -> DataFrame:
    """Distance from every building to its nearest hospital or fire station; NULL if the extract has none.

    A building is a current way with the tag ``building`` whose refs all resolve, and is as near as its nearest node.
    """
    nodes = _nodes(spark, root)
    tagged = osm.latest_versions(_ways(spark, root)).filter(F.map_contains_key("tags", F.lit("building")))
    outlines = materialize(osm.way_coordinates(tagged, nodes).select(F.col("id").alias("way_id"), "lons", "lats"), "buildings")
    corners = outlines.select("way_id", F.explode(F.array_distinct(F.arrays_zip("lons", "lats"))).alias("at")).select(
        "way_id", F.col("at.lons").alias("lon"), F.col("at.lats").alias("lat"))
    sites = osm.current_nodes(nodes).filter(F.col("tags").getItem("amenity").isin(*amenities)).select(F.col("id").alias("site_id"), "lon", "lat")
    return outlines.select("way_id").join(nearest_sites(corners, sites, ["way_id"]), "way_id", "left").select("way_id", "site_id", "distance_m")


# Reference SQL (DuckDB) over the raw OSM tables.
LATEST_NODE_VERSIONS_SQL = """
SELECT DISTINCT id, version, lat, lon, CAST(ts AS TIMESTAMP) AS ts, tags FROM osm_nodes
WHERE (id, version) IN (SELECT (id, max(version)) FROM osm_nodes GROUP BY id)
"""

GRID_NODE_COUNTS_SQL = """
WITH cur AS (
  SELECT DISTINCT id, lat, lon, cardinality(tags) > 0 AS tagged FROM osm_nodes
  WHERE (id, version) IN (SELECT (id, max(version)) FROM osm_nodes GROUP BY id)
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
SELECT CAST(round(CAST(lat AS DECIMAL(12, 7)), 2) AS DOUBLE) AS lat_round,
       CAST(round(CAST(lon AS DECIMAL(12, 7)), 2) AS DOUBLE) AS lon_round,
       count(DISTINCT id) AS nodes, count(DISTINCT id) FILTER (WHERE tagged) AS tagged
FROM cur GROUP BY ALL
"""

UVI_GRID_INDEX_SQL = f"""
WITH w AS (
  SELECT CAST(round(CAST(coord.lat AS DECIMAL(12, 7)), 2) AS DOUBLE) AS lat_round,
         CAST(round(CAST(coord.lon AS DECIMAL(12, 7)), 2) AS DOUBLE) AS lon_round
  FROM ({CLEAN_WEATHER_ROWS_SQL}) WHERE dt IS NOT NULL AND coord IS NOT NULL
    AND coord.lat IS NOT NULL AND coord.lon IS NOT NULL),
n AS (
  SELECT CAST(round(CAST(lat AS DECIMAL(12, 7)), 2) AS DOUBLE) AS lat_round,
         CAST(round(CAST(lon AS DECIMAL(12, 7)), 2) AS DOUBLE) AS lon_round
  FROM osm_nodes WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
SELECT lat_round, lon_round, count(*) AS geo_density, count(*) * 0.1 AS uvi
FROM w JOIN n USING (lat_round, lon_round) GROUP BY ALL
"""

DANGLING_WAY_REFS_SQL = """
SELECT DISTINCT way_id, version, CAST(position AS INTEGER) AS position, ref
FROM (SELECT id AS way_id, version, unnest(refs) AS ref, generate_subscripts(refs, 1) AS position FROM osm_ways)
WHERE ref NOT IN (SELECT id FROM osm_nodes)
"""


def ingest_pbf_nodes(spark: SparkSession, src: str, dst: str, bbox: Sequence[float] | None = None,
                     min_bytes: int = 0) -> DataFrame:
    """Decode the PBF files under ``src`` and append their nodes to the node table at ``dst``.

    Files under ``min_bytes`` are skipped; corrupt blocks are left out (see
    :func:`cityscope.sources.osm_pbf.decode_osm` for the report).
    """
    from cityscope.sources.osm_pbf import read_osm

    write_append(osm.ingest_nodes(read_osm(spark, src, "node", min_bytes), bbox), dst)
    return spark.read.parquet(dst)

CURRENT_NODES_SQL = """
SELECT DISTINCT id, version, lat, lon, tags FROM osm_nodes
WHERE (id, version) IN (SELECT (id, max(version)) FROM osm_nodes GROUP BY id)
"""

NODE_TAG_COUNTS_SQL = f"""
SELECT e.key, e.value, count(*) AS nodes
FROM (SELECT unnest(map_entries(tags)) AS e FROM ({CURRENT_NODES_SQL})) GROUP BY ALL
"""

WAY_COORDINATES_SQL = f"""
WITH cur AS (SELECT id, lat, lon FROM ({CURRENT_NODES_SQL})
             WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
w AS (SELECT DISTINCT id, version, refs FROM osm_ways),
e AS (SELECT id, version, len(refs) AS n, refs[1] = refs[len(refs)] AND len(refs) >= 4 AS closed,
             unnest(refs) AS ref, generate_subscripts(refs, 1) AS i FROM w),
p AS (SELECT e.*, cur.lon, cur.lat FROM e LEFT JOIN cur ON cur.id = e.ref)
SELECT id, version, coalesce(any_value(closed), false) AS closed, list(lon ORDER BY i) AS lons, list(lat ORDER BY i) AS lats
FROM p GROUP BY id, version HAVING count(lon) = any_value(n) AND any_value(n) > 0
"""

WAY_LENGTHS_BY_HIGHWAY_SQL = f"""
WITH cur AS (SELECT id, lat, lon FROM ({CURRENT_NODES_SQL})
             WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
lw AS (SELECT DISTINCT id, version, refs, tags['highway'] AS highway FROM osm_ways
       WHERE (id, version) IN (SELECT (id, max(version)) FROM osm_ways GROUP BY id)),
hw AS (SELECT * FROM lw WHERE highway IS NOT NULL),
e AS (SELECT id, highway, len(refs) AS n, unnest(refs) AS ref, generate_subscripts(refs, 1) AS i FROM hw),
p AS (SELECT e.*, cur.lat, cur.lon FROM e LEFT JOIN cur ON cur.id = e.ref),
ok AS (SELECT id FROM p GROUP BY id HAVING count(lat) = any_value(n)),
seg AS (SELECT id, highway, lat, lon, lag(lat) OVER (PARTITION BY id ORDER BY i) AS plat,
               lag(lon) OVER (PARTITION BY id ORDER BY i) AS plon FROM p WHERE id IN (SELECT id FROM ok)),
d AS (SELECT id, any_value(highway) AS highway,
             coalesce(sum(CASE WHEN plat IS NOT NULL THEN 2 * 6371008.8 * asin(least(1.0, sqrt(
               pow(sin(radians(lat - plat) / 2), 2)
               + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)))) END), 0.0) AS m
      FROM seg GROUP BY id)
SELECT highway, count(*) AS ways, sum(m) / 1000.0 AS length_km FROM d GROUP BY highway
"""

EXTRACT_LONDON_BOX_SQL = """
WITH inside AS (SELECT DISTINCT id, version FROM osm_nodes
                WHERE lon BETWEEN -0.489 AND 0.236 AND lat BETWEEN 51.28 AND 51.686),
refs AS (SELECT DISTINCT id, version, unnest(refs) AS ref FROM osm_ways),
kw AS (SELECT DISTINCT id, version FROM refs WHERE ref IN (SELECT id FROM inside)),
kn AS (SELECT * FROM inside
       UNION SELECT DISTINCT id, version FROM osm_nodes
       WHERE id IN (SELECT ref FROM refs WHERE (id, version) IN (SELECT (id, version) FROM kw))),
m AS (SELECT id, version, unnest(members) AS mm FROM osm_relations),
kr AS (SELECT DISTINCT id, version FROM m
       WHERE (mm.type = 'node' AND mm.ref IN (SELECT id FROM kn))
          OR (mm.type = 'way' AND mm.ref IN (SELECT id FROM kw)))
SELECT 'node' AS kind, id, version FROM kn
UNION ALL SELECT 'way', id, version FROM kw
UNION ALL SELECT 'relation', id, version FROM kr
"""

INCOMPLETE_RELATIONS_SQL = """
WITH m AS (SELECT id, unnest(members) AS mm FROM osm_relations),
c AS (SELECT id, CASE WHEN mm.type = 'node' AND mm.ref IN (SELECT id FROM osm_nodes) THEN 0
                      WHEN mm.type = 'way' AND mm.ref IN (SELECT id FROM osm_ways) THEN 0
                      WHEN mm.type = 'relation' AND mm.ref IN (SELECT id FROM osm_relations) THEN 0
                      ELSE 1 END AS missing FROM m)
SELECT id, CAST(sum(missing) AS INTEGER) AS missing, CAST(count(*) AS INTEGER) AS total
FROM c GROUP BY id HAVING sum(missing) > 0
"""

INGEST_OSM_NODES_SQL = """
SELECT id, lat, lon, CASE WHEN tags IS NULL THEN '{}' ELSE CAST(to_json(tags) AS VARCHAR) END AS tags
FROM osm_nodes WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
"""

COMPACT_NODE_TABLE_SQL = INGEST_OSM_NODES_SQL
