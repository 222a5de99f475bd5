"""GeoPackage feature layers as a Spark data source.

A GeoPackage is an SQLite file. The driver reads only its catalog tables
(layer names, columns, geometry column, CRS) and the rowid range of the
layer; the range is cut into partitions that tasks read with their own
SQLite connection. Each geometry loses its GeoPackage header and comes out as
standard WKB with the CRS in ``srid``. Files must be on a path every executor
can open (a shared mount), as SQLite reads local files.

Usage::

    register(spark)
    spark.read.format("geopackage").option("layer", "multipolygons").load("/data/areas.gpkg")
"""

from __future__ import annotations

import glob
import os
import sqlite3
import struct

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from cityscope.session import as_local_path

ROWS_PER_PARTITION = 50_000

# Envelope sizes in bytes by the GeoPackage header's envelope indicator.
ENVELOPE_BYTES = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}


def gpkg_to_wkb(blob: bytes | None) -> tuple[bytes | None, int | None]:
    """Split a GeoPackage geometry into ``(wkb, srs_id)``; empty or malformed gives ``(None, None)``."""
    if blob is None or len(blob) < 8 or blob[:2] != b"GP":
        return None, None
    flags = blob[3]
    order = "<" if flags & 1 else ">"
    envelope = (flags >> 1) & 7
    if envelope not in ENVELOPE_BYTES or flags & 0x10:
        return None, None
    (srs_id,) = struct.unpack_from(order + "i", blob, 4)
    start = 8 + ENVELOPE_BYTES[envelope]
    return (bytes(blob[start:]) if len(blob) > start else None), srs_id


def _spark_type(declared: str | None):
    t = (declared or "").upper()
    if t in ("INTEGER", "INT", "MEDIUMINT", "SMALLINT", "TINYINT"):
        return LongType()
    if t in ("REAL", "DOUBLE", "FLOAT"):
        return DoubleType()
    if t == "BOOLEAN":
        return BooleanType()
    if t == "BLOB":
        return BinaryType()
    return StringType()


def _files(path: str) -> list[str]:
    local = as_local_path(path)
    if os.path.isdir(local):
        return sorted(glob.glob(os.path.join(local, "**", "*.gpkg"), recursive=True))
    return [local]


def _layer_info(conn: sqlite3.Connection, layer: str | None):
    if layer is None:
        row = conn.execute("SELECT table_name FROM gpkg_contents WHERE data_type = 'features' "
                           "ORDER BY table_name LIMIT 1").fetchone()
        if row is None:
            raise ValueError("no feature layer in GeoPackage")
        layer = row[0]
    geom = conn.execute("SELECT column_name, srs_id FROM gpkg_geometry_columns WHERE table_name = ?",
                        (layer,)).fetchone()
    if geom is None:
        raise ValueError(f"{layer} is not a feature layer")
    cols = [(r[1], r[2]) for r in conn.execute(f'PRAGMA table_info("{layer}")')]
    return layer, geom[0], geom[1], cols


class GeoPackagePartition(InputPartition):
    def __init__(self, path: str, layer: str, lo: int, hi: int):
        super().__init__((path, layer, lo, hi))
        self.path, self.layer, self.lo, self.hi = path, layer, lo, hi


class GeoPackageReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType, geometry: str):
        self.options = options
        self.schema = schema
        self.geometry = geometry
        self.rows = int(options.get("rowsPerPartition", ROWS_PER_PARTITION))

    def partitions(self):
        parts = []
        for path in _files(self.options["path"]):
            with sqlite3.connect(f"file:{path}?mode=ro", uri=True) as conn:
                layer, *_ = _layer_info(conn, self.options.get("layer"))
                lo, hi = conn.execute(f'SELECT min(rowid), max(rowid) FROM "{layer}"').fetchone()
            if lo is None:
                continue
            for start in range(lo, hi + 1, self.rows):
                parts.append(GeoPackagePartition(path, layer, start, min(hi, start + self.rows - 1)))
        return parts or [GeoPackagePartition("", "", 1, 0)]

    def read(self, partition: GeoPackagePartition):
        if not partition.path:
            return
        names = [f.name for f in self.schema.fields if f.name != "srid"]
        with sqlite3.connect(f"file:{partition.path}?mode=ro", uri=True) as conn:
            cols = ", ".join(f'"{n}"' for n in names)
            cursor = conn.execute(f'SELECT {cols} FROM "{partition.layer}" WHERE rowid BETWEEN ? AND ?',
                                  (partition.lo, partition.hi))
            gi = names.index(self.geometry)
            for row in cursor:
                row = list(row)
                wkb, srid = gpkg_to_wkb(row[gi])
                row[gi] = wkb
                yield tuple(row) + (srid,)


class GeoPackageDataSource(DataSource):
    """``spark.read.format("geopackage")``: one feature layer, attributes plus WKB geometry and ``srid``."""

    @classmethod
    def name(cls):
        return "geopackage"

    def _info(self):
        path = _files(self.options["path"])[0]
        with sqlite3.connect(f"file:{path}?mode=ro", uri=True) as conn:
            return _layer_info(conn, self.options.get("layer"))

    def schema(self):
        _, geometry, _, cols = self._info()
        fields = [StructField(n, BinaryType() if n == geometry else _spark_type(t)) for n, t in cols]
        return StructType(fields + [StructField("srid", IntegerType())])

    def reader(self, schema: StructType):
        _, geometry, _, _ = self._info()
        return GeoPackageReader(self.options, schema, geometry)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(GeoPackageDataSource)


def read_geopackage(spark: SparkSession, path: str, layer: str | None = None,
                    rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """A feature layer of the GeoPackage file(s) at ``path`` (the first feature layer by default)."""
    register(spark)
    reader = spark.read.format("geopackage").option("path", path).option("rowsPerPartition", rows_per_partition)
    if layer:
        reader = reader.option("layer", layer)
    return reader.load()
