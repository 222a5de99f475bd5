"""OpenStreetMap PBF reader: files are indexed by block, blocks decode in parallel.

A PBF file is a sequence of length-prefixed blobs, each independently
compressed. Listing the blob headers (seeking past the bodies) gives a block
table; Spark spreads that table over tasks, and each task reads, inflates and
decodes its blocks with a small vectorised protocol-buffer decoder. A block
that fails to decode becomes an ``error`` row instead of failing the job
(or raises, in strict mode).
"""

from __future__ import annotations

import lzma
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityscope.sources.files import scan_files

# Every file is read; a larger minimum leaves out placeholders and stubs.
DEFAULT_MIN_BYTES = 0

BLOCK_SCHEMA = "path string, offset bigint, size bigint, type string, error string"

MEMBER_TYPES = ("node", "way", "relation")

ENTITY_ARROW_SCHEMA = pa.schema([
    ("kind", pa.string()), ("id", pa.int64()), ("version", pa.int32()), ("ts", pa.timestamp("us", tz="UTC")),
    ("lat", pa.float64()), ("lon", pa.float64()), ("tags", pa.map_(pa.string(), pa.string())),
    ("refs", pa.list_(pa.int64())),
    ("members", pa.list_(pa.struct([("type", pa.string()), ("ref", pa.int64()), ("role", pa.string())]))),
    ("path", pa.string()), ("offset", pa.int64()), ("error", pa.string()),
])

ENTITY_SCHEMA = ("kind string, id bigint, version int, ts timestamp, lat double, lon double, "
                 "tags map<string,string>, refs array<bigint>, "
                 "members array<struct<type:string,ref:bigint,role:string>>, path string, offset bigint, "
                 "error string")


class PbfError(ValueError):
    pass


def _varint(buf, pos: int) -> tuple[int, int]:
    result = 0
    shift = 0
    while True:
        if pos >= len(buf):
            raise PbfError("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result, pos
        shift += 7
        if shift > 70:
            raise PbfError("varint too long")


def fields(buf):
    """Iterate ``(field_number, wire_type, value)`` over a protocol-buffer message."""
    pos, n = 0, len(buf)
    while pos < n:
        key, pos = _varint(buf, pos)
        number, wire = key >> 3, key & 7
        if wire == 0:
            value, pos = _varint(buf, pos)
        elif wire == 2:
            length, pos = _varint(buf, pos)
            if pos + length > n:
                raise PbfError("truncated field")
            value = buf[pos:pos + length]
            pos += length
        elif wire == 1:
            value, pos = buf[pos:pos + 8], pos + 8
        elif wire == 5:
            value, pos = buf[pos:pos + 4], pos + 4
        else:
            raise PbfError(f"unsupported wire type {wire}")
        yield number, wire, value


def packed_varints(buf) -> np.ndarray:
    """All varints of a packed field, as uint64, decoded with array operations."""
    a = np.frombuffer(bytes(buf), dtype=np.uint8)
    if a.size == 0:
        return np.zeros(0, dtype=np.uint64)
    ends = np.flatnonzero(a < 0x80)
    if ends.size == 0 or ends[-1] != a.size - 1:
        raise PbfError("truncated packed field")
    starts = np.concatenate([[0], ends[:-1] + 1])
    owner = np.repeat(np.arange(ends.size), ends - starts + 1)
    shift = ((np.arange(a.size) - starts[owner]) * 7).astype(np.uint64)
    parts = (a & 0x7F).astype(np.uint64) << shift
    return np.bitwise_or.reduceat(parts, starts)


def zigzag(v: np.ndarray) -> np.ndarray:
    v = v.astype(np.uint64)
    return (v >> np.uint64(1)).astype(np.int64) ^ -(v & np.uint64(1)).astype(np.int64)


def _signed(v: int) -> int:
    return v - (1 << 64) if v >= (1 << 63) else v


def _zz(v: int) -> int:
    return (v >> 1) ^ -(v & 1)


def inflate_blob(blob) -> bytes:
    """Uncompressed bytes of a Blob message (raw, zlib, lzma or zstd)."""
    for number, _, value in fields(blob):
        if number == 1:
            return bytes(value)
        if number == 3:
            return zlib.decompress(bytes(value))
        if number == 4:
            return lzma.decompress(bytes(value))
        if number == 7:
            import zstandard
            return zstandard.ZstdDecompressor().decompress(bytes(value))
        if number in (5, 6):
            raise PbfError("unsupported blob compression")
    raise PbfError("empty blob")


def index_file(read_at, size: int):
    """Block table of one file: ``(offset, size, type, error)`` per blob, from headers only."""
    pos = 0
    out = []
    while pos < size:
        try:
            if pos + 4 > size:
                raise PbfError("truncated header length")
            (hlen,) = struct.unpack(">I", read_at(pos, 4))
            if hlen > 64 * 1024 or pos + 4 + hlen > size:
                raise PbfError("bad header length")
            btype, dsize = None, None
            for number, _, value in fields(read_at(pos + 4, hlen)):
                if number == 1:
                    btype = bytes(value).decode("utf-8")
                elif number == 3:
                    dsize = value
            if btype is None or dsize is None or pos + 4 + hlen + dsize > size:
                raise PbfError("bad blob header")
            out.append((pos + 4 + hlen, dsize, btype, None))
            pos += 4 + hlen + dsize
        except PbfError as err:
            out.append((pos, size - pos, None, f"index: {err}"))
            break
    return out


def _tags(keys, vals, strings):
    return [(strings[k], strings[v]) for k, v in zip(keys, vals)]


def _info_version_ts(buf, date_gran):
    version, ts = None, None
    for number, _, value in fields(buf):
        if number == 1:
            version = value
        elif number == 2:
            ts = _signed(value) * date_gran * 1000
    return version, ts


def decode_block(data: bytes):
    """Entities of one PrimitiveBlock as column lists."""
    strings, groups = [], []
    gran, lat_off, lon_off, date_gran = 100, 0, 0, 1000
    for number, _, value in fields(data):
        if number == 1:
            strings = [bytes(s).decode("utf-8") for n, _, s in fields(value) if n == 1]
        elif number == 2:
            groups.append(value)
        elif number == 17:
            gran = value
        elif number == 18:
            date_gran = value
        elif number == 19:
            lat_off = _signed(value)
        elif number == 20:
            lon_off = _signed(value)
    cols = {k: [] for k in ("kind", "id", "version", "ts", "lat", "lon", "tags", "refs", "members")}

    def add(kind, eid, version, ts, lat, lon, tags, refs, members):
        for k, v in zip(cols, (kind, eid, version, ts, lat, lon, tags, refs, members)):
            cols[k].append(v)

    for group in groups:
        for number, _, value in fields(group):
            if number == 2:
                _dense(value, strings, gran, lat_off, lon_off, date_gran, cols)
            elif number == 1:
                eid, keys, vals, version, ts, lat, lon = 0, [], [], None, None, 0, 0
                for n, _, v in fields(value):
                    if n == 1:
                        eid = _zz(v)
                    elif n == 2:
                        keys = packed_varints(v).tolist()
                    elif n == 3:
                        vals = packed_varints(v).tolist()
                    elif n == 4:
                        version, ts = _info_version_ts(v, date_gran)
                    elif n == 8:
                        lat = _zz(v)
                    elif n == 9:
                        lon = _zz(v)
                add("node", eid, version, ts, (lat_off + gran * lat) / 1e9, (lon_off + gran * lon) / 1e9,
                    _tags(keys, vals, strings), None, None)
            elif number == 3:
                eid, keys, vals, version, ts, refs = 0, [], [], None, None, []
                for n, _, v in fields(value):
                    if n == 1:
                        eid = _signed(v)
                    elif n == 2:
                        keys = packed_varints(v).tolist()
                    elif n == 3:
                        vals = packed_varints(v).tolist()
                    elif n == 4:
                        version, ts = _info_version_ts(v, date_gran)
                    elif n == 8:
                        refs = np.cumsum(zigzag(packed_varints(v))).tolist()
                add("way", eid, version, ts, None, None, _tags(keys, vals, strings), refs, None)
            elif number == 4:
                eid, keys, vals, version, ts, roles, mem, types = 0, [], [], None, None, [], [], []
                for n, _, v in fields(value):
                    if n == 1:
                        eid = _signed(v)
                    elif n == 2:
                        keys = packed_varints(v).tolist()
                    elif n == 3:
                        vals = packed_varints(v).tolist()
                    elif n == 4:
                        version, ts = _info_version_ts(v, date_gran)
                    elif n == 8:
                        roles = packed_varints(v).tolist()
                    elif n == 9:
                        mem = np.cumsum(zigzag(packed_varints(v))).tolist()
                    elif n == 10:
                        types = packed_varints(v).tolist()
                if not (len(roles) == len(mem) == len(types)):
                    raise PbfError("relation member arrays differ in length")
                members = [{"type": MEMBER_TYPES[t] if t < 3 else None, "ref": m, "role": strings[r]}
                           for r, m, t in zip(roles, mem, types)]
                add("relation", eid, version, ts, None, None, _tags(keys, vals, strings), None, members)
    return cols


def _dense(buf, strings, gran, lat_off, lon_off, date_gran, cols):
    ids = lats = lons = np.zeros(0, dtype=np.int64)
    kv = np.zeros(0, dtype=np.uint64)
    versions, stamps = None, None
    for number, _, value in fields(buf):
        if number == 1:
            ids = np.cumsum(zigzag(packed_varints(value)))
        elif number == 8:
            lats = np.cumsum(zigzag(packed_varints(value)))
        elif number == 9:
            lons = np.cumsum(zigzag(packed_varints(value)))
        elif number == 10:
            kv = packed_varints(value)
        elif number == 5:
            for n, _, v in fields(value):
                if n == 1:
                    versions = packed_varints(v).astype(np.int64)
                elif n == 2:
                    stamps = np.cumsum(zigzag(packed_varints(v))) * date_gran * 1000
    count = ids.size
    if lats.size != count or lons.size != count:
        raise PbfError("dense node arrays differ in length")
    tags = [[] for _ in range(count)]
    if kv.size:
        i, node = 0, 0
        values = kv.tolist()
        while i < len(values) and node < count:
            if values[i] == 0:
                node += 1
                i += 1
                continue
            tags[node].append((strings[values[i]], strings[values[i + 1]]))
            i += 2
    lat = (lat_off + gran * lats) / 1e9
    lon = (lon_off + gran * lons) / 1e9
    cols["kind"] += ["node"] * count
    cols["id"] += ids.tolist()
    cols["version"] += versions.tolist() if versions is not None else [None] * count
    cols["ts"] += stamps.tolist() if stamps is not None else [None] * count
    cols["lat"] += lat.tolist()
    cols["lon"] += lon.tolist()
    cols["tags"] += tags
    cols["refs"] += [None] * count
    cols["members"] += [None] * count


def _filesystem(path: str):
    from cityscope.session import arrow_filesystem

    return arrow_filesystem(path)


def _index_batches(batches):
    for batch in batches:
        rows = []
        for item in batch.to_pylist():
            path, size = item["path"], item["bytes"]
            filesystem, local = _filesystem(path)
            with filesystem.open_input_file(local) as f:
                def read_at(offset, length, f=f):
                    return f.read_at(length, offset)
                for offset, dsize, btype, error in index_file(read_at, int(size)):
                    rows.append((path, offset, dsize, btype, error))
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("path", "offset", "size", "type", "error"), r)) for r in rows],
            schema=pa.schema([("path", pa.string()), ("offset", pa.int64()), ("size", pa.int64()),
                              ("type", pa.string()), ("error", pa.string())]))


def osm_blocks(spark: SparkSession, path: str, min_bytes: int = DEFAULT_MIN_BYTES) -> DataFrame:
    """The block table of every ``.pbf`` file under ``path`` of at least ``min_bytes``."""
    files = scan_files(spark, path, ".pbf", min_bytes).select("path", "bytes")
    return files.mapInArrow(_index_batches, BLOCK_SCHEMA)


def _decode_batches(strict: bool):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                cols = {k: [] for k in ENTITY_ARROW_SCHEMA.names}
                try:
                    if row["error"]:
                        raise PbfError(row["error"])
                    filesystem, local = _filesystem(row["path"])
                    with filesystem.open_input_file(local) as f:
                        blob = f.read_at(row["size"], row["offset"])
                    decoded = decode_block(inflate_blob(blob))
                    n = len(decoded["id"])
                    cols.update(decoded)
                    cols["path"] = [row["path"]] * n
                    cols["offset"] = [row["offset"]] * n
                    cols["error"] = [None] * n
                except (PbfError, zlib.error, lzma.LZMAError, IndexError, UnicodeDecodeError, ValueError) as err:
                    if strict:
                        raise
                    cols = {k: [None] for k in ENTITY_ARROW_SCHEMA.names}
                    cols.update(kind=["error"], path=[row["path"]], offset=[row["offset"]], error=[str(err)])
                yield pa.RecordBatch.from_pydict(cols, schema=ENTITY_ARROW_SCHEMA)
    return run


def decode_osm(spark: SparkSession, path: str, min_bytes: int = DEFAULT_MIN_BYTES, strict: bool = False) -> DataFrame:
    """All entities (and ``error`` rows for corrupt blocks) of the PBF files under ``path``.

    Data blocks are spread over all tasks before decoding, so one large file
    is decoded by many tasks.
    """
    blocks = osm_blocks(spark, path, min_bytes).filter(F.col("type").isNull() | (F.col("type") == "OSMData"))
    parallelism = spark.sparkContext.defaultParallelism
    blocks = blocks.repartition(parallelism)
    return blocks.mapInArrow(_decode_batches(strict), ENTITY_SCHEMA)


def read_osm(spark: SparkSession, path: str, entity: str = "node", min_bytes: int = DEFAULT_MIN_BYTES,
             strict: bool = False) -> DataFrame:
    """Entities of one kind in the table layout of the decoded extract."""
    rows = decode_osm(spark, path, min_bytes, strict).filter(F.col("kind") == entity)
    if entity == "node":
        return rows.select("id", "lat", "lon", "version", "ts", "tags")
    if entity == "way":
        return rows.select("id", "version", "refs", "tags")
    return rows.select("id", "version", "members", "tags")
