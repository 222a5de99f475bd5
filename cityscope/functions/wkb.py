"""Well-known-binary (WKB) Polygon and MultiPolygon decoding and encoding.

Small per-geometry helpers used inside Arrow-batched tasks; the rows are
partitioned and shuffled by Spark.
"""

from __future__ import annotations

import struct

import numpy as np

WKB_POLYGON = 3
WKB_MULTIPOLYGON = 6

class WkbError(ValueError):
    pass


def _read_polygon(buf: memoryview, pos: int, order: str) -> tuple[list[np.ndarray], int]:
    (n_rings,) = struct.unpack_from(order + "I", buf, pos)
    pos += 4
    rings = []
    for _ in range(n_rings):
        (n_points,) = struct.unpack_from(order + "I", buf, pos)
        pos += 4
        end = pos + 16 * n_points
        if end > len(buf):
            raise WkbError("truncated ring")
        coords = np.frombuffer(buf[pos:end], dtype=np.dtype("<f8" if order == "<" else ">f8")).reshape(-1, 2)
        rings.append(coords.astype(np.float64))
        pos = end
    return rings, pos


def _header(buf: memoryview, pos: int) -> tuple[str, int, int]:
    if pos + 5 > len(buf):
        raise WkbError("truncated header")
    flag = buf[pos]
    if flag not in (0, 1):
        raise WkbError("bad byte order")
    order = "<" if flag == 1 else ">"
    (gtype,) = struct.unpack_from(order + "I", buf, pos + 1)
    return order, gtype, pos + 5


def decode_polygonal(data: bytes | None) -> tuple[int, list[list[np.ndarray]]] | None:
    """Decode a WKB Polygon or MultiPolygon to ``(type, polygons)``.

    ``polygons`` is a list of polygons, each a list of rings, each an ``(n, 2)``
    array of (x, y). Returns None for NULL, undecodable or other geometry types.
    """
    if data is None:
        return None
    buf = memoryview(bytes(data))
    try:
        order, gtype, pos = _header(buf, 0)
        if gtype == WKB_POLYGON:
            rings, pos = _read_polygon(buf, pos, order)
            polygons = [rings]
        elif gtype == WKB_MULTIPOLYGON:
            (n_polys,) = struct.unpack_from(order + "I", buf, pos)
            pos += 4
            polygons = []
            for _ in range(n_polys):
                sub_order, sub_type, pos = _header(buf, pos)
                if sub_type != WKB_POLYGON:
                    return None
                rings, pos = _read_polygon(buf, pos, sub_order)
                polygons.append(rings)
        else:
            return None
    except (struct.error, WkbError, ValueError):
        return None
    if pos != len(buf):
        return None
    return gtype, polygons


def _encode_polygon(rings: list[np.ndarray]) -> bytes:
    out = [struct.pack("<BII", 1, WKB_POLYGON, len(rings))]
    for ring in rings:
        out.append(struct.pack("<I", len(ring)))
        out.append(np.ascontiguousarray(ring, dtype="<f8").tobytes())
    return b"".join(out)


def encode_polygonal(gtype: int, polygons: list[list[np.ndarray]]) -> bytes:
    """Little-endian WKB of the same type and layout as decoded."""
    if gtype == WKB_POLYGON:
        return _encode_polygon(polygons[0])
    return struct.pack("<BII", 1, WKB_MULTIPOLYGON, len(polygons)) + b"".join(_encode_polygon(p) for p in polygons)
