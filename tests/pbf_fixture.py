"""Hand-assembled OSM PBF bytes for reader tests (made-up entities).

Written directly from the published format description, independently of
any encoder used elsewhere, so reader and writer cannot share a mistake.
"""

import zlib


def uvarint(n):
    n &= 0xFFFFFFFFFFFFFFFF
    out = b""
    while n >= 0x80:
        out += bytes([(n & 0x7F) | 0x80])
        n >>= 7
    return out + bytes([n])


def sint(n):
    return uvarint((n << 1) if n >= 0 else ((-n) << 1) - 1)


def field(num, wire, payload):
    return uvarint((num << 3) | wire) + payload


def lenfield(num, data):
    return field(num, 2, uvarint(len(data)) + data)


def packed_u(num, xs):
    return lenfield(num, b"".join(uvarint(x) for x in xs))


def packed_s_delta(num, xs):
    out, prev = b"", 0
    for x in xs:
        out += sint(x - prev)
        prev = x
    return lenfield(num, out)


def file_block(kind, payload, compress=True):
    blob = (field(2, 0, uvarint(len(payload))) + lenfield(3, zlib.compress(payload))) if compress \
        else lenfield(1, payload)
    header = lenfield(1, kind) + field(3, 0, uvarint(len(blob)))
    return len(header).to_bytes(4, "big") + header + blob


STRINGS = [b"", b"amenity", b"cafe", b"highway", b"residential", b"outer", b"type", b"multipolygon"]


def data_block():
    table = b"".join(lenfield(1, s) for s in STRINGS)
    ids = [101, 102, 105]
    lats = [515000000, 515100000, -10]        # units of 100 nanodegrees
    lons = [-1000000, -1200000, 1800000000]
    kv = [1, 2, 0, 0, 0]                        # node 101 amenity=cafe; others none
    info = packed_u(1, [3, 1, 2]) + packed_s_delta(2, [1600000000, 1600000100, 1600000200])
    dense = packed_s_delta(1, ids) + lenfield(5, info) + packed_s_delta(8, lats) + packed_s_delta(9, lons) \
        + packed_u(10, kv)
    way = field(1, 0, uvarint(200)) + packed_u(2, [3]) + packed_u(3, [4]) + lenfield(4, field(1, 0, uvarint(4))) \
        + packed_s_delta(8, [101, 102, 105, 101])
    rel = field(1, 0, uvarint(300)) + packed_u(2, [6]) + packed_u(3, [7]) + lenfield(4, field(1, 0, uvarint(2))) \
        + packed_u(8, [5, 0]) + packed_s_delta(9, [200, 101]) + packed_u(10, [1, 0])
    groups = lenfield(2, lenfield(2, dense)) + lenfield(2, lenfield(3, way)) + lenfield(2, lenfield(4, rel))
    return lenfield(1, table) + groups


def pbf_file(corrupt_second=False, pad_to=None):
    header = lenfield(4, b"OsmSchema-V0.6") + lenfield(4, b"DenseNodes")
    parts = [file_block(b"OSMHeader", header), file_block(b"OSMData", data_block())]
    if corrupt_second:
        good = file_block(b"OSMData", data_block(), compress=False)
        parts.append(good[:-7] + b"\xff" * 7)
    else:
        parts.append(file_block(b"OSMData", data_block(), compress=False))
    data = b"".join(parts)
    if pad_to is not None:
        # A header-only filler block (type OSMHeader) pads the file to an exact size.
        filler_len = pad_to - len(data)
        for extra in range(filler_len, 0, -1):
            filler = file_block(b"OSMHeader", b"\x00" * extra, compress=False)
            if len(filler) == filler_len:
                return data + filler
        raise ValueError("cannot pad")
    return data
