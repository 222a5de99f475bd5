"""Fingerprints of documents that tell which paragraphs two versions don't share.

A fingerprint is an invertible Bloom lookup table: every paragraph's 64-bit
digest is added to three cells, each of which keeps a count, the exclusive-or of
its digests and that of their checksums. Subtracting two tables cancels what the
versions share. Cells left with a single digest give it away; taking it out of
its other cells frees more digests, until all that differ are known.

Stored fingerprints are all that a comparison needs. A table is built as large as it
takes to recover everything in it, and halving one is adding up neighbouring cells, so
tables of different sizes can be subtracted. If too much differs for the smaller
size, both are emptied and what they held goes into larger tables.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cityscope.llm.words import mix

# Cells of the smallest fingerprint, enough for about six paragraphs; larger ones hold twice as many, four times, and so on.
CELLS = 12
_HASHES = 3
_CHECK = np.uint64(0xA24BAED4963EE407)
_CELL = np.dtype([("count", "<i4"), ("digest", "<u8"), ("check", "<u4")])
# Tables that are worked on together hold about this many cells, which fit the CPU's cache.
_TOGETHER = 1 << 17
# Rows of which a task holds all versions' fingerprints at a time.
_ROWS = 1000


def paragraphs(text: Column) -> Column:
    """Digests of a text's paragraphs as ``array<long>``, blank ones left out; empty for null.

    A line ends a paragraph, and so does a sentence, so that a change within a
    long line leaves the rest of it alike.
    """
    pieces = F.transform(F.split(F.coalesce(text, F.lit("")), r"\n|(?<=[.!?]) "), lambda p: F.trim(p))
    return F.transform(F.filter(pieces, lambda p: p != ""), lambda p: F.xxhash64(p))


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All digests of the rows and each one's row; the k-th repeat in a row is another digest."""
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    rows = np.repeat(np.arange(len(lists)), lengths)
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    same = np.r_[False, (values[1:] == values[:-1]) & (rows[1:] == rows[:-1])]
    at = np.arange(len(values))
    repeat = at - np.maximum.accumulate(np.where(same, 0, at))
    return np.where(same, mix(values + repeat.astype(np.uint64)), values), rows


class Tables:
    """Lookup tables of ``cells`` cells for ``rows`` rows, side by side."""

    def __init__(self, rows: int, cells: int, content: np.ndarray | None = None):
        self.rows, self.cells = rows, cells
        # An array per field: scattered updates of one packed array are several times slower.
        self.count, self.digest, self.check = (
            np.zeros(rows * cells, dtype=_CELL[f]) if content is None else content[f].copy() for f in _CELL.names)

    def content(self) -> np.ndarray:
        packed = np.empty(self.rows * self.cells, dtype=_CELL)
        for field in _CELL.names:
            packed[field] = getattr(self, field)
        return packed

    def add(self, digests: np.ndarray, rows: np.ndarray, times: np.ndarray | int) -> None:
        checks, part = _check(digests), self.cells // _HASHES
        for k in range(_HASHES):
            place = (mix(digests + np.uint64(k + 1)) >> np.uint64(32)) * np.uint64(part) >> np.uint64(32)
            cell = rows * self.cells + k * part + place.astype(np.int64)
            np.add.at(self.count, cell, times)
            np.bitwise_xor.at(self.digest, cell, digests)
            np.bitwise_xor.at(self.check, cell, checks)

    def folded(self, cells: int) -> Tables:
        """The same rows in tables of fewer cells."""
        if cells == self.cells:
            return self
        small, near = Tables(self.rows, cells), (self.rows * cells, -1)
        small.count = self.count.reshape(near).sum(axis=1, dtype=np.int32)
        small.digest = np.bitwise_xor.reduce(self.digest.reshape(near), axis=1)
        small.check = np.bitwise_xor.reduce(self.check.reshape(near), axis=1)
        return small

    def minus(self, other: Tables) -> Tables:
        left = Tables(self.rows, self.cells)
        left.count, left.digest, left.check = self.count - other.count, self.digest ^ other.digest, self.check ^ other.check
        return left

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Take out what the tables hold: digests, their rows and signs; and which rows came out whole."""
        found = []
        while True:
            cell = np.flatnonzero(np.abs(self.count) == 1)
            cell = cell[_check(self.digest[cell]) == self.check[cell]]
            if not len(cell):
                break
            digests, rows, signs = self.digest[cell], cell // self.cells, self.count[cell]
            first = np.unique(mix(rows.astype(np.uint64)) ^ digests, return_index=True)[1]
            found.append((digests[first], rows[first], signs[first]))
            self.add(digests[first], rows[first], -signs[first])
        left = (self.count != 0) | (self.digest != 0) | (self.check != 0)
        return *_joined(found), ~left.reshape(self.rows, self.cells).any(axis=1)


def _check(digests: np.ndarray) -> np.ndarray:
    return (mix(digests ^ _CHECK) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _joined(found: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests, rows and signs of several finds as one."""
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.uint64), np.empty(0, int), np.empty(0, int))


def _slices(rows: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    step = max(1, _TOGETHER // cells)
    return (rows[at:at + step] for at in range(0, len(rows), step))


def _filled(values: np.ndarray, rows: np.ndarray, signs: np.ndarray, own: np.ndarray, cells: int) -> Tables:
    """Tables of the rows ``own``, ascending, from digests sorted by row."""
    low, high = np.searchsorted(rows, [own[0], own[-1] + 1])
    place = np.searchsorted(own, rows[low:high])
    here = own[np.minimum(place, len(own) - 1)] == rows[low:high]
    tables = Tables(len(own), cells)
    tables.add(values[low:high][here], place[here], signs[low:high][here])
    return tables


def _fingerprints(digests: pa.Array) -> pa.Array:
    values, rows = _flat(digests)
    signs, out = np.ones(len(values), dtype=np.int32), np.empty(len(digests), dtype=object)
    need = 1.5 * np.diff(digests.offsets.to_numpy()) / CELLS
    cells = CELLS << np.ceil(np.log2(np.maximum(need, 1))).astype(np.int64)
    todo = np.arange(len(digests))
    while len(todo):
        failed = []
        for size in np.unique(cells[todo]):
            for own in _slices(todo[cells[todo] == size], size):
                tables = _filled(values, rows, signs, own, size)
                data = tables.content().tobytes()
                whole = tables.peel()[-1]
                length = len(data) // len(own)
                for k in np.flatnonzero(whole):
                    out[own[k]] = base64.b64encode(data[k * length:(k + 1) * length]).decode()
                failed.append(own[~whole])
        todo = np.sort(np.concatenate(failed))
        cells[todo] *= 2
    return pa.array(out, pa.string())


def _stored(fingerprints: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """The tables' bytes and their numbers of cells."""
    data = [base64.b64decode(x) if x else bytes(CELLS * _CELL.itemsize) for x in fingerprints.to_pylist()]
    return data, np.array([len(x) // _CELL.itemsize for x in data], dtype=np.int64)


def _tables(data: list[bytes], own: np.ndarray, cells: int) -> Tables:
    return Tables(len(own), cells, np.frombuffer(b"".join([data[k] for k in own]), dtype=_CELL))


def _emptied(data: list[bytes], sizes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All digests in the tables of the given rows, and each one's row."""
    found = []
    for cells in np.unique(sizes[rows]):
        for own in _slices(rows[sizes[rows] == cells], cells):
            digests, row, sign, _ = _tables(data, own, cells).peel()
            found.append((digests, own[row], sign))
    return _joined(found)[:2]


def _differences(old: pa.Array, new: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Digests that only one version has, their rows, and 1 for the old or -1 for the new version; and the digests in both tables of each row."""
    (before, a), (after, b) = _stored(old), _stored(new)
    found, failed, held = [], [np.empty(0, int)], np.zeros(len(old), dtype=np.int64)
    for x, y in np.unique(np.stack([a, b], axis=1), axis=0):
        for own in _slices(np.flatnonzero((a == x) & (b == y)), max(x, y)):
            left, right = _tables(before, own, x), _tables(after, own, y)
            held[own] = sum(t.count.reshape(len(own), -1).sum(axis=1) for t in (left, right)) // _HASHES
            digests, row, sign, whole = left.folded(min(x, y)).minus(right.folded(min(x, y))).peel()
            keep = whole[row]
            found.append((digests[keep], own[row[keep]], sign[keep]))
            failed.append(own[~whole])
    todo = np.sort(np.concatenate(failed))
    parts = [_emptied(data, sizes, todo) for data, sizes in ((before, a), (after, b))]
    values, rows = (np.concatenate(x) for x in zip(*parts))
    signs = np.repeat(np.array([1, -1], dtype=np.int32), [len(p[0]) for p in parts])
    order = np.argsort(rows, kind="stable")
    values, rows, signs = values[order], rows[order], signs[order]
    cells = np.where(a == b, 2 * a, np.maximum(a, b))
    while len(todo):
        failed = []
        for size in np.unique(cells[todo]):
            for own in _slices(todo[cells[todo] == size], size):
                digests, row, sign, whole = _filled(values, rows, signs, own, size).peel()
                keep = whole[row]
                found.append((digests[keep], own[row[keep]], sign[keep]))
                failed.append(own[~whole])
        todo = np.sort(np.concatenate(failed))
        cells[todo] *= 2
    return *_joined(found), held


def _changes(old: pa.Array, new: pa.Array) -> pa.Array:
    digests, rows, signs, _ = _differences(old, new)
    fields = []
    for sign in (1, -1):
        own, row = digests[signs == sign].view(np.int64), rows[signs == sign]
        order = np.lexsort((own, row))
        ends = np.searchsorted(row[order], np.arange(len(old) + 1)).astype(np.int32)
        fields.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(own[order], pa.int64())))
    return pa.StructArray.from_arrays(fields, ["removed", "added"])


def _likeness(old: pa.Array, new: pa.Array) -> pa.Array:
    _, rows, _, held = _differences(old, new)
    return pa.array(1 - np.bincount(rows, minlength=len(old)) / np.maximum(held, 1), pa.float64())


def _compared(*digests: pa.Array) -> pa.Array:
    parts = []
    for at in range(0, max(1, len(digests[0])), _ROWS):
        prints = [_fingerprints(d.slice(at, _ROWS)) for d in digests]
        alike = [_likeness(prints[0], p) for p in prints[1:]]
        names = [f"fingerprint_{k}" for k in range(len(prints))] + [f"likeness_{k + 1}" for k in range(len(alike))]
        parts.append(pa.StructArray.from_arrays(prints + alike, names))
    return pa.concat_arrays(parts)


def compared(*digests: Column) -> Column:
    """Fingerprints of several versions and the first one's likeness to each other one, all in one Python worker.

    A struct of ``fingerprint_0``, ``fingerprint_1`` and so on, then ``likeness_1`` and so on.
    """
    fields = [f"fingerprint_{k}:string" for k in range(len(digests))] + [f"likeness_{k}:double" for k in range(1, len(digests))]
    return F.arrow_udf(_compared, f"struct<{','.join(fields)}>")(*digests)


def fingerprint(digests: Column) -> Column:
    """The fingerprint of :func:`paragraphs` as text; equal texts have equal fingerprints."""
    return F.arrow_udf(_fingerprints, "string")(digests)


def changes(old: Column, new: Column) -> Column:
    """``struct<removed, added>`` from two fingerprints: the paragraph digests that only the old or the new version holds, ascending."""
    return F.arrow_udf(_changes, "struct<removed:array<long>,added:array<long>>")(old, new)


def likeness(old: Column, new: Column) -> Column:
    """Share of paragraphs that two versions have in common, from their fingerprints, 0 to 1; 1 for two empty versions.

    A null fingerprint counts as that of an empty text.
    """
    return F.arrow_udf(_likeness, "double")(old, new)
