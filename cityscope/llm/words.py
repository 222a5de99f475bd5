"""Words and word shingles of texts, hashed to 64 bits in whole arrays; helpers for code inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed together in arrays of about this many bytes, which stay in the CPU's cache.
_BLOCK = 1 << 16
_U64 = np.uint64


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser), so that close inputs give unrelated outputs."""
    values = (values ^ (values >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U64(27))) * _U64(0x94D049BB133111EB)
    return values ^ (values >> _U64(31))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.r_[_U64(1), np.full(count - 1, base, dtype=np.uint64)], dtype=np.uint64)


# One random-looking value per byte, A-Z folded to a-z; white space is 0x20 and 0x09 to 0x0D.
_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _U64(0x9E3779B97F4A7C15))
_VALUE[65:91] = _VALUE[97:123]
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BASE = 0x5851F42D4C957F2D
_UP, _DOWN = _powers(_BASE, 2 * _BLOCK), _powers(pow(_BASE, -1, 2**64), 2 * _BLOCK)
# Odd multipliers, one per position in a shingle, so that word order matters.
_POSITION = mix(np.arange(1, 65, dtype=np.uint64)) | _U64(1)


def words(text: str | None) -> list[bytes]:
    """The words of a text: runs of anything but ASCII white space, with A-Z lower-cased (null: none)."""
    return (text or "").encode().lower().split()


def _hash_block(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of ``data``: a polynomial of its bytes modulo 2**64, scrambled."""
    codes = np.frombuffer(data, dtype=np.uint8)
    up, down = _UP, _DOWN
    if len(codes) > len(up):  # one text beyond the block size
        up, down = _powers(_BASE, len(codes)), _powers(pow(_BASE, -1, 2**64), len(codes))
    word = np.zeros(len(codes) + 2, dtype=np.int8)
    word[1:-1] = ~_SPACE[codes]
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[codes] * up[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts, ends


def _blocks(texts: Iterable[str | None]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to blocks: the bytes; hash, start and end of each word; and where each text's words end."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode())
        size += len(held[-1]) + 1
        if size >= _BLOCK:
            yield _joined(held)
            held, size = [], 0
    if held:
        yield _joined(held)


def _joined(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = b" ".join(texts)
    hashes, starts, ends = _hash_block(data)
    return data, hashes, starts, ends, np.searchsorted(starts, np.cumsum([len(x) + 1 for x in texts]))


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text one 64-bit hash per word of :func:`words`, in order; equal words have equal hashes."""
    for _, hashes, _, _, cuts in _blocks(texts):
        at = 0
        for cut in cuts.tolist():
            yield hashes[at:cut]
            at = cut


def word_index(texts: Iterable[str | None]) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of some texts: their hashes, ascending, and the words; for every word in
    the texts its place among them; and the number of words of each text."""
    blocks = list(_blocks(texts))
    if not blocks:
        return np.empty(0, dtype=np.uint64), [], np.empty(0, dtype=int), np.empty(0, dtype=int)
    hashes, first, place = np.unique(np.concatenate([b[1] for b in blocks]), return_index=True, return_inverse=True)
    ends = np.cumsum([len(b[1]) for b in blocks])
    owner = np.searchsorted(ends, first, side="right")
    found = []
    for block, at in zip(owner.tolist(), (first - np.r_[0, ends][owner]).tolist()):
        data, _, start, end, _ = blocks[block]
        found.append(data[start[at]:end[at]].lower())
    return hashes, found, place, np.concatenate([np.diff(b[4], prepend=0) for b in blocks])


def slices(batch: pa.RecordBatch, size: int = 3 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of about ``size`` bytes, to bound what is worked on at a time."""
    rows = max(1, batch.num_rows * size // max(batch.nbytes, size))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def shingle_sets(texts: Iterable[str | None], size: int = 5) -> Iterator[np.ndarray]:
    """For each text its distinct ``size``-word shingles as sorted 64-bit hashes.

    A text with fewer words is one shingle, its whole word sequence; a text
    without words (or null) has none.
    """
    for values in word_hashes(texts):
        if not len(values):
            yield values
            continue
        width = min(size, len(values))
        count = len(values) - width + 1
        total = np.full(count, width, dtype=np.uint64)
        for k in range(width):
            total += values[k:k + count] * _POSITION[k]
        yield distinct(mix(total))
