"""Pack tokenized documents into training sequences of a fixed window with little padding.

Documents longer than the window are first cut into full windows. What is left
of them, and all shorter documents, go by best-fit decreasing: longest first,
each into the open window with the least room that still holds it.
"""

from __future__ import annotations

import functools
import os
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

WINDOW = 2048
# Tokens that are packed together: enough windows for a good fit, and 16 MB of ids.
POOL_TOKENS = 4_000_000
PUNCTUATION = string.punctuation.encode()


class OpenWindows:
    """Open windows by remaining room, in a segment tree that counts the windows below each node."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, number: int) -> None:
        self.by_room[room].append(number)
        self._change(room, 1)

    def tightest(self, need: int) -> tuple[int, int] | None:
        """Take out the window with the least room of ``need`` or more: ``(room, number)``."""
        node = need + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return room, self.by_room[room].pop()


def best_fit(lengths: list[int], window: int = WINDOW) -> list[list[int]]:
    """Deal items of ``lengths`` (1 to ``window``) to windows; returns the item numbers of each window."""
    windows: list[list[int]] = []
    still_open = OpenWindows(window)
    for item in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        found = still_open.tightest(lengths[item])
        room, number = found or (window, len(windows))
        if not found:
            windows.append([])
        windows[number].append(item)
        still_open.add(room - lengths[item], number)
    return windows


def pack_lengths(lengths: list[int], window: int = WINDOW, slack: int | None = None) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of ``(document, start, length)`` pieces that cover documents of ``lengths`` tokens exactly once.

    Windows that best fit leaves with more than ``slack`` tokens of padding
    (default: a 64th of the window) are emptied and filled again without gaps,
    which cuts a document at most at each window's end. The last tokens form
    sequences of powers of two, which need no padding.
    """
    slack = window // 64 if slack is None else slack
    rest = []
    for document, length in enumerate(lengths):
        full = length - length % window
        for start in range(0, full, window):
            yield [(document, start, window)]
        if length > full:
            rest.append((document, full, length - full))
    loose = []
    for items in best_fit([length for _, _, length in rest], window):
        pieces = [rest[k] for k in items]
        if window - sum(length for _, _, length in pieces) <= slack:
            yield pieces
        else:
            loose += pieces
    left = sum(length for _, _, length in loose)
    pieces, size = [], 0
    for document, start, length in loose:
        while length:
            target = window if left >= window else 1 << (left.bit_length() - 1)
            take = min(length, target - size)
            pieces.append((document, start, take))
            start, length, size = start + take, length - take, size + take
            if size == target:
                yield pieces
                left, pieces, size = left - target, [], 0


class WordTokenizer:
    """Token ids of texts as packed little-endian 32-bit integers.

    For vocabularies that ignore case and split text at white space and between
    letters and punctuation, so that a text's ids are its words' ids in a row.
    Words' ids are remembered. With ``limit`` words known, those that weren't used
    since the last such time are forgotten, so memory stays bounded.
    """

    def __init__(self, path: str, limit: int = 200_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.special = sorted(x.content for x in self.tokenizer.get_added_tokens_decoder().values())
        self.marks = [x.lower().encode() for x in self.special]
        self.gap = self.tokenizer.token_to_id(self.special[0])
        # The tokens that end a run of letters, for vocabularies that mark them.
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[k for x, k in vocabulary.items() if suffix and x.endswith(suffix)]] = True
        self.limit = limit
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    def _split(self, text: str | None) -> list[bytes]:
        data = (text or "").encode()
        lower = data.lower()
        # Special tokens are only recognised in their own case.
        return (data if any(x in lower for x in self.marks) else lower).split()

    def _learn(self, words: set[bytes]) -> None:
        """Tokenize new words, many in one call."""
        letters, plain, alone = [], [], []
        for word in words:
            text = word.decode()
            (letters if text.isalpha() else alone if any(x in text for x in self.special) else plain).append(text)
        for text in alone:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            self.known[text.encode()] = np.array(ids, dtype="<u4").tobytes()
        groups = [letters[at:at + 500] for at in range(0, len(letters), 500)]
        for group, ids in zip(groups, self._encode(groups, " ")):
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(group) and ends[-1] == len(ids):
                self._keep(group, ids, ends, 0)
            else:  # some letters become several characters in lower case, which can split a word
                plain += group
        groups = [plain[at:at + 500] for at in range(0, len(plain), 500)]
        for group, ids in zip(groups, self._encode([[*group, ""] for group in groups], self.special[0])):
            self._keep(group, ids, np.flatnonzero(ids == self.gap), 1)

    def _encode(self, groups: list[list[str]], between: str) -> Iterator[np.ndarray]:
        for found in self.tokenizer.encode_batch_fast([between.join(group) for group in groups], add_special_tokens=False):
            yield np.array(found.ids, dtype="<u4")

    def _keep(self, words: list[str], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        """Remember the ids of ``words``, which stand in a row with ``gap`` ids after each."""
        data, at = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist()):
            self.known[word.encode()] = data[at:end]
            at = end + 4 * gap

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        split = [self._split(text) for text in texts]
        if len(self.known) > self.limit:
            self.before, self.known = self.known, {}
        new = set().union(*split).difference(self.known)
        again = new.intersection(self.before)
        self.known.update(zip(again, map(self.before.__getitem__, again)))
        new -= again
        # Punctuation behind a letter is tokenized apart from it.
        tails = {}
        for word in new:
            start = word.rstrip(PUNCTUATION)
            if len(start) < len(word) and start[-1:].isalpha() and not any(x in word.lower() for x in self.marks):
                tails[word] = start, word[len(start):]
        self._learn(new.difference(tails).union(*tails.values()).difference(self.known))
        for word, (start, tail) in tails.items():
            self.known[word] = self.known[start] + self.known[tail]
        return [b"".join(map(self.known.__getitem__, found)) for found in split]


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's own tokenizer, which keeps its known words from one task to the next."""
    return WordTokenizer(path)


PIECES = "doc_id long, start long, length long, sequence_id long, offset long, doc_tokens long, ids binary"


def pack_documents(documents: DataFrame, tokenizer: str | None = None, end_id: int = 1,
                   window: int = WINDOW) -> DataFrame:
    """Tokenize and pack ``documents`` (``doc_id``, ``text``); one row per piece of a document.

    Each document is its tokens and then ``end_id``, so a null or empty text has
    one token. ``start`` is the piece's place in its document, ``offset`` its place
    in the sequence ``sequence_id``, and ``ids`` its tokens as little-endian
    32-bit integers. Equal documents are packed each for itself.

    Every task packs what it reads, about ``POOL_TOKENS`` tokens at a time, so
    nothing is shuffled. ``tokenizer`` is a path to a vocabulary file that every
    worker can read; by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], dtype="<u4").tobytes()

    def packed(names: list[int | None], ids: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        rows, number = [], first
        for number, pieces in enumerate(pack_lengths([len(x) // 4 for x in ids], window), first + 1):
            offset = 0
            for document, start, length in pieces:
                rows.append((names[document], start, length, number - 1, offset, len(ids[document]) // 4,
                             ids[document][4 * start:4 * (start + length)]))
                offset += length
        types = [pa.int64()] * 6 + [pa.binary()]
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in PIECES.split(", ")]), number

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        number = TaskContext.get().partitionId() << 40
        names, ids, size = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                for name, found in zip(part.column(0).to_pylist(), words.encode(part.column(1).to_pylist())):
                    names.append(name)
                    ids.append(found + end)
                    size += len(found) // 4 + 1
                if size >= POOL_TOKENS:
                    out, number = packed(names, ids, number)
                    yield out
                    names, ids, size = [], [], 0
        if names:
            yield packed(names, ids, number)[0]

    return documents.select("doc_id", "text").mapInArrow(run, PIECES)
