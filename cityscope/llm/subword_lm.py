"""Score texts by a unigram language model over words and the pieces they can be built from.

A word's probability adds up all ways to build it from the pieces of an existing
subword vocabulary, by a forward recursion over the word in log space. Words of
the training texts are pieces too, with absolutely discounted relative
frequencies, so the lattice of smaller pieces gets the discounted mass and
covers what training never saw.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityscope.llm.bounded import most_frequent
from cityscope.llm.words import mix, slices, word_index
from cityscope.tables import materialize

# Frequent words are looked up in every task; this many are at most sent there (about 5 MB).
FREQUENT_WORDS = 200_000
DISCOUNT = 0.75
# Words of up to so many bytes are scored together with others of their length, longer ones by themselves, so many bytes at a time.
SHORT, STRETCH = 48, 4096
_BASE = np.uint64(0x5851F42D4C957F2D)
_LAST = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(path: str) -> list[tuple[bytes, bool]]:
    """``(bytes, ends a word)`` of each piece of a byte-level vocabulary file with word ends, by rank.

    Such files write each byte as one printable character: itself where that is
    printable, and else a character from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in printable]
    byte = {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        ranks = json.load(file)["model"]["vocab"]
    found = [(bytes(map(byte.get, name.removesuffix("</w>"))), name.endswith("</w>"))
             for name in sorted(ranks, key=ranks.get) if all(x in byte for x in name.removesuffix("</w>"))]
    return [(piece, last) for piece, last in found if piece]


class Lattice:
    """All segmentations of words into scored pieces, for many words of equal length at once."""

    def __init__(self, pieces: list[tuple[bytes, bool]], scores: np.ndarray):
        keys = np.array([self._key(piece, last) for piece, last in pieces], dtype=np.uint64)
        self.order = np.argsort(keys)
        self.keys, self.scores = keys[self.order], scores[self.order]
        # Most spans are no piece; one look at their keys' first bits rules them out.
        self.likely = np.zeros(1 << 20, dtype=bool)
        self.likely[self.keys >> np.uint64(44)] = True
        self.powers = np.cumprod(np.r_[np.uint64(1), np.full(SHORT, _BASE)], dtype=np.uint64)
        self.longest = max(len(piece) for piece, _ in pieces)

    @staticmethod
    def _key(piece: bytes, last: bool) -> int:
        value = 0
        for byte in piece:
            value = (value * int(_BASE) + byte + 1) % 2**64
        return int(mix(np.array([(value + last * int(_LAST)) % 2**64], dtype=np.uint64))[0])

    def _edges(self, codes: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """For each span of the words: the words that have a piece there, and the piece's place."""
        length = codes.shape[1]
        sums = np.zeros((length + 1, len(codes)), dtype=np.uint64)
        for k in range(length):
            sums[k + 1] = sums[k] * _BASE + codes[:, k] + np.uint64(1)
        edges = {}
        for end in range(1, length + 1):
            for start in range(max(0, end - self.longest), end):
                key = mix(sums[end] - sums[start] * self.powers[end - start]
                          + (_LAST if end == length else np.uint64(0)))
                rows = np.flatnonzero(self.likely[key >> np.uint64(44)])
                place = np.minimum(np.searchsorted(self.keys, key[rows]), len(self.keys) - 1)
                right = self.keys[place] == key[rows]
                if right.any():
                    edges[start, end] = rows[right], place[right]
        return edges

    def forward(self, codes: np.ndarray, counts: np.ndarray | None = None,
                weights: np.ndarray | None = None) -> np.ndarray:
        """Natural log probability of each word; adds the pieces' expected uses times ``weights`` to ``counts``."""
        length, edges = codes.shape[1], self._edges(codes)
        ahead = np.full((length + 1, len(codes)), -np.inf)
        ahead[0] = 0
        for (start, end), (rows, place) in edges.items():
            ahead[end, rows] = np.logaddexp(ahead[end, rows], ahead[start, rows] + self.scores[place])
        if counts is not None:
            behind = np.full((length + 1, len(codes)), -np.inf)
            behind[length] = 0
            for (start, end), (rows, place) in sorted(edges.items(), key=lambda x: -x[0][1]):
                through = self.scores[place] + behind[end, rows]
                behind[start, rows] = np.logaddexp(behind[start, rows], through)
                share = np.exp(ahead[start, rows] + through - ahead[length, rows]) * weights[rows]
                counts += np.bincount(place, share, minlength=len(counts))
        return ahead[length]

    def _spans(self, codes: np.ndarray, first: int) -> Iterator[tuple[int, int, int]]:
        """``(start, end, piece's place)`` of all pieces in a word that end within a stretch after ``first``, by end."""
        begin, size = max(0, first - self.longest + 1), min(first + STRETCH, len(codes))
        part = codes[begin:size]
        key, found = np.zeros(len(part) + 1, dtype=np.uint64), []
        for length in range(1, min(self.longest, len(part)) + 1):
            key = key[:-1] * _BASE + part[length - 1:] + np.uint64(1)
            whole = key.copy()
            if size == len(codes):
                whole[-1:] += _LAST
            whole = mix(whole)
            starts = np.flatnonzero(self.likely[whole >> np.uint64(44)])
            place = np.minimum(np.searchsorted(self.keys, whole[starts]), len(self.keys) - 1)
            right = (self.keys[place] == whole[starts]) & (starts + begin + length > first)
            found.append(np.stack([starts + begin, starts + begin + length, place])[:, right])
        spans = np.concatenate(found, axis=1)
        return zip(*spans[:, np.argsort(spans[1], kind="stable")].tolist())

    def long_word(self, word: bytes, counts: np.ndarray | None = None) -> float:
        """As :meth:`forward`, for one word of any length."""
        codes = np.frombuffer(word, dtype=np.uint8).astype(np.uint64)
        add = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b))) if min(a, b) > -math.inf else max(a, b)
        ahead = [0.0] + [-math.inf] * len(codes)
        for first in range(0, len(codes), STRETCH):
            for start, end, place in self._spans(codes, first):
                ahead[end] = add(ahead[end], ahead[start] + float(self.scores[place]))
        if counts is not None and ahead[-1] > -math.inf:
            behind = [-math.inf] * len(codes) + [0.0]
            for first in reversed(range(0, len(codes), STRETCH)):
                for start, end, place in reversed(list(self._spans(codes, first))):
                    through = float(self.scores[place]) + behind[end]
                    behind[start] = add(behind[start], through)
                    counts[place] += math.exp(ahead[start] + through - ahead[-1])
        return ahead[-1]

    def words(self, words: list[bytes], counts: np.ndarray | None = None) -> np.ndarray:
        """Natural log probability of each word."""
        lengths: dict[int, list[int]] = {}
        total = np.zeros(len(words))
        for k, word in enumerate(words):
            if len(word) <= SHORT:
                lengths.setdefault(len(word), []).append(k)
            else:
                total[k] = self.long_word(word, counts)
        for length, found in lengths.items():
            for at in range(0, len(found), 20_000):
                rows = found[at:at + 20_000]
                codes = np.frombuffer(b"".join(words[k] for k in rows), dtype=np.uint8).reshape(-1, length).astype(np.uint64)
                total[rows] = self.forward(codes, counts, np.ones(len(codes)))
        return total


def _count_words(documents: DataFrame) -> DataFrame:
    """``(word, seen, trained)``: uses of each word in all texts and in those to learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 12 << 20):
                _, words, place, lengths = word_index(part.column(0).to_pylist())
                trained = np.repeat(part.column(1).to_numpy(zero_copy_only=False), lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.binary()), pa.array(np.bincount(place, minlength=len(words))),
                     pa.array(np.bincount(place[trained], minlength=len(words)))], ["word", "seen", "trained"])

    rows = documents.select("text", "trained").mapInArrow(run, "word binary, seen long, trained long")
    return rows.groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained"))


def _fit_pieces(words: DataFrame, pieces: list[tuple[bytes, bool]], rounds: int) -> np.ndarray:
    """Log scores of the pieces: by rank at first, then by their expected uses in the distinct training words."""
    scores = -np.log(np.arange(len(pieces)) + 100.0)
    for _ in range(rounds):
        lattice = Lattice(pieces, scores - np.logaddexp.reduce(scores))

        def run(batches: Iterator[pa.RecordBatch], lattice: Lattice = lattice) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(lattice.keys))
            for batch in batches:
                lattice.words(batch.column(0).to_pylist(), counts)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(lattice.order[used]), pa.array(counts[used])], ["piece", "uses"])

        uses = words.filter("trained > 0").select("word").mapInArrow(run, "piece long, uses double")
        counts = np.full(len(pieces), 0.1)
        for row in uses.groupBy("piece").agg(F.sum("uses").alias("uses")).toLocalIterator():  # one row per piece at most
            counts[row.piece] += row.uses
        scores = np.log(counts)
    return scores - np.logaddexp.reduce(scores)


def score_documents(documents: DataFrame, held_out: Column, vocabulary: str | None = None, rounds: int = 1,
                    frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Log10 probabilities of whole texts, from a model learned on the rows where ``held_out`` is false.

    A text's tokens are its words (see ``words``) and one end. Returns per
    ``doc_id``: ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (word frequencies with 0.1 added to each
    count) and ``score`` (the lattice model). Null and empty texts are just an
    end. Every row is scored by itself, also where ``doc_id`` is null or repeated.

    Words are counted over all texts. The most frequent ones, at most
    ``frequent``, are scored where the texts are read; only uses of the others are
    shuffled to the word table. ``vocabulary`` is read on the driver, by default
    ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    pieces = read_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    words = materialize(_count_words(texts.select("text", (~F.col("held_out")).alias("trained"))), "word_counts")
    ends = texts.filter("not held_out").count()
    size = words.filter("trained > 0").agg(F.count("*").alias("types"), F.coalesce(F.sum("trained"), F.lit(0)).alias("uses")).first()
    tokens, types = size.uses + ends, size.types + (ends > 0)
    lattice = Lattice(pieces, _fit_pieces(words, pieces, rounds))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lattice.words(batch.column(0).to_pylist()))],
                                             ["word", "seen", "trained", "spelling"])

    # Discounted word frequencies, the lattice's share and the end add up to one.
    known = F.greatest(F.col("trained") - F.lit(DISCOUNT), F.lit(0.0)) / (tokens + 2.0)
    unknown = (DISCOUNT * size.types + 1) / (tokens + 2.0)
    log_known = F.when(known > 0, F.log(known)).otherwise(F.lit(float("-inf")))
    log_spelled = F.col("spelling") + F.lit(float(np.log(unknown)))
    high, low = F.greatest(log_known, log_spelled), F.least(log_known, log_spelled)
    base = lambda count: F.log10((count + F.lit(0.1)) / F.lit(tokens + 0.1 * (types + 1)))
    scored = materialize(
        words.mapInArrow(spelled, "word binary, seen long, trained long, spelling double")
        .select("word", "seen", (F.col("trained") > 0).cast("long").alias("known"), base(F.col("trained")).alias("base"),
                ((high + F.log1p(F.exp(low - high))) / F.lit(float(np.log(10)))).alias("score")), "word_scores")

    top = most_frequent(scored, "seen", frequent).select("word", "known", "base", "score").toArrow()
    hashes, _, place, _ = word_index(x.decode() for x in top.column("word").to_pylist())
    values = np.zeros((3, len(hashes)))
    for k, name in enumerate(("known", "base", "score")):
        values[k, place] = top.column(name).to_numpy()
    shared = spark.sparkContext.broadcast((hashes, values))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with its frequent words' sums, and one for each of its other words."""
        hashes, values = shared.value
        for batch in batches:
            for part in slices(batch):
                ids, held, number = part.column(0), part.column(2), part.column(3)
                own, words, place, lengths = word_index(part.column(1).to_pylist())
                at = np.minimum(np.searchsorted(hashes, own), max(len(hashes) - 1, 0))
                found = hashes[at] == own if len(hashes) else np.zeros(len(own), dtype=bool)
                row = np.repeat(np.arange(len(lengths)), lengths)
                here = found[place]
                sums = [np.bincount(row[here], values[k][at[place[here]]], minlength=len(lengths)) for k in range(3)]
                rare, times = np.unique(row[~here] * len(own) + place[~here], return_counts=True)
                owner, word = np.divmod(rare, max(len(own), 1))
                # No word holds a space, so a text's own row meets no word and crowds no task.
                keys = [b" %d" % k for k in number.to_pylist()] + [words[k] for k in word.tolist()]
                blank = np.zeros(len(rare))
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([number, number.take(pa.array(owner))]), pa.concat_arrays([ids, pa.nulls(len(rare), ids.type)]),
                     pa.concat_arrays([held, pa.nulls(len(rare), held.type)]), pa.array(keys, pa.binary()), pa.array(np.r_[lengths, np.zeros(len(rare), dtype=int)]),
                     pa.array(np.r_[np.zeros(len(lengths), dtype=int), times]), *[pa.array(np.r_[x, blank]) for x in sums]],
                    ["row", "doc_id", "held_out", "word", "n_words", "times", "own_known", "own_base", "own_score"])

    rows = texts.select("doc_id", "text", "held_out", F.monotonically_increasing_id().alias("row")).mapInArrow(
        summed, "row long, doc_id long, held_out boolean, word binary, n_words long, times long, own_known double, own_base double, own_score double")
    joined = rows.join(scored.select("word", "known", "base", "score"), "word", "left")
    total = lambda name: F.sum(F.col(f"own_{name}") + F.col("times") * F.coalesce(name, F.lit(0)))
    return (joined.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("n_words").alias("n_words"),
                                         total("known").alias("known"), total("base").alias("base"), total("score").alias("score"))
            .select("doc_id", "held_out", (F.col("n_words") + 1).alias("n_tokens"),
                    (F.round("known").cast("long") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + base(F.lit(ends))).alias("base_score"),
                    (F.col("score") + F.lit(float(np.log10((ends + 1) / (tokens + 2.0))))).alias("score")))
