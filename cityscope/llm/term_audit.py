"""Audit how the sources of each language differ in the terms they use.

Every source is compared with every other one of its language over all terms, and with the
language as a whole, to name the terms that set it apart. The latter are as many as
there are terms, of which only the first are wanted. A term can't be among the first k if k others are
used at least as often by the source, at most as often by the language, and
sort before it. Tasks therefore drop such terms on the spot (what stays is a
skyband), and only the rest is brought together and ranked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityscope.llm.words import slices
from cityscope.tables import materialize

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
# ASCII letters are lower-cased, other ASCII characters end a term, and all others belong to terms.
_FOLD = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
# Counts that a task adds up before it passes them on.
_HELD = 300_000
# Terms and sources that are compared in one task at a time.
_TERMS, _SOURCES = 2048, 64


def _counts(documents: DataFrame) -> DataFrame:
    """``(lang, source, term, uses, documents)``: how often each source uses a term, and in how many documents."""

    def passed_on(held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, documents) in held.items():
            if uses:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(uses)), pa.array([source] * len(uses)), pa.array(uses.keys(), pa.binary()).cast(pa.string()),
                     pa.array(uses.values(), pa.int64()), pa.array(map(documents.__getitem__, uses), pa.int64())],
                    ["lang", "source", "term", "uses", "documents"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for part in slices(batch):
                for lang, source, text in zip(*(column.to_pylist() for column in part.columns)):
                    uses, documents = held.setdefault((lang, source), (Counter(), Counter()))
                    terms = text.encode().translate(_FOLD).split()
                    size -= len(uses)
                    uses.update(terms)
                    documents.update(set(terms))
                    size += len(uses)
                    if size > _HELD:
                        yield from passed_on(held)
                        held, size = {}, 0
        yield from passed_on(held)

    found = documents.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, uses long, documents long")
    return found.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))


def _share(uses: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all uses, in whole parts of ``SCALE``; exact for counts of any size."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * wide(uses + 1), wide(F.greatest(total + terms, F.lit(1)))) + 1


def _skyband(rows: DataFrame, most: int) -> DataFrame:
    """Drop the terms that ``most`` others of the same partition and source rank before; all orders agree on these.

    Terms are compared by their first eight bytes. Where those are equal neither is dropped for the other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, band = None, []
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                groups = list(zip(part.column("lang").to_pylist(), part.column("source").to_pylist()))
                common = part.column("lang_uses").to_numpy()
                first = np.frombuffer(b"".join(t.encode()[:8].ljust(8, b"\0") for t in part.column("term").to_pylist()), dtype=">u8").astype(np.uint64)
                cuts = [k for k in range(1, len(groups)) if groups[k] != groups[k - 1]]
                keep = []
                for start, end in zip([0, *cuts], [*cuts, len(groups)]):
                    if groups[start] != group:
                        group, band = groups[start], np.empty((2, 0), dtype=np.uint64)
                    own = np.stack([common[start:end].astype(np.uint64), first[start:end]])
                    # Rows come by falling uses, so only earlier ones can rank before a row in every order.
                    ahead = lambda others: (others[0] <= own[0][:, None]) & (others[1] < own[1][:, None])
                    stay = ahead(band).sum(axis=1) + np.tril(ahead(own), -1).sum(axis=1) < most
                    if band.shape[1] < 50_000:  # beyond it more terms stay than need to
                        band = np.concatenate([band, own[:, stay]], axis=1)
                    keep.append(np.flatnonzero(stay) + start)
                yield part.take(pa.array(np.concatenate(keep)))

    ordered = rows.sortWithinPartitions("lang", "source", F.desc("uses"), "lang_uses", "term")
    return ordered.mapInArrow(run, rows.schema)


def _compare(rows: pa.Table) -> pa.Table:
    """Differences between the sources of two blocks, summed over one block of terms.

    Rows with a null ``term`` stand for a source: their ``share`` is that of every term it doesn't use, and ``terms`` the block's size.
    """
    rows = rows.combine_chunks()
    source, term = (rows.column(c).chunk(0).dictionary_encode() for c in ("source", "term"))
    at, share = source.indices.to_numpy(), rows.column("share").to_numpy()
    whole = term.indices.is_null().to_numpy(zero_copy_only=False)
    place = term.indices.fill_null(0).to_numpy()
    names, blocks = source.dictionary, np.empty(len(source.dictionary), dtype=np.int64)
    blocks[at] = rows.column("part").to_numpy()
    rest = np.empty(len(names), dtype=np.int64)
    rest[at[whole]] = share[whole]
    shares = np.repeat(rest[:, None], len(term.dictionary), axis=1)
    shares[at[~whole], place[~whole]] = share[~whole]
    unused = int(rows.column("terms").to_numpy()[whole][0]) - shares.shape[1]
    low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
    first, second, values = [], [], []
    for one in range(len(names)):
        others = np.flatnonzero((blocks == (high if blocks[one] == low else low)) & (np.arange(len(names)) != one))
        gap, other = shares[one] - shares[others], shares[others]
        flat = rest[one] - rest[others]
        values.append((gap * gap // other).sum(axis=1) + unused * (flat * flat // rest[others]))
        first.append(np.full(len(others), one))
        second.append(others)
    return pa.table({"lang": pa.array([rows.column("lang")[0].as_py()] * sum(map(len, first)), pa.string()),
                     "source": names.take(pa.array(np.concatenate(first))), "item": names.take(pa.array(np.concatenate(second))),
                     "value": pa.array(np.concatenate(values), pa.int64())})


def audit_sources(documents: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source of each language differs from others.

    Reads ``text``, ``lang`` and ``source`` of every row; nulls count as empty strings. Terms are runs of ASCII
    letters and non-ASCII characters, A-Z lower-cased; those in fewer than ``least`` documents of a language are left out.
    With a term's smoothed share ``p`` in the source and ``q`` in what it is compared with, its
    difference is ``(p - q)**2 / q``, rounded down.

    * part ``pair``: ``item`` is another source of the language, ``value`` the sum of all terms' differences; every pair
    * part ``term``: ``item`` is a term that the source uses more than its language as a whole; the ``top`` of them

    Ranks go by falling value, then by the item's UTF-8 bytes. A source without terms has pairs only.
    """
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = materialize(_counts(texts), "term_counts")
    known = materialize(counts.groupBy("lang", "term").agg(F.sum("uses").alias("lang_uses"), F.sum("documents").alias("documents"))
                        .filter(F.col("documents") >= least).drop("documents"), "known_terms")
    kept = materialize(counts.drop("documents").join(known, ["lang", "term"]), "kept_terms")
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    groups = (texts.select("lang", "source").distinct()
              .join(kept.groupBy("lang", "source").agg(F.sum("uses").alias("total")), ["lang", "source"], "left"))
    langs = (groups.groupBy("lang").agg(F.count("*").alias("sources"))
             .join(known.groupBy("lang").agg(F.sum("lang_uses").alias("lang_total"), F.count("*").alias("terms")), "lang", "left")
             .select("lang", "sources", none("lang_total"), none("terms")))
    groups = materialize(groups.join(langs, "lang").withColumn("total", none("total")), "term_sources")

    used = kept.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("uses"), F.col("total"), F.col("terms")))
    whole = _share(F.col("lang_uses"), F.col("lang_total"), F.col("terms"))
    apart = used.withColumn("whole", whole).filter("share > whole").select("lang", "source", "term", "uses", "lang_uses", "share", "whole")
    band = _skyband(_skyband(apart, top).repartition("lang", "source"), top)
    difference = F.call_function("div", (F.col("share") - F.col("whole")) * (F.col("share") - F.col("whole")), F.col("whole"))
    terms = band.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference.alias("value"))

    # Sources and terms are dealt into blocks; a task compares two blocks of sources over one of terms.
    own = F.pmod(F.xxhash64("source"), F.ceil(F.col("sources") / _SOURCES)).alias("part")
    parts = F.greatest(F.ceil(F.col("terms") / _TERMS), F.lit(1))
    block = F.pmod(F.xxhash64("term"), parts)
    sizes = known.join(langs, "lang").groupBy("lang", block.alias("block")).agg(F.count("*").alias("held"))
    stand_ins = (groups.select("*", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("block")).join(sizes, ["lang", "block"], "left")
                 .select("lang", "source", "sources", own, "block", F.lit(None).cast("string").alias("term"),
                         _share(F.lit(0), F.col("total"), F.col("terms")).alias("share"), F.coalesce("held", F.lit(0)).alias("terms")))
    cells = used.select("lang", "source", "sources", own, block.alias("block"), "term", "share", F.lit(0).cast("long").alias("terms"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("sources") / _SOURCES) - 1)).alias("other")
    pairs = (cells.unionByName(stand_ins).select("*", other)
             .select("lang", "block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "source", "term", "share", "terms")
             .groupBy("lang", "block", "low", "high").applyInArrow(_compare, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (terms.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .unionByName(pairs.withColumn("rank", F.row_number().over(order))))
