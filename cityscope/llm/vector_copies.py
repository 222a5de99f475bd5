"""Find near-duplicate embedding vectors by sorted projection passes.

In every pass each vector gets a key of random hash bits, one for the side of a
random plane it lies on; near vectors agree in most bits. Sorted by key, the
vectors of a label are cut into overlapping blocks of neighbours, and each is
compared with the others of its block. What one pass puts far apart, another one
brings together: links of all passes are united into groups. At the end the
links within each group are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityscope.operators.graph import connected_components
from cityscope.tables import materialize

LEAST_COSINE = 0.98
PASSES = 12
BITS = 60
# Vectors that are compared with each other at a time; neighbours up to half of it apart always meet.
BLOCK = 512


def _keys(vectors: DataFrame, passes: int, seed: int) -> DataFrame:
    """``(vec_id, label, turn, key)``: a vector's hash bits in every pass as one number, first bit first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            lists = batch.column(2)
            sizes, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                data = values[starts[rows, None] + np.arange(size)].astype(np.float64)
                planes = np.random.default_rng([seed, size]).standard_normal((size, passes * BITS))
                keys = ((data @ planes > 0).reshape(len(rows), passes, BITS) * weights).sum(axis=2)
                own = pa.array(np.repeat(rows, passes))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own), batch.column(1).take(own), pa.array(np.tile(np.arange(passes), len(rows))),
                     pa.array(keys.reshape(-1))], ["vec_id", "label", "turn", "key"])

    return vectors.select("vec_id", "label", "embedding").mapInArrow(run, "vec_id long, label string, turn long, key long")


def _neighbours(keys: DataFrame, block: int) -> DataFrame:
    """``(turn, label, block, vec_id)``: blocks of neighbours in key order, each overlapping half of the next.

    A key's place is the number of keys with smaller first bits, counted first, and its place among those with the same.
    """
    first = F.shiftright("key", BITS - 16).alias("first")
    rows = keys.withColumn("first", first)
    ahead = Window.partitionBy("turn", "label").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(rows.groupBy("turn", "label", "first").agg(F.count("*").alias("rows"))
                          .select("turn", "label", "first", F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("offset")), "key_offsets")
    within = F.row_number().over(Window.partitionBy("turn", "label", "first").orderBy("key", "vec_id")) - 1
    place = rows.withColumn("within", within).join(offsets, ["turn", "label", "first"]).withColumn("place", F.col("offset") + F.col("within"))
    half = block // 2
    number = F.floor(F.col("place") / half)
    return place.select("turn", "label", F.explode(F.array(number, number - 1)).alias("block"), "vec_id")


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors of one block as rows."""
    data = lists.combine_chunks()
    found = data.flatten().to_numpy().astype(np.float64).reshape(len(data), -1)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _linked(rows: pa.Table, least: float) -> pa.Table:
    """Links within a block: each vector with the first one that links lead to."""
    data = _matrix(rows.column("embedding"))
    near = data @ data.T >= least
    np.fill_diagonal(near, True)
    name = np.arange(len(data))
    while True:
        new = np.where(near, name, len(name)).min(axis=1)
        if (new == name).all():
            break
        name = new
    ids = rows.column("vec_id").to_numpy()
    moved = name != np.arange(len(name))
    return pa.table({"a": ids[moved], "b": ids[name[moved]]})


def _counted(rows: pa.Table, least: float) -> pa.Table:
    """For the asking vectors of a block, how many vectors of the other side they link with."""
    data, asks = _matrix(rows.column("embedding")), rows.column("asks").to_numpy()
    ids, copies = rows.column("vec_id").to_numpy(), rows.column("copies").to_numpy()
    near = (data[asks] @ data[~asks].T >= least) & (ids[asks][:, None] != ids[~asks])
    return pa.table({"vec_id": ids[asks], "others": near @ copies[~asks]})


def near_copy_vectors(vectors: DataFrame, least: float = LEAST_COSINE, passes: int = PASSES, block: int = BLOCK,
                      seed: int = 7) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors link if their labels are equal and their cosine is ``least`` or more.
    ``component_id`` is the least ``vec_id`` that links lead to, and ``kept`` marks
    the vectors that have it. Vectors that are null, zero or hold null or infinite
    components, and those without a label, link with nothing; so do vectors of
    different lengths. Equal vectors of a label are compared once and counted each.

    A link is missed only if no pass brings its group's parts into one block; more
    ``passes`` or a larger ``block`` make that rarer.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(F.col("label").isNotNull() & whole & F.exists("embedding", lambda x: x != 0), F.lit(False))
    copy = F.when(sound, F.struct(F.xxhash64("label", "embedding").alias("a"), F.xxhash64("embedding", "label").alias("b")))
    named = vectors.select("vec_id", F.concat_ws(":", "label", F.size("embedding")).alias("label"), "embedding", copy.alias("copy"))
    firsts = materialize(named.filter("copy is not null and vec_id is not null").groupBy("copy").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")), "vectors")

    def linked(rows: pa.Table) -> pa.Table:
        return _linked(rows, least)

    def counted(rows: pa.Table) -> pa.Table:
        return _counted(rows, least)

    keys = materialize(_keys(firsts, passes, seed), "vector_keys")
    links = materialize(_neighbours(keys, block).join(firsts.select("vec_id", "embedding"), "vec_id")
                        .groupBy("turn", "label", "block").applyInArrow(linked, "a long, b long").distinct(), "vector_links")
    groups = materialize(connected_components(links.select(F.explode(F.array("a", "b")).alias("vertex")), links), "vector_groups")

    # Count each group's links exactly, block against block.
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = groups.withColumnRenamed("vertex", "vec_id").join(materialize(blocks, "vector_blocks"), "component")
    sides = (placed.select("component", own.alias("row"), other.alias("column"), "vec_id", F.lit(True).alias("asks"))
             .unionByName(placed.select("component", other.alias("row"), own.alias("column"), "vec_id", F.lit(False).alias("asks"))))
    counts = (sides.join(firsts.select("vec_id", "embedding", "copies"), "vec_id").groupBy("component", "row", "column")
              .applyInArrow(counted, "vec_id long, others long").groupBy("vec_id").agg(F.sum("others").alias("others")))
    found = materialize(firsts.select("copy", "vec_id", "copies").join(counts, "vec_id", "left")
                        .join(groups.withColumnRenamed("vertex", "vec_id"), "vec_id", "left")
                        .select("copy", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                F.coalesce("component", "vec_id").alias("component_id")), "copy_links")
    return (named.select("vec_id", "copy").join(found, "copy", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
