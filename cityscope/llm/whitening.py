"""Whiten embedding vectors: uncorrelated components of variance 1, largest variance first.

Vectors are rounded down to 1/256, so that means and deviations are exact whole
numbers. Blocks of centred rows are reduced to triangles by QR, triangles to one, and
that one's singular vectors are the components; no covariance matrix is formed, which
would lose half of the digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityscope.llm.singular import right_singular
from cityscope.tables import materialize

STEPS = 256  # per unit
COMPONENTS = 4
_BLOCK = 4096


def _matrices(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches with the whole numbers of a list column as a matrix; its lists have equal lengths."""
    for batch in batches:
        for at in range(0, batch.num_rows, _BLOCK):
            part = batch.slice(at, _BLOCK)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _totals(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` over blocks of ``rows``' vectors; each task adds up its own blocks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches):
            total = measure(x) if total is None else total + measure(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])

    found = rows.mapInArrow(run, f"place long, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return found.orderBy("place").toArrow().column("total").to_numpy()


def _triangle(rows: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """R of the QR decomposition of all centred rows, as a square matrix."""
    size = len(sums)

    def reduced(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, size))
        for block in blocks:
            held = np.linalg.qr(np.vstack([held, block]), mode="r")
        if len(held):
            yield pa.RecordBatch.from_arrays([pa.array([held.reshape(-1)], pa.list_(pa.float64()))], ["triangle"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced((count * x - sums) / count for _, x in _matrices(batches))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(np.array(x).reshape(-1, size) for batch in batches for x in batch.column(0).to_pylist())

    triangles = materialize(rows.mapInArrow(first, "triangle array<double>"), "triangles")
    while (left := triangles.count()) > 1:
        triangles = materialize(triangles.repartition(max(1, left // 32)).mapInArrow(again, "triangle array<double>"), "triangles")
    held = np.array(triangles.first().triangle).reshape(-1, size)
    return np.vstack([held, np.zeros((size - len(held), size))])


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``, a row per vector and component.

    Reads ``vec_id`` and ``embedding``; rows are kept as often as they come, with any
    ``vec_id``. The components are fitted to each distinct rounded vector once: ``n`` of them.

    * ``deviation``: sum of squares of ``n * x - sum(x)``, exact, for ``x`` in 1/256; null beyond the range of long
    * ``whitened``: the vector's coordinate on the component, in standard deviations
    * ``explained``: the component's share of the total variance
    * ``identity_error``: how far the covariance of all whitened coordinates is from the identity matrix

    Left out are vectors that are null, empty, hold nulls or values that aren't finite, or differ in length from
    most distinct vectors (of equally frequent lengths the greater one counts). A component without variance has
    a null ``whitened``; without any variance ``explained`` and ``identity_error`` are null too.
    """
    entry = lambda c: c.cast("double")
    finite = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(entry(c)) < float("inf")), F.lit(False)))
    rounded = (vectors.filter(finite & (F.size("embedding") > 0))
               .select("vec_id", F.transform("embedding", lambda c: F.floor(STEPS * entry(c))).alias("x")))
    distinct = materialize(rounded.select("x").distinct(), "distinct_vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, count = lengths
    fitted = distinct.filter(F.size("x") == size)
    sums = _totals(fitted, lambda x: x.sum(axis=0), "long")
    squares, axes = right_singular(_triangle(fitted, count, sums), components)
    total, squares = squares.sum(), squares[:axes.shape[1]]
    varied = squares > 0
    scaled = axes[:, varied] / np.sqrt(squares[varied] / count)

    def moments(x: np.ndarray) -> np.ndarray:
        own = (count * x - sums) / count @ scaled
        return np.r_[own.sum(axis=0), (own.T @ own).reshape(-1)]

    error = None
    if varied.any():
        found = _totals(fitted, moments, "double") / count
        mean, products = found[:varied.sum()], found[varied.sum():].reshape(varied.sum(), -1)
        error = float(np.abs(products - np.outer(mean, mean) - np.eye(len(mean))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, 1):
            centred = count * x - sums
            deviation = np.square(centred).sum(axis=1)
            large = np.square(centred.astype(float)).sum(axis=1) >= 2.0 ** 63
            own = np.full((len(x), len(squares)), np.nan)
            own[:, varied] = centred / count @ scaled
            rows, each = np.repeat(np.arange(len(x)), len(squares)), np.tile(np.arange(len(squares)), len(x))
            whitened = own.reshape(-1)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows)), pa.array((each + 1).astype(np.int32)), pa.array(np.full(len(rows), count)),
                 pa.array(deviation[rows], mask=large[rows]), pa.array(whitened, mask=np.isnan(whitened)),
                 pa.array((squares / total)[each] if total else [None] * len(rows), pa.float64()),
                 pa.array([error] * len(rows), pa.float64())],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rounded.filter(F.size("x") == size).mapInArrow(run, schema)
