"""Connected components of large undirected graphs with DataFrame joins.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
few aggregations and joins, the number of rounds grows with the logarithm of
the graph size, and each round is written to the shared work folder, which
cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityscope.tables import materialize

MAX_ROUNDS = 100


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node of its neighbourhood.

    The least nodes are written first: adaptive execution then splits the join
    at a node with very many neighbours, which it can't do right behind an aggregate.
    """
    nb = _both_ways(edges)
    least = materialize(nb.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "cc_least")
    return (nb.filter(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    oriented = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(F.col("a") != F.col("b"))
    least = oriented.groupBy("a").agg(F.min("b").alias("m"))
    linked = oriented.join(least, "a")
    return (linked.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(linked.select("a", F.col("m").alias("b")))
            .filter(F.col("a") != F.col("b")).distinct())


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(vertex, component)`` with the least vertex id of each component.

    ``vertices`` has a ``vertex`` column; ``edges`` has ``a`` and ``b``.
    Isolated vertices are their own component.
    """
    e = materialize(edges.select("a", "b").filter(F.col("a") != F.col("b")).distinct(), "cc_edges")
    for _ in range(max_rounds):
        nxt = materialize(_small_star(_large_star(e)), "cc_edges")
        # Both edge sets are distinct, so equal sizes and one containment mean equal sets.
        unchanged = nxt.count() == e.count() and nxt.exceptAll(e).isEmpty()
        e = nxt
        if unchanged:
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = e.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return (vertices.select("vertex").distinct().join(labels, "vertex", "left")
            .select("vertex", F.coalesce("component", "vertex").alias("component")))
