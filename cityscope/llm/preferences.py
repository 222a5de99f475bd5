"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both conversations begin with are rendered once, as the prompt.
What follows in each is its completion, in parts that say whether they are
trained on: only what the assistant says is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Turns that are put together in one row; a longer conversation has several rows.
CHAPTER = 256


def _parts(turn: Column) -> Column:
    """A turn as ``array<struct<text, train>>``: its header, and its text with an end mark."""
    said = F.concat(F.coalesce(turn.text, F.lit("")), F.lit("<|end|>\n"))
    return F.array(F.struct(F.concat(F.lit("<|"), F.coalesce(turn.role, F.lit("unknown")), F.lit("|>\n")).alias("text"), F.lit(False).alias("train")),
                   F.struct(said.alias("text"), (F.coalesce(turn.role, F.lit("")) == "assistant").alias("train")))


def format_preferences(chosen: DataFrame, rejected: DataFrame, chapter: int = CHAPTER) -> DataFrame:
    """``(pair_id, chapter, part, common_turns, prompt, chosen, rejected)``, one row for every ``chapter`` turns of a pair.

    Both inputs have ``pair_id``, ``turn``, ``role`` and ``text``, and turns are in
    the order of their numbers. ``common_turns`` counts the turns in this row that
    both begin with, ``prompt`` is their text, and the completions are
    ``array<struct<text, train>>``. Turns match if role and text do, nulls included.

    A null text is empty and a null role "unknown". Rows that repeat another one exactly count once. Different
    turns with the same number follow each other by role and text, and turns without a number come last, in
    rows of their own with a null ``chapter``. Where more than ``chapter`` turns share a number or have none, the
    others are in further rows, numbered by ``part``. Turns without a ``pair_id`` belong to no pair and are left out.
    Equal conversations are all prompt, and a pair with only one conversation has no prompt.
    """
    same = F.row_number().over(Window.partitionBy("pair_id", "number").orderBy("role", "text"))
    sides = [df.filter("pair_id is not null").select("pair_id", F.col("turn").alias("number"), "role", "text").distinct()
             .select("pair_id", F.struct(F.col("number").isNull().alias("unnumbered"), "number", same.alias("place")).alias("turn"),
                     F.lit(side).alias("side"), F.struct("role", "text").alias("said"))
             for df, side in ((chosen, "chosen"), (rejected, "rejected"))]
    pick = lambda side: F.min(F.when(F.col("side") == side, F.col("said"))).alias(side)
    turns = sides[0].unionByName(sides[1]).groupBy("pair_id", "turn").agg(pick("chosen"), pick("rejected"))
    differs = ~F.col("chosen").eqNullSafe(F.col("rejected"))
    splits = turns.groupBy("pair_id").agg(F.min(F.when(differs, F.col("turn"))).alias("split"))
    common = F.coalesce(F.col("turn") < F.col("split"), F.lit(True))
    listed = (turns.join(splits, "pair_id").withColumn("common", common)
              .groupBy("pair_id", F.floor(F.col("turn.number") / chapter).alias("chapter"), F.floor((F.col("turn.place") - 1) / chapter).alias("part"))
              .agg(F.sort_array(F.collect_list(F.struct("turn", "common", "chosen", "rejected"))).alias("turns")))
    shared = F.filter("turns", lambda t: t.common)
    own = lambda side: F.flatten(F.transform(F.filter("turns", lambda t: ~t.common & t[side].isNotNull()), lambda t: _parts(t[side])))
    return listed.select("pair_id", "chapter", "part", F.size(shared).alias("common_turns"),
                         F.array_join(F.transform(F.flatten(F.transform(shared, lambda t: _parts(t.chosen))), lambda p: p.text), "").alias("prompt"),
                         own("chosen").alias("chosen"), own("rejected").alias("rejected"))
