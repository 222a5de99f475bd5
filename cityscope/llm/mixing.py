"""Sample documents so that their tokens meet target shares of sources, languages and topics.

Tokens are summed per combination of source, language and topic, a cell. Iterative
proportional fitting scales these sums to one dimension's targets after the
other until all hold. No cell gives more tokens than it has: one that should is
kept whole, and the others are fitted around it. A cell's fitted tokens over its
own are the chance with which each of its documents is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityscope.tables import materialize

DIMENSIONS = ("source", "lang", "topic")
# A text belongs to the first topic with a term that it holds, else to "general".
TOPIC_TERMS = {
    "legal": ("licensed under", "license", "all rights reserved", "copyright"),
    "contact": ("@", "phone", "tel:"),
    "markup": ("http://", "https://", "</"),
}


def topic_of(text: Column, terms: dict[str, tuple[str, ...]] = TOPIC_TERMS) -> Column:
    """The first topic of which ``text`` holds a term, in any case; "general" without one and for null."""
    found = F.lit(None).cast("string")
    for topic, words in reversed(terms.items()):
        pattern = "(?i)" + "|".join(rf"\Q{word}\E" for word in words)
        found = F.when(text.rlike(pattern), topic).otherwise(found)
    return F.coalesce(found, F.lit("general"))


def _scale(rows: DataFrame, amount: Column, by: tuple[str, ...] = ()) -> DataFrame:
    """Scale ``pull`` so that ``tokens * least(1, pull)`` adds up to ``amount`` over the rows with equal ``by``.

    If the rows that pull most are taken whole, the others must give what is left. Of
    all such cuts, the right one asks for the greatest factor.
    """
    together = Window.partitionBy(*by)
    up_to = together.orderBy("pull").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = F.sum("tokens").over(together) - F.sum("tokens").over(up_to)
    others = F.sum(F.col("tokens") * F.col("pull")).over(up_to)
    rows = rows.withColumn("factor", F.when(others > 0, (amount - whole) / others))
    scaled = F.col("pull") * F.coalesce(F.max("factor").over(together), F.lit(0.0))
    return rows.withColumn("pull", F.least(scaled, F.lit(1e100))).drop("factor")


def _targets(cells: DataFrame, column: str, shares: dict[str | None, float], evenness: float, keep: float) -> DataFrame:
    """``(column, target)``: the tokens to keep of each value, together the share ``keep`` of all.

    Given shares are scaled down if they exceed 1; the other values divide the rest. A value with
    fewer tokens than its share is kept whole, and what it lacks is divided among the others.
    """
    given = F.lit(None).cast("double")
    for value, share in shares.items():
        given = F.when(F.col(column).eqNullSafe(F.lit(value)), share / max(1.0, sum(shares.values()))).otherwise(given)
    totals = (cells.groupBy(column).agg(F.sum("tokens").alias("tokens")).withColumn("given", given)
              .withColumn("size", F.pow(F.col("tokens").cast("double"), F.lit(1 - evenness))))
    every = Window.partitionBy()  # a row per value of the dimension
    rest = F.greatest(F.lit(0.0), 1 - F.coalesce(F.sum("given").over(every), F.lit(0.0)))
    open_size = F.sum(F.when(F.col("given").isNull(), F.col("size"))).over(every)
    share = F.coalesce("given", rest * F.col("size") / open_size)
    totals = totals.withColumn("pull", share / F.col("tokens")).withColumn("amount", keep * F.sum("tokens").over(every))
    return _scale(totals, F.col("amount")).select(column, (F.col("tokens") * F.least("pull", F.lit(1.0))).alias("target"))


def fit_chances(cells: DataFrame, shares: dict[str, dict[str | None, float]], evenness: dict[str, float], keep: float | None = None,
                tolerance: float = 1e-3, rounds: int = 50) -> DataFrame:
    """Add ``probability`` to ``cells`` (the dimensions and ``tokens``), so that every dimension's kept tokens meet its targets.

    Stops when no value is off its target by more than ``tolerance`` of it, or, if
    the targets contradict each other, when the chances settle or after ``rounds``.
    """
    # Of a vanishing share no cell is kept whole, so its chances have the exact proportions.
    part = 1e-30 if keep is None else keep
    for column in DIMENSIONS:
        targets = _targets(cells, column, shares.get(column, {}), evenness.get(column, 0.0), part).withColumnRenamed(column, "value")
        cells = cells.join(targets.withColumnRenamed("target", f"{column}_target"), F.col(column).eqNullSafe(F.col("value"))).drop("value")
    cells = materialize(cells.withColumn("pull", F.lit(part)), "cells")
    chance = F.least("pull", F.lit(1.0))
    for _ in range(rounds):
        cells = cells.withColumn("before", chance)
        for column in DIMENSIONS:
            total, target = F.sum(F.col("tokens") * chance).over(Window.partitionBy(column)), F.col(f"{column}_target")
            cells = _scale(cells.withColumn(f"{column}_off", F.when(target > 0, F.abs(total / target - 1)).otherwise(0.0)), target, (column,))
        cells = materialize(cells.withColumn("moved", F.when(F.col("before") > 0, F.abs(chance / F.col("before") - 1)).otherwise(0.0)), "cells")
        *off, moved = cells.agg(*[F.max(f"{column}_off") for column in DIMENSIONS], F.max("moved")).first()
        if all((x or 0) <= tolerance for x in off) or moved <= tolerance / 100:
            break
    most = 1.0 if keep is not None else cells.agg(F.max("pull")).first()[0] or 1.0
    return cells.select(*DIMENSIONS, "tokens", F.least(F.col("pull") / most, F.lit(1.0)).alias("probability"))


def mix_documents(documents: DataFrame, shares: dict[str, dict[str | None, float]] | None = None,
                  evenness: dict[str, float] | None = None, seed: int = 1, keep: float | None = None) -> DataFrame:
    """Add ``topic``, ``n_tokens``, ``probability`` and ``sampled`` to every row of ``documents``.

    ``documents`` has ``doc_id``, ``text``, ``source`` and ``lang``; columns with the
    added names are replaced. ``shares`` gives target token shares by dimension and
    value, such as ``{"lang": {"en": 0.5}}``. Values without one divide what is left
    by their own tokens, drawn towards equal parts by the dimension's ``evenness``
    (0 keeps their sizes, 1 makes them equal). Null is a value like any other.

    ``keep`` is the share of all tokens to sample. Values and combinations with fewer
    tokens than they should give are kept whole, and the others make up for them.
    Without ``keep`` all targets hold exactly and the largest probability is 1, so the
    combination that is scarcest for its target decides how much is sampled.

    Tokens are words between white space. Sampling is by a hash of ``doc_id`` (of the
    text where that is null), so a repeated run draws the same documents. Texts
    without words count one token.
    """
    marked = (documents.withColumn("topic", topic_of(F.col("text")))
              .withColumn("n_tokens", F.greatest(F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long")))
    cells = materialize(marked.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")), "tokens")
    fitted = fit_chances(cells, shares or {}, evenness or {}, keep)
    chances = materialize(fitted.select(*[F.col(c).alias(f"_{c}") for c in DIMENSIONS], "probability"), "chances")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DIMENSIONS]
    draw = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")), F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (marked.drop("probability", "sampled").join(chances, same, "left").drop(*[f"_{c}" for c in DIMENSIONS])
            .withColumn("sampled", draw < F.col("probability")))
