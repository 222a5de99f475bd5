"""Tell the language of whole texts with a convolutional network over bytes, trained on labelled texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityscope.llm.byte_network import train_network, windows_of
from cityscope.llm.words import slices

WINDOW = 128
# The network learns from at most so many documents, evenly from each language, and so many windows of each.
TRAINING_DOCUMENTS = 4_000
TRAINING_WINDOWS = 4
# Languages that can be learned; the most frequent ones.
MOST_LANGUAGES = 400
UNKNOWN = "und"
_LETTER = r"\p{L}"


def _training_windows(labelled: DataFrame, documents: int, length: int) -> pa.Table:
    """``(lang, window)``: evenly spaced windows of a bounded sample of texts, in a fixed order."""
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    langs = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()
    each = -(-documents // max(len(langs), 1))
    drawn = usable.sparkSession.createDataFrame([(r.lang, 2 * each / r["count"]) for r in langs], "lang string, share double")
    order = F.xxhash64("doc_id", "text")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    rows = (usable.withColumn("order", order).join(F.broadcast(drawn), "lang")  # a row per language
            .filter(F.pmod("order", F.lit(1_000_003)) < F.col("share") * 1_000_003)
            .withColumn("place", place).filter(F.col("place") <= each).select("lang", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found, _ = windows_of([text.encode()], length)
                chosen = np.unique(np.linspace(0, len(found) - 1, TRAINING_WINDOWS).astype(int))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(chosen)), pa.array([found[k].tobytes() for k in chosen], pa.binary())],
                                                 ["lang", "window"])

    return rows.mapInArrow(run, "lang string, window binary").orderBy("lang", "window").toArrow()


def fit_language_id(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, length: int = WINDOW):
    """Learn from ``labelled`` (``doc_id, text, lang``); returns a function from a text column to ``struct<lang, score>``.

    ``lang`` is the class with the highest mean probability over all windows of the
    text, weighted by their letters, and ``score`` that mean. Null texts and texts without a
    letter are ``und`` with score 0, and so are all if nothing was labelled.
    """
    windows = _training_windows(labelled, documents, length)
    names = sorted(set(windows.column("lang").to_pylist()))

    def unknown(text: Column) -> Column:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    if not names:
        return unknown
    places = {name: k for k, name in enumerate(names)}
    data = np.frombuffer(b"".join(windows.column("window").to_pylist()), dtype=np.uint8).reshape(-1, length)
    network = train_network(data, np.array([places[x] for x in windows.column("lang").to_pylist()]), len(names))
    shared = labelled.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            rows, counts = windows_of([(t or "").encode() for t in part.column(0).to_pylist()], length)
            letters = (rows != 32).sum(axis=1) + 1e-9
            starts = np.cumsum(counts) - counts
            chances = np.add.reduceat(np.exp(shared.value.log_chances(rows)) * letters[:, None], starts) / np.add.reduceat(letters, starts)[:, None]
            langs += [names[k] for k in chances.argmax(axis=1)]
            scores.append(np.clip(chances.max(axis=1), 0, 1))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                                          ["lang", "score"])

    return lambda text: F.when(text.rlike(_LETTER), predicted(text)).otherwise(unknown(text))


def identify_languages(documents: DataFrame, held_out: Column, **settings) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every row of ``documents`` (``doc_id, text, lang``).

    Rows where ``held_out`` is true are never learned from; neither are those with a null
    ``lang``. Predictions read the text alone. Repeated rows and null ids are rows like any other.
    """
    rows = documents.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    predict = fit_language_id(rows.filter("not held_out"), **settings)
    return (rows.select("doc_id", "held_out", predict(F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
