"""Fingerprints, mixing, scoring, quality and near copies against plain versions on small made-up rows."""

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cityscope.llm import  subword_lm
from cityscope.llm.fingerprints import changes, compared, fingerprint, likeness, paragraphs
from cityscope.llm.mixing import mix_documents
from cityscope.llm.subword_lm import Lattice, score_documents
from cityscope.llm.vector_copies import near_copy_vectors
from cityscope.llm.words import word_hashes, words


def test_changes_recover_all_paragraphs(spark):
    draw = random.Random(1)
    lines = lambda: [f"p{draw.randint(0, 400)}" for _ in range(draw.randint(0, 300))]
    texts = [(k, "\n".join(lines()), "\n".join(lines())) for k in range(60)] + [(90, None, ""), (91, "a\na\nb", "a\nb"), (92, "x", None)]
    both = spark.createDataFrame(texts, "k long, old string, new string").select("*", *[fingerprint(paragraphs(F.col(x))).alias(y) for x, y in (("old", "a"), ("new", "b"))])
    for row in both.select("old", "new", changes(F.col("a"), F.col("b")).alias("c"), likeness(F.col("a"), F.col("b")).alias("like")).collect():
        old, new = (collections.Counter(x.split("\n") if x else []) for x in (row.old, row.new))
        assert (len(row.c.removed), len(row.c.added)) == ((old - new).total(), (new - old).total())
        total = old.total() + new.total()
        assert row.like == pytest.approx(2 * (old & new).total() / total if total else 1)
    at_once = both.select("a", "b", likeness(F.col("a"), F.col("b")).alias("like"), compared(paragraphs(F.col("old")), paragraphs(F.col("new"))).alias("c"))
    assert at_once.filter("c.fingerprint_0 = a and c.fingerprint_1 = b and c.likeness_1 = like").count() == len(texts)
    same = both.select(F.col("a").alias("f"), "old").distinct()
    assert same.select("f").distinct().count() == len({x or "" for _, x, _ in texts})


def test_mix_meets_targets(spark):
    draw = random.Random(2)
    rows = [(k, "word " * draw.randint(1, 30) + draw.choice(["", "license", "@"]), draw.choice(["a", "a", "b", None]), draw.choice(["en", "de", None]), 1) for k in range(3000)]
    rows += [(None, None, "a", "en", 1), (7, "", "b", "de", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, probability int")
    mixed = mix_documents(docs, {"lang": {"en": 0.6, None: 0.1}}, {"source": 1.0}).toPandas()
    share = (mixed.n_tokens * mixed.probability).groupby(mixed.lang.fillna("-")).sum()
    assert (share / share.sum()).round(2).to_dict() == {"-": 0.1, "de": 0.3, "en": 0.6}
    share = (mixed.n_tokens * mixed.probability).groupby(mixed.source.fillna("-")).sum()
    assert np.allclose(share / share.sum(), 1 / 3, atol=0.01) and len(mixed) == len(rows) and mixed.probability.max() == pytest.approx(1)
    assert mix_documents(docs.limit(0)).count() == 0


def test_a_tiny_source_does_not_decide_how_much_is_kept(spark):
    draw = random.Random(7)
    rows = [(k, "word " * draw.randint(50, 150), draw.choice("aaabbc"), draw.choice(["en", "en", "de"])) for k in range(2000)]
    rows += [(None, f"word {k}", "b", "de") for k in range(1000)]
    share = {}
    for name, more in (("without", []), ("with", [(9999, "only five words in here", "tiny", "en")])):
        docs = spark.createDataFrame(rows + more, "doc_id long, text string, source string, lang string")
        mixed = mix_documents(docs, {"lang": {"en": 0.5}}, {"source": 0.3}, keep=0.6).toPandas()
        kept = mixed.n_tokens * mixed.probability
        share[name] = kept.sum() / mixed.n_tokens.sum()
        assert kept[mixed.lang == "en"].sum() / kept.sum() == pytest.approx(0.5, abs=0.01) and mixed.probability.max() <= 1
        unnamed = mixed[mixed.doc_id.isna()]
        assert unnamed.sampled.mean() == pytest.approx(unnamed.probability.mean(), abs=0.06)
    assert share["with"] == pytest.approx(0.6, abs=0.005) and share["without"] == pytest.approx(0.6, abs=0.005)
    assert mixed[mixed.source == "tiny"].probability.item() == pytest.approx(1, abs=0.01)


def test_lattice_adds_up_all_segmentations():
    pieces = [(b"a", False), (b"b", False), (b"ab", False), (b"b", True), (b"ab", True), (b"a", True)]
    scores = np.log([0.1, 0.2, 0.15, 0.25, 0.2, 0.1])
    score = dict(zip(pieces, np.exp(scores)))

    def plain(word):
        whole = score.get((word, True), 0)
        return whole + sum(score.get((word[:k], False), 0) * plain(word[k:]) for k in range(1, len(word)))

    lattice = Lattice(pieces, scores)
    for word in (b"a", b"ab", b"aab", b"abab", b"bbabaab"):
        assert lattice.words([word])[0] == pytest.approx(math.log(plain(word))) == lattice.long_word(word)
        short, long = np.zeros(len(pieces)), np.zeros(len(pieces))
        lattice.words([word], short)
        lattice.long_word(word, long)
        assert np.allclose(short, long) and short.sum() > 0


def test_long_words_are_scored_as_a_whole(monkeypatch):
    monkeypatch.setattr(subword_lm, "STRETCH", 64)
    draw = random.Random(9)
    cut = lambda most: bytes(draw.choice(b"abc/") for _ in range(draw.randint(1, most)))
    pieces = sorted({(cut(30), draw.random() < 0.5) for _ in range(3000)} | {(bytes([c]), last) for c in b"abc/" for last in (True, False)})
    scores = np.log(np.random.default_rng(9).dirichlet(np.ones(len(pieces))))
    score = dict(zip(pieces, np.exp(scores)))
    word = b"".join(cut(30) for _ in range(40))[:200]
    ways = [1.0]
    for end in range(1, len(word) + 1):
        ways.append(sum(ways[start] * score.get((word[start:end], end == len(word)), 0) for start in range(end)))
    assert Lattice(pieces, scores).words([word])[0] == pytest.approx(math.log(ways[-1]))


def test_scores_match_plain_counts(spark):
    draw = random.Random(3)
    texts = {k: " ".join(draw.choice(["The", "the", "new", "É", "x" * 100, f"w{draw.randint(0, 30)}"]) for _ in range(draw.randint(1, 60))) for k in range(40)} | {40: None, 41: " \t"}
    again = [(5, texts[5]), (None, "the new"), (None, "the")]  # a repeated row and rows without an id
    docs = spark.createDataFrame([*texts.items(), *again], "doc_id long, text string").withColumn("word", F.lit(1))
    counts = collections.Counter(w for k, text in texts.items() if k % 5 for w in words(text))
    ends = sum(k % 5 > 0 for k in texts)
    total, types = counts.total() + ends, len(counts) + 1
    share = lambda count: math.log10((count + 0.1) / (total + 0.1 * (types + 1)))
    found = score_documents(docs, F.coalesce(F.col("doc_id") % 5 == 0, F.lit(True)), frequent=5).collect()
    assert collections.Counter(r.doc_id for r in found) == collections.Counter([*texts, 5, None, None])
    assert sorted(r.n_tokens for r in found if r.doc_id is None) == [2, 3]
    for row in (r for r in found if r.doc_id is not None):
        own = words(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own) + 1, sum(counts[w] > 0 for w in own) + 1, total)
        assert row.base_score == pytest.approx(sum(share(counts[w]) for w in own) + share(ends)) and row.score < 0
    assert score_documents(docs.limit(0), F.lit(False)).count() == 0


def test_equal_words_have_equal_hashes():
    texts = ["The cat", "cat\tTHE \x0b x" + " y" * 100_000, "", None, "É é"]
    names = {}
    for text, found in zip(texts, word_hashes(texts)):
        assert len(found) == len(words(text))
        assert all(names.setdefault(w, h) == h for w, h in zip(words(text), found.tolist()))
    assert len(set(names.values())) == len(names)


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(6)
    base = draw.standard_normal((40, 16))
    data = [base[k % 40] + draw.standard_normal(16) * 0.05 * (k % 3) for k in range(300)]
    rows = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(data)] + [(300, [float(x) for x in data[0]], 0)]
    odd = [(400, None, 0), (401, [0.0] * 16, 0), (402, [float("nan")] * 16, 0), (403, [None] * 16, 0), (404, rows[0][1], None), (405, [1.0], 0), (406, [], 0)]
    unit = np.array([np.array(r[1]) / np.linalg.norm(r[1]) for r in rows])
    near = (unit @ unit.T >= 0.98) & np.equal.outer([r[2] for r in rows], [r[2] for r in rows])
    np.fill_diagonal(near, True)
    ids, group = np.array([r[0] for r in rows]), np.array([r[0] for r in rows])
    for _ in rows:
        group = np.where(near, group, 10_000).min(axis=1)
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_copy_vectors(vectors, block=64).collect()}
    expected = {int(i): (int(n) - 1, int(g), bool(i == g)) for i, n, g in zip(ids, near.sum(axis=1), group)}
    assert found == expected | {r[0]: (0, r[0], True) for r in odd}
    assert near_copy_vectors(vectors.limit(0)).count() == 0
