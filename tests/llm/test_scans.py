"""Secret scan, url rules, preference pairs and packing against plain versions on small made-up rows."""

import os
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from cityscope.llm.packing import WordTokenizer, best_fit, pack_documents, pack_lengths
from cityscope.llm.preferences import format_preferences
from cityscope.llm.secret_scan import BASE_KINDS, find_secrets, redact_secrets, secret_report
from cityscope.llm.url_rules import judge_urls

PLAIN = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 8, 2),
    ("access", re.compile("AKIA[A-Z0-9]+"), 16, 0),
    ("hex", re.compile("[0-9a-f]+"), 32, 0),
)


def plain_secrets(text):
    found = [(m.start(), k, m.end(), kind) for k, (kind, pattern, least, group) in enumerate(PLAIN)
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_secrets_match_plain_expressions():
    # Made-up credentials, put together at random.
    parts = ["token", "secret", " ", "=", ":", '"', "AKIA", "A", "0" * 31, "ab12" * 8, "api_key", "é", "ſecret", "password",
             "=abcdefgh", "PASSWD", "\n", "😀", "ghp_" + "a1" * 20]
    draw = random.Random(1)
    for _ in range(5000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 12)))
        assert [x for x in find_secrets(text) if x[0] in BASE_KINDS] == plain_secrets(text)


def test_secret_report_and_redaction_of_odd_rows(spark):
    # Made-up credentials.
    rows = [(1, None, 9), (2, "", 9), (3, "é token=abcdefgh1 end", 9), (3, "é token=abcdefgh1 end", 9), (None, "x" * 200_000 + "f" * 40, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = {(r.doc_id, r.spans) for r in secret_report(docs).collect()}
    assert found == {(1, ""), (2, ""), (3, "assign:2:17"), (None, "hex:200000:200040")}
    texts = [r.text for r in redact_secrets(docs).orderBy("doc_id").collect()]
    assert texts == ["x" * 200_000 + "[hex]", None, "", "é [assign] end", "é [assign] end"]
    assert secret_report(docs.limit(0)).count() == 0


def test_redaction_leaves_no_part_of_a_private_key(spark):
    # Made-up keys.
    body = "\n".join(["Ab3/" * 16] * 3 + ["Zz9+Q=="])
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    texts = [f"a {begin}\n{body}\n{end} b", f"a {begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n{body}\n{end} b", f"a {begin}\n{body}\n b",
             f'a {begin}\\n{"Ab3/" * 16}\\nZz9{end} b', f"a {begin}{end} b", f"a {begin} b", f"a {begin}\n{body}\n\n{begin}\n{body}\n{end} b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [" ".join(r.text.split()) for r in redact_secrets(docs).orderBy("doc_id").collect()]
    assert found == ["a [private_key] b"] * 6 + ["a [private_key] [private_key] b"]


def test_urls_match_plain_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow"), ("a.example.net", "/", "allow"),
             ("b.a.example.net", "/x", "block"), (None, "/", "block"), ("", "/", "block")]

    def plain(url):
        host = path = ""
        if url is not None and "://" in url:
            match = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.DOTALL)
            host, path = re.sub("[A-Z]+", lambda x: x[0].lower(), match[1]), match[2]
        fits = [(len(h + p), len(h), action, h + p) for h, p, action in rules
                if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, "allow", None))
        return host, path, best[3], best[2]

    draw = random.Random(2)
    urls = [None, "", "x", "http://", "http://NET/", "http://net://x/", "http://a\nb.net/\n?x", "http://.net/", "http://net./"]
    urls += [draw.choice(["http://", "HTTPS://", ""]) + ".".join(draw.choice(["a", "b", "example", "x-example", "EXAMPLE"]) for _ in range(draw.randint(0, 3)))
             + draw.choice([".net", "net", ".org", ".NET", ":80", ".example.net"]) + draw.choice(["", "/", "/en/", "/fr/x?y", "/x#y", "?/en/"]) for _ in range(800)]
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(urls)], "page_id long, url string, rule string")
    judged = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, action string"), shares=3)
    assert {r.page_id: tuple(r)[1:] for r in judged.collect()} == {k: plain(url) for k, url in enumerate(urls)}


def test_no_turn_is_lost(spark):
    # Made-up chat turns: a repeated row, one number for two turns, turns without a number, and one that belongs to no pair.
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, 0, "user", "b"), (1, 1, "assistant", "c"), (1, None, "user", "d"), (1, None, None, "e"), (None, 0, "user", "f")]
    chosen = spark.createDataFrame(rows, "pair_id long, turn long, role string, text string")
    same = {(r.pair_id, r.chapter): r.prompt.replace("<|end|>\n", "").replace("|>\n", ":") for r in format_preferences(chosen, chosen).collect()}
    assert same == {(1, 0): "<|user:a<|user:b<|assistant:c", (1, None): "<|unknown:e<|user:d"}
    parts = format_preferences(chosen, chosen, chapter=1).filter("pair_id = 1 and chapter is null").collect()
    assert sorted((r.part, r.common_turns) for r in parts) == [(0, 1), (1, 1)]
    other = chosen.filter("text <> 'b'")
    first = next(r for r in format_preferences(chosen, other).collect() if (r.pair_id, r.chapter) == (1, 0))
    assert first.common_turns == 1 and [p.text for p in first.chosen if "end" in p.text] == ["b<|end|>\n", "c<|end|>\n"]


def test_preferences_share_the_prompt(spark):
    # Made-up chat turns.
    schema = "pair_id long, turn long, role string, text string, chapter string"
    chosen = spark.createDataFrame([(1, 0, "user", "hi", ""), (1, 1, "assistant", "good", ""), (2, 0, None, None, ""), (2, 0, None, None, ""),
                                    (3, 300, "assistant", "late", ""), (None, 0, "user", "x", "")], schema)
    rejected = spark.createDataFrame([(1, 0, "user", "hi", ""), (1, 1, "assistant", "bad", ""), (1, 2, "user", "why?", ""), (2, 0, None, None, ""),
                                      (3, 0, "user", "more", "")], schema)
    rows = {(r.pair_id, r.chapter): r for r in format_preferences(chosen, rejected).collect()}
    assert set(rows) == {(1, 0), (2, 0), (3, 0), (3, 1)}
    first = rows[1, 0]
    assert (first.common_turns, first.prompt) == (1, "<|user|>\nhi<|end|>\n")
    assert [tuple(p) for p in first.chosen] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [p.text for p in first.rejected if p.train] == ["bad<|end|>\n"]
    assert rows[2, 0].prompt == "<|unknown|>\n<|end|>\n" and not rows[2, 0].chosen and not rows[2, 0].rejected
    assert rows[3, 0].prompt == "" and not rows[3, 0].chosen and rows[3, 1].chosen[1].text == "late<|end|>\n"
    assert format_preferences(chosen.limit(0), rejected.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_window():
    draw = random.Random(3)
    for _ in range(50):
        lengths = [draw.randint(1, 64) for _ in range(draw.randint(0, 80))]
        room, plain = [], []
        for item in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
            fits = [r for r in room if r >= lengths[item]]
            if fits:
                room.remove(min(fits))
            room.append((min(fits) if fits else 64) - lengths[item])
        packed = best_fit(lengths, 64)
        assert sorted(64 - sum(lengths[k] for k in w) for w in packed) == sorted(room)
        assert sorted(k for w in packed for k in w) == list(range(len(lengths)))
        pieces = sorted(p for sequence in pack_lengths(lengths, 16) for p in sequence)
        assert all(sum(n for _, _, n in sequence) <= 16 for sequence in pack_lengths(lengths, 16))
        assert [(d, k) for d, start, n in pieces for k in range(start, start + n)] == [(d, k) for d, n in enumerate(lengths) for k in range(n)]


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [None, "", "Word word, WORD.", "a b\x1cc\x85d", "x<|endoftext|>y <|ENDOFTEXT|>", "ΑΣ don't 한국 á ́b", "same", "same", "long text. " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("start", F.lit("clash"))
    pieces = pack_documents(docs).collect()
    for number, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == number), key=lambda p: p.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]] and {p.doc_tokens for p in own} == {len(ids)}
    for number in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == number), key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]] and sum(p.length for p in own) <= 2048
    assert pack_documents(docs.limit(0)).count() == 0
    assert zlib.crc32(pieces[0].ids) == spark.createDataFrame([(bytes(pieces[0].ids),)], "ids binary").select(F.crc32("ids")).first()[0]


def test_tokenizer_learns_each_word_once(monkeypatch):
    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), limit=5)
    learned, learn = [], words._learn
    monkeypatch.setattr(words, "_learn", lambda new: (learned.append(sorted(new)), learn(new)))
    for text in ("wander stray", "Wander!! stray?%", "wander roam ab1", "stray roam", "<|ENDOFTEXT|>", "İstanbul İ wander."):
        ids = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode([text])[0], "<u4").tolist() == ids
    assert learned[:4] == [[b"stray", b"wander"], [b"!!", b"?%"], [b"ab1", b"roam"], []]
    assert len(words.known) + len(words.before) < 20
