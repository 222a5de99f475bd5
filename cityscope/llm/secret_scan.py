"""Find and redact credentials in texts.

All rules are compiled into one deterministic automaton that scans a text's
bytes once and yields every place where a match begins; only there is the
rule's own expression applied, which gives the match's end and value.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityscope.llm.automaton import Automaton, compile_automaton


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds secrets of one ``kind``; matches whose ``group`` is shorter than ``least`` don't count.

    ``rest`` follows the pattern where a secret goes on; it has no part in finding where secrets begin.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0
    rest: str = ""


BASE_KINDS = ("assign", "access", "hex")
RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               8, group=2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 32),
    # Up to its last line or, if that is missing, as far as lines or words look like encoded data.
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, rest=(
        r"(?:(?:(?!-----)[\s\S])*-----END [A-Z ]*PRIVATE KEY-----"
        r"|(?:(?:\s|\\[nr])*[A-Za-z0-9+/=]{20,})*(?:(?:\r?\n|\\n)[A-Za-z0-9+/=]+(?=\s*(?:\n|$)))?)")),
    SecretRule("repository", r"gh[opsru]_[A-Za-z0-9]+", 40),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    SecretRule("cloud", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0),
)


@functools.cache
def _compiled(rules: tuple[SecretRule, ...]) -> tuple[Automaton, list[re.Pattern]]:
    return compile_automaton([r.pattern for r in rules]), [re.compile((r.pattern + r.rest).encode()) for r in rules]


def find_secrets(text: str | None, rules: tuple[SecretRule, ...] = RULES) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, in code points, by start and then by the rules' order.

    Per rule the matches are the leftmost ones that don't overlap; a match that
    is too short still uses up its part of the text.
    """
    automaton, patterns = _compiled(rules)
    data = (text or "").encode()
    found, free = [], [0] * len(rules)
    for start, rule in reversed(automaton.starts(data)):
        if start >= free[rule] and (match := patterns[rule].match(data, start)):
            free[rule] = match.end()
            if len(match[rules[rule].group]) >= rules[rule].least:
                found.append((start, rule, match.end()))
    found.sort()
    if not data.isascii():
        marks = sorted({x for start, _, end in found for x in (start, end)})
        places, at, count = {}, 0, 0
        for mark in marks:
            count += len(data[at:mark].decode())
            places[mark], at = count, mark
        found = [(places[start], rule, places[end]) for start, rule, end in found]
    return [(rules[rule].kind, start, end) for start, rule, end in found]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def secret_spans(text: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """The secrets of a text column as ``array<struct<kind, start, end>>``; empty for null and clean texts."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array(([{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t, rules)]
                         for t in texts.to_pylist()), _SPANS)

    return spans(text)


def redact_secrets(documents: DataFrame, text: str = "text", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Replace each secret in column ``text`` by its kind in brackets, such as ``[access]``.

    Rows and all other columns stay as they are; null texts stay null. Of
    overlapping secrets the whole covered part goes, under the first one's kind.
    """

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        def clean(value: str | None) -> str | None:
            parts, at, kept = [], 0, 0
            for kind, start, end in find_secrets(value, rules):
                if start >= at:
                    parts += [value[kept:start], f"[{kind}]"]
                at = kept = max(at, end)
            return "".join([*parts, value[kept:]]) if parts else value

        return pa.array(map(clean, texts.to_pylist()), pa.string())

    return documents.withColumn(text, redacted(F.col(text)))


def secret_report(documents: DataFrame) -> DataFrame:
    """One row per document with its secrets: counts of the base kinds, their digest, and all spans as text.

    Reads ``doc_id`` and ``text``; a null text counts as empty. Spans read
    ``kind:start:end``, joined by commas.
    """
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("found", lambda s: s.kind.isin(*BASE_KINDS))
    kinds = F.transform("found", lambda s: s.kind)
    counts = [F.size(F.filter(kinds, F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return (documents.select("doc_id", secret_spans(F.col("text")).alias("found"))
            .select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans")))
