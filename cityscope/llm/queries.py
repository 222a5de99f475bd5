"""The corpus operators applied to whole tables: each function takes a session and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityscope.llm.language_id import identify_languages
from cityscope.llm.mixing import mix_documents
from cityscope.llm.packing import pack_documents
from cityscope.llm.secret_scan import secret_report
from cityscope.llm.subword_lm import score_documents
from cityscope.llm.term_audit import audit_sources
from cityscope.llm.url_rules import judge_urls
from cityscope.llm.vector_copies import near_copy_vectors
from cityscope.llm.whitening import whiten_vectors
from cityscope.tables import read_table

# (host, path, action): what to crawl and what to leave out.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Half of the tokens in English, and large sources held back a little.
LANGUAGE_SHARES = {"lang": {"en": 0.5}}
SOURCE_EVENNESS = {"source": 0.3}
# The share of all tokens that the mix keeps, however the tokens are spread over sources.
KEPT_SHARE = 0.75


def scan_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: where they are, of what kind, and a digest to compare runs by."""
    return secret_report(read_table(spark, tables, "documents"))


def filter_urls(spark: SparkSession, tables: str) -> DataFrame:
    """The crawl rules' verdict on every page's url."""
    rules = spark.range(1).select(F.inline(F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(("host", "path", "action"), rule)])
                                                     for rule in URL_RULES])))
    return judge_urls(read_table(spark, tables, "pages"), rules)


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's chance to be sampled for the target mix, and whether it is."""
    mixed = mix_documents(read_table(spark, tables, "documents"), LANGUAGE_SHARES, SOURCE_EVENNESS, keep=KEPT_SHARE)
    return mixed.select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")


def score_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of all documents; a tenth of them, by a checksum of the id, is held out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    return score_documents(read_table(spark, tables, "documents"), held_out)


def pack_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its tokens."""
    pieces = pack_documents(read_table(spark, tables, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def group_near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicate vectors that each embedding belongs to."""
    return near_copy_vectors(read_table(spark, tables, "embeddings"))


def whiten_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Each embedding's coordinates on the four strongest uncorrelated components."""
    return whiten_vectors(read_table(spark, tables, "embeddings"))


def compare_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How the sources of each language differ from each other, and by which terms."""
    return audit_sources(read_table(spark, tables, "documents"))


def predict_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document's text; a fifth of them, by a checksum of the id, is held out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    return identify_languages(read_table(spark, tables, "documents"), held_out)
