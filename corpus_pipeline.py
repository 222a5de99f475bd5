"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the one
before it kept, and returns the columns of ``documents``; the last returns the
packed pieces. :func:`run` writes each stage's result as Parquet and reads it
back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityscope.llm.mixing import mix_documents
from cityscope.llm.near_copies import near_copy_groups
from cityscope.llm.packing import pack_documents
from cityscope.llm.quality import fit_classifier
from cityscope.llm.queries import KEPT_SHARE, LANGUAGE_SHARES, SOURCE_EVENNESS
from cityscope.llm.secret_scan import redact_secrets
from cityscope.tables import materialize, read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity under a model of trusted text is too high for their language."""
    classifier, scored = fit_classifier(docs, read_table(spark, sf_dir, "labels"), carry=docs.columns)
    return classifier.apply_limits(scored).filter("quality_check.good").select(docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of exact and near copies, the one with the least id.

    Ids may be missing, repeated or stand for several texts, so a row's key is a hash of its
    id and text. Only repeated rows share one, and of these one stays.
    """
    rows = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = (near_copy_groups(rows.select(F.col("_key").alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("_key"))
              .agg(F.min("component_id").alias("component_id"), F.count("*").alias("times")))
    members = materialize(groups.join(rows.select("_key", "doc_id").distinct(), "_key"), "copies")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "_key")
    first = members.groupBy("component_id").agg(F.min(place).alias("place")).select("place._key")
    copies = members.join(first, "_key", "left_anti").select("_key")
    repeated = members.filter("times > 1").join(first, "_key", "left_semi").select("_key")
    single = rows.join(copies.unionByName(repeated), "_key", "left_anti")
    return single.unionByName(rows.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def sample_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target shares of sources, languages and topics."""
    return mix_documents(docs, LANGUAGE_SHARES, SOURCE_EVENNESS, keep=KEPT_SHARE).filter("sampled").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_first_copies),
    ("secret scan", hide_secrets),
    ("source mix", sample_mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
