"""Preparation of the training corpus: from raw documents to token ids.

Toxic documents go, then exact copies, then near copies; the sources are mixed to their target
weights, which repeats documents of small sources; the last stage encodes the texts.  Each stage
is written as a table and read again, so a failed stage starts from the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm import bpe, exact_dedup, mixing, simhash, toxicity
from marketlens.llm.jobs import toxicity_model
from marketlens.llm.tables import documents, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose expected severity is low."""
    expected = toxicity.severity("text", toxicity_model(spark, tables_dir))
    return docs.where(expected <= toxicity.REJECT_ABOVE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, width=3, distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice."""
    return mixing.mix(docs).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers, and whether they decode to its text."""
    ranks = bpe.read_ranks(bpe.default_ranks_path())
    encoded = docs.select("doc_id", "lang", "source", "text", bpe.encode("text", ranks).alias("token_ids"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", "token_ids", bpe.token_count("token_ids").alias("n_tokens"),
                          (bpe.decode("token_ids", ranks) == text).alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole table of documents."""
    docs = documents(spark, tables_dir, *COLUMNS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_").lower())
    return docs
