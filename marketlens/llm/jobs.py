"""The jobs of this package over a folder of tables, each ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm import bpe, exact_dedup, language_id, language_model, line_dedup, mixing, order_minhash, quality, repeated_spans, simhash, toxicity, whitening
from marketlens.llm.tables import documents, fold
from marketlens.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash over three-word shingles differs in at most three bits."""
    return simhash.near_duplicates(documents(spark, tables_dir, "doc_id", "text"), width=3, distance=3)


def tokenized_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    ranks = bpe.read_ranks(ranks_path or bpe.default_ranks_path())
    encoded = documents(spark, tables_dir, "doc_id", "text").select("doc_id", bpe.encode("text", ranks).alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decode("ids", ranks).alias("decoded"))
    return decoded.select("doc_id", bpe.token_count("ids").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays in its place when white space doesn't count."""
    return exact_dedup.exact_duplicates(documents(spark, tables_dir, "doc_id", "text"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws of a mixture in which no source is repeated more than twice and every document stays."""
    docs = documents(spark, tables_dir, "doc_id", "source", "text").withColumn("n_tokens", mixing.word_count("text"))
    return mixing.mix(docs).select("doc_id", "source", "n_tokens", "weight", "epoch")


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-MinHash fingerprints of every document and of an edited version of it, with their likeness."""
    return order_minhash.edited_fingerprints(documents(spark, tables_dir, "doc_id", "text"))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.SeverityModel:
    docs = documents(spark, tables_dir, "doc_id", "text")
    return toxicity.learn_severity(toxicity.sample_labelled(docs, read_table(spark, tables_dir, "labels")))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity (0 clean to 2 severe) of every document, and whether it is toxic."""
    model = toxicity_model(spark, tables_dir)
    scored = documents(spark, tables_dir, "doc_id", "text").select("doc_id", toxicity.severity("text", model).alias("severity"))
    return scored.select("doc_id", "severity", (F.col("severity") > toxicity.REJECT_ABOVE).alias("toxic"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt on four of five folds."""
    docs = documents(spark, tables_dir, "doc_id", "text", "lang").withColumn("held_out", fold("doc_id") == 0)
    languages = language_id.learn_languages(docs.where("not held_out"))
    return language_id.identify(docs.select("doc_id", "text", "held_out"), languages)


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a bigram model learnt on four of five folds."""
    docs = documents(spark, tables_dir, "doc_id", "text").withColumn("held_out", fold("doc_id") == 1)
    return language_model.score_texts(docs, "held_out")


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the numbers of the lines that repeat an earlier line up to two characters or a tenth of its words."""
    return line_dedup.repeated_lines(documents(spark, tables_dir, "doc_id", "text"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its importance weight and whether it is drawn; as large a share is drawn as is labelled good."""
    labels = read_table(spark, tables_dir, "labels").where("quality is not null")
    share = labels.agg(F.avg("quality")).first()[0]
    good = labels.where("quality = 1").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(quality.GOOD_TEXTS)
    return quality.resample(documents(spark, tables_dir, "doc_id", "text"), good, 1.0 if share is None else share)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and digest of what stays of every document once passages of earlier documents are removed."""
    left = repeated_spans.remove_repeats(documents(spark, tables_dir, "doc_id", "text"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per usable embedding and component, with the exact squared deviation and the whitened value."""
    white = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    each = white.select("*", F.posexplode("whitened").alias("place", "value"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                       F.get("explained", "place").alias("explained"), "identity_error")
