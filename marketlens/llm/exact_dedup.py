"""Exact duplicates by a tree merge of sorted digest runs.

Each partition of the input is one run of digests.  In every round ``fan_in``
neighbouring runs are merged into one: equal digests become one entry that keeps
the best row and the number of rows.  A text that a third of all rows share is
thus reduced in many tasks before any two of its rows meet.  Two texts count as
equal when both their SHA-256 digest and an independent 64-bit hash agree.

Every round moves all entries that are left.  Where each document is wanted with its
group, texts whose 64-bit hash occurs once therefore stay out of the merge: they are
groups of their own.

Texts are compared without the characters tab to carriage return and space; a null
text counts as empty.  Of equal texts the row with the longest original text stays,
then the smallest key, then (repeated rows) the first row read.  A null key loses
against any other.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.llm.tables import stored

WHITE_SPACE = " \t\n\x0b\f\r"


def without_spaces(text: str) -> Column:
    return F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")


def row_digest(key: str, text: str) -> Column:
    """Digest of a row's key and whole text: equal only for repeated rows.  A null differs from every value."""
    parts = (F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in (key, text))
    return F.sha2(F.concat_ws("|", *parts), 256)


def digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: digests of its text, its length and the run it lies in."""
    return stored(docs.select(
        F.col(key).alias("doc_id"), F.char_length(F.coalesce(text, F.lit(""))).alias("n_chars"),
        F.sha2(without_spaces(text), 256).alias("text_sha256"), F.xxhash64(without_spaces(text)).alias("second_hash"),
        row_digest(key, text).alias("row_digest"), F.monotonically_increasing_id().alias("row"),
        F.spark_partition_id().alias("run")), "digests")


def repeated_hashes(rows: DataFrame) -> DataFrame:
    """The 64-bit hashes that several rows of ``digests`` share."""
    counts = rows.groupBy("second_hash").agg(F.count(F.lit(1)).alias("n"))
    return stored(counts.where("n > 1").select("second_hash"), "repeated_hashes")


def merge_runs(rows: DataFrame, fan_in: int = 8, hashes: DataFrame | None = None) -> DataFrame:
    """One row per distinct text of ``digests``, or of those with one of ``hashes``: the row that stays and the size of its group."""
    best = F.struct("n_chars", F.bitwise_not("doc_id").alias("id"), F.bitwise_not("row").alias("row"), "row_digest")
    merged = rows.select("run", "text_sha256", "second_hash", best.alias("best"), F.lit(1).cast("long").alias("group_size"))
    if hashes is not None:
        merged = merged.join(hashes, "second_hash", "left_semi")
    last = rows.agg(F.max("run")).first()[0] or 0
    while True:
        merged = (merged.groupBy(F.floor(F.col("run") / fan_in).alias("run"), "text_sha256", "second_hash")
                  .agg(F.max("best").alias("best"), F.sum("group_size").alias("group_size")))
        last //= fan_in
        if not last:
            break
    return merged.select("text_sha256", "second_hash", F.bitwise_not("best.id").alias("keep_id"),
                         F.bitwise_not("best.row").alias("keep_row"), F.col("best.row_digest").alias("row_digest"), "group_size")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", fan_in: int = 8) -> DataFrame:
    """Every document with the one that stays in its place, also those that are dropped."""
    rows = digests(docs, key, text)
    groups = merge_runs(rows, fan_in, repeated_hashes(rows)).drop("row_digest")
    alone = F.col("group_size").isNull()
    return rows.join(groups, ["text_sha256", "second_hash"], "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), (alone | (F.col("row") == F.col("keep_row"))).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    kept = merge_runs(digests(docs, key, text)).select(F.col("row_digest").alias("_row_digest"))
    return (docs.withColumn("_row_digest", row_digest(key, text)).join(kept, "_row_digest", "left_semi")
            .dropDuplicates(["_row_digest"]).select(*docs.columns))
