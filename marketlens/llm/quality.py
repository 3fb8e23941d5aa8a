"""Quality by importance resampling: texts that look like chosen good ones are drawn more often.

Words and word pairs are hashed into buckets.  Bucket frequencies of the good texts and of all
texts make two generative models; the log of their ratio, averaged over a text's n-grams and
multiplied by ``STRENGTH``, is the text's log weight.  Adding Gumbel noise to the log weights and
taking the largest draws texts without replacement in proportion to their weights.

A null text, or one without words, has no n-grams and gets the weight of a text made of n-grams
that only the raw model has seen.  The noise depends on the key alone, so a draw can be repeated;
of equal draws the smaller key wins.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from marketlens.llm.tables import stored
from marketlens.operators.relational import global_position

BUCKETS = 2**14
# Weight of a text against the noise: with so many independent n-grams its mean ratio would be certain.
STRENGTH = 50.0
# Most texts that the model of good texts is learnt from.
GOOD_TEXTS = 12_000
REMEMBERED_WORDS = 300_000


class Buckets(dict):
    """Bucket of each word."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = bucket = zlib.crc32(word.encode()) % BUCKETS
        return bucket


def text_buckets(text: str | None, buckets: Buckets) -> np.ndarray:
    words = np.fromiter(map(buckets.__getitem__, (text or "").lower().split()), dtype=np.int64)
    return np.concatenate([words, (words[:-1] * 8191 + words[1:] * 31 + 7) % BUCKETS])


def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams per bucket over one partition, in all texts and in the good ones."""
    counts, buckets = np.zeros((2, BUCKETS), dtype=np.int64), Buckets()
    for batch in batches:
        for text, good in zip(batch.column("text").to_pylist(), batch.column("good").to_pylist()):
            found = np.bincount(text_buckets(text, buckets), minlength=BUCKETS)
            counts[0] += found
            if good:
                counts[1] += found
    yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "raw": counts[0], "good": counts[1]})


def learn_ratios(docs: DataFrame, good_keys: DataFrame) -> np.ndarray:
    """Log ratio per bucket from ``docs`` and the keys of good documents (few enough to broadcast)."""
    marked = docs.select("doc_id", "text").join(F.broadcast(good_keys.select("doc_id").distinct().withColumn("good", F.lit(True))), "doc_id", "left")
    counts = marked.select("text", "good").mapInArrow(count_buckets, "bucket long, raw long, good long").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("good").alias("good")).toPandas().set_index("bucket").reindex(range(BUCKETS), fill_value=0) + 1.0
    return np.log(counts.good / counts.good.sum()).to_numpy() - np.log(counts.raw / counts.raw.sum()).to_numpy()


def log_weight(text: Column | str, ratios: np.ndarray) -> Column:
    lowest = float(ratios.min())

    @arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        buckets = Buckets()
        found = (text_buckets(t, buckets) for t in texts.to_pylist())
        return pa.array([STRENGTH * float(ratios[b].mean() if len(b) else lowest) for b in found], pa.float64())

    return weigh(text)


def resample(docs: DataFrame, good_keys: DataFrame, share: float) -> DataFrame:
    """``(doc_id, log_weight, selected)`` for every document; a ``share`` of all of them is selected."""
    ratios = learn_ratios(docs, good_keys)
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("gumbel")), 11) + 0.5) / 2.0**53
    scored = stored(docs.select("doc_id", log_weight("text", ratios).alias("log_weight")), "log_weights")
    drawn = scored.withColumn("_draw", F.col("log_weight") - F.log(-F.log(uniform)))
    wanted = round(share * scored.count())
    return global_position(drawn, "_draw", [F.col("doc_id")], position_col="_place").select(
        "doc_id", "log_weight", (F.col("_place") <= wanted).alias("selected"))
