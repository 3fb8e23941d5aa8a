import base64
import hashlib

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from marketlens.llm import bpe
from marketlens.llm.jobs import tokenized_documents

# The pattern as the vocabulary's own library takes it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def reference_encoding():
    path = bpe.default_ranks_path()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_odd_texts_match_the_reference_library(spark):
    texts = [None, "", " ", "a\x1cb \x85 c", "x  y \n z ", " a  b\n c \x1c d", "don't  we'll", "aaaa" * 5000, " " * 1000 + "x",
             "<|endoftext|>", "naïve résumé ½ Ⅷ", "日本語" * 50, "\U0001f469‍\U0001f467 \x00", "x", "a b", "a b"]
    ranks = bpe.read_ranks(bpe.default_ranks_path())
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string").withColumn("ids", bpe.encode("text", ranks))
    encoding = reference_encoding()
    for row in docs.withColumn("decoded", bpe.decode("ids", ranks)).withColumn("size", bpe.token_count("ids")).collect():
        expected = encoding.encode_ordinary(row.text or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == expected and row.size == len(expected)
        assert bytes(row.decoded).decode() == (row.text or "")


def test_corpus_matches_the_reference_library(spark, odd_dir):
    got = {r.doc_id: r for r in tokenized_documents(spark, odd_dir).collect()}
    encoding = reference_encoding()
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for doc in docs.collect():
        ids = np.array(encoding.encode_ordinary(doc.text), dtype="<u4")
        row = got[doc.doc_id]
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(doc.text.encode()).hexdigest()
