from collections import Counter

import corpus_pipeline
from marketlens.llm.jobs import resampled_documents
from pyspark.sql import functions as F


def test_stages_keep_one_clean_copy(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, odd_dir)
        if name != "byte-level BPE":
            assert after.columns == before.columns
        docs = spark.createDataFrame(after.toPandas(), after.schema)
        ids = Counter(r.doc_id for r in docs.select("doc_id").collect())
        if name == "exact dedup":
            assert docs.select(F.translate(F.coalesce("text", F.lit("")), " \t\n\x0b\f\r", "")).distinct().count() == docs.count()
        if name == "SimHash near-dedup":
            unique = set(ids)
    assert set(ids) == unique and max(ids.values()) == 2
    assert docs.where("n_tokens is null or token_ids is null").count() == 0
    assert docs.where("decodes").count() == docs.count()


def test_ids_of_another_text_are_noticed(spark, odd_dir, monkeypatch):
    encode = corpus_pipeline.bpe.encode
    monkeypatch.setattr(corpus_pipeline.bpe, "encode", lambda text, ranks: encode(F.translate(text, "é", "e"), ranks))
    docs = spark.createDataFrame([(1, "thé", "fr", "web"), (2, "tea", "en", "web"), (3, None, "en", "web")], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r.decodes for r in corpus_pipeline.encode_texts(spark, docs, odd_dir).collect()}
    assert got == {1: False, 2: True, 3: True}


def test_good_documents_are_drawn(spark, sf_small):
    rows = resampled_documents(spark, sf_small).join(spark.read.parquet(f"{sf_small}/labels.parquet"), "doc_id").toPandas()
    good, bad = rows.selected[rows.quality == 1].mean(), rows.selected[rows.quality == 0].mean()
    ranks = rows.log_weight.rank()
    n = (rows.quality == 1).sum()
    auc = (ranks[rows.quality == 1].sum() - n * (n + 1) / 2) / n / (len(rows) - n)
    print("good", good, "bad", bad, "auc", auc)
    assert good > bad + 0.2 and auc > 0.8
