"""Separators of several document classes."""

from pyspark.sql import functions as F

from marketlens.plans.document_classes import predict_classes, predict_document_class
from marketlens.sources.tables import Tables

SCHEMA = "doc_id long, text string, class string"


def test_languages_of_held_out_documents(spark, sf_small):
    docs = Tables(spark, sf_small).documents.toPandas().set_index("doc_id")
    name = docs["lang"].str.strip().str.lower()
    got = predict_document_class(spark, sf_small).toPandas().set_index("doc_id")
    asked = docs.index[(docs.index % 5 == 0) | name.isna() | (name == "")]
    assert sorted(got.index) == sorted(asked) and got["predicted"].notna().all()
    test = got[got["actual"].notna()]
    assert (test["actual"] == name.loc[test.index]).all()
    common = name[docs.index % 5 != 0].value_counts().index[0]
    assert (test["actual"] != test["predicted"]).sum() <= 0.5 * (test["actual"] != common).sum()
    assert got.groupby(docs.loc[got.index, "text"].fillna(""))["predicted"].nunique().max() == 1


def test_odd_documents(spark, tmp_path):
    rows = [(i, text, name) for i, (text, name) in enumerate([("red apple", "fruit"), ("green apple", "fruit"), ("old oak", "tree"), ("tall oak", "tree")] * 3)]
    rows += [(100, None, None), (101, " 12 ?", None), (102, "an oak", None), (103, "APPLE", "fruit"), (None, "apple", "fruit"), (104, None, "tree")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {(r.doc_id, r.actual): r.predicted for r in predict_classes(docs, F.col("doc_id") < 100, f"{tmp_path}/model").collect()}
    assert got == {(100, None): "fruit", (101, None): "fruit", (102, None): "tree", (103, "fruit"): "fruit", (None, "fruit"): "fruit", (104, "tree"): "fruit"}
    one = predict_classes(docs.where("class = 'tree' or class is null"), F.col("doc_id") < 100, f"{tmp_path}/model").collect()
    assert {r.predicted for r in one} == {"tree"} and len(one) == 4
    assert predict_classes(docs.where("class is null"), F.lit(True), f"{tmp_path}/model").collect() == []
