import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import language_id, toxicity
from marketlens.llm.jobs import document_languages, toxic_documents
from marketlens.llm.tables import fold
from marketlens.llm.language_model import pack, score_texts, unpack

# Texts that are made up for these tests.
TEXTS = [None, "", " \n", "the cat sat", "The cat ran", "a cat\tsat on the mat", "the the the", "dog", "the cat sat"] + [
    " ".join(random.Random(i).choices(["the", "cat", "mat", "dog", "É", f"only{i}"], k=30)) for i in range(30)]


def test_scores_match_the_formula_word_by_word(spark, monkeypatch):
    monkeypatch.setattr("marketlens.llm.language_model.BLOCK_DOCUMENTS", 6)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in score_texts(docs, "doc_id % 4 = 3", prior=10.0).collect()}
    words = {i: (t or "").replace("É", "é").lower().replace("é", "É").split() + ["</s>"] for i, t in enumerate(TEXTS)}
    train = [w for i, w in words.items() if i % 4 != 3]
    c, pairs = Counter(w for t in train for w in t), Counter(p for t in train for p in zip(["<s>"] + t, t))
    n, v = sum(c.values()), len(c)
    p = lambda w: (c[w] + 0.5) / (n + 0.5 * (v + 1))
    seen = Counter(c) + Counter({"<s>": len(train)})
    for i, text in words.items():
        row = got[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (i % 4 == 3, len(text), sum(c[w] > 0 for w in text), n)
        assert math.isclose(row.base_score, sum(math.log10(p(w)) for w in text), rel_tol=1e-9)
        model = sum(math.log10((pairs[h, w] + 10 * p(w)) / (seen[h] + 10)) for h, w in zip(["<s>"] + text, text))
        assert math.isclose(row.score, model, rel_tol=1e-9)
    assert score_texts(docs.limit(0)).collect() == []


def test_byte_planes_round_trip():
    numbers = np.array([0, 1, 2**40, 2**64 - 1], dtype=np.uint64)
    assert (unpack(pack(numbers)) == numbers).all() and len(unpack(pack(numbers[:0]))) == 0


def test_languages_of_held_out_documents(spark, sf_small, odd_dir):
    rows = document_languages(spark, sf_small).join(spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, n = rows.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.95 and n > 100
    odd = document_languages(spark, odd_dir).collect()
    assert len(odd) == 1000 and all(0 <= r.score <= 1 for r in odd)


def test_accented_greek_and_cyrillic_letters_differ_from_all_others():
    letters = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïñòóôõöøùúûüýßœşğıłżαβγδέабвгдежзиїљ"
    assert len(set(language_id.letter_numbers()[[ord(c) for c in letters]])) == len(letters)


def test_runs_are_counted_per_text_in_order_of_their_number():
    texts = [t or "" for t in TEXTS]
    number = language_id.letter_numbers()
    expected = []
    for text in texts:
        n = [0, *(int(number[ord(c)]) for c in text.lower()), 0]
        expected.append(Counter((a * language_id.LETTERS + b) * language_id.LETTERS + c for a, b, c in zip(n, n[1:], n[2:]) if b))
    runs, counts = language_id.count_runs(texts)
    assert runs.tolist() == sorted(set().union(*expected))
    assert [{r: k for r, k in zip(runs.tolist(), row) if k} for row in counts.tolist()] == expected
    for nothing in (["", ""], ["1 2"]):
        runs, counts = language_id.count_runs(nothing)
        assert runs.tolist() == [] and counts.shape == (len(nothing), 0)


def test_texts_without_letters_are_undetermined(spark):
    docs = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "guten Tag, wie geht es"), (4, "ß" * 100_000)], "doc_id long, text string")
    learnt = language_id.learn_languages(spark.createDataFrame(
        [("wie geht es dir heute", "de"), ("how are you today", "en"), ("x", None)], "text string, lang string"))
    got = {r.doc_id: r.lang_pred for r in language_id.identify(docs, learnt).collect()}
    assert (got[1], got[2], got[3]) == ("und", "und", "de") and got[4] in ("de", "en")
    assert {r.lang_pred for r in language_id.identify(docs, {}).collect()} == {"und"}


def test_toxic_documents_of_a_held_out_fold_are_found(spark, sf_small):
    tables = sf_small.replace("sf0.01", "sf0.1")
    labelled = spark.read.parquet(f"{tables}/documents.parquet").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    model = toxicity.learn_severity(labelled.where(fold("doc_id") > 0))
    rows = labelled.where(fold("doc_id") == 0).select("toxic", toxicity.severity("text", model).alias("severity")).toPandas()
    found = rows.severity > toxicity.REJECT_ABOVE
    assert found[rows.toxic == 1].mean() > 0.9 and found[rows.toxic == 0].mean() < 0.02


def test_every_document_gets_a_severity(spark, odd_dir):
    rows = toxic_documents(spark, odd_dir).collect()
    assert len(rows) == 1000 and all(0 <= r.severity <= 2 for r in rows)


def test_thresholds_are_ordered_and_shared():
    rng = np.random.default_rng(0)
    signal = rng.integers(0, 4, 3000)
    columns = [np.array([*range(10, 10 + s), 100 + i % 50], dtype=np.int32) for i, s in enumerate(signal)]
    grades = np.clip(signal - (rng.random(3000) < 0.2), 0, 3)
    model = toxicity.fit(columns, grades)
    assert (np.diff(model.thresholds) > 0).all() and (model.weights[100:150] == 0).all()
    expected = [toxicity.logistic(model.weights[10:10 + s].sum() - model.thresholds).sum() for s in range(4)]
    assert np.allclose(expected, [grades[signal == s].mean() for s in range(4)], atol=0.15)


@pytest.mark.parametrize("labels", [[], [0, 0], [1]])
def test_one_grade_or_no_labels(spark, labels):
    rows = spark.createDataFrame([(i, "some text", y) for i, y in enumerate(labels)], "doc_id long, text string, toxic int")
    model = toxicity.learn_severity(rows)
    assert model.severity([None, "", "some text"]).tolist() == [float(2 * labels[0]) if labels else 0.0] * 3
