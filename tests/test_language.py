"""Text operators against plain Python on small made-up texts with odd rows."""

from pyspark.sql import functions as F

from marketlens.operators import language as L
from marketlens.operators import udf as U


def test_tokenize_stopwords_and_lemmas(spark):
    df = spark.createDataFrame([(1, "The cats and THE dogs"), (2, None), (3, "not good")], "id int, text string")
    got = {r.id: r.tokens for r in L.tokenize(df, "id", "text", ["the", "and", "not"], keep=["not"]).collect()}
    assert got == {1: ["cats", "dogs"], 2: [], 3: ["not", "good"]}
    lem = spark.createDataFrame([("cats", "cat"), ("dogs", "dog"), ("dogs", "dog")], "word string, lemma string")
    got = {r.id: r.tokens for r in L.tokenize(df, "id", "text", ["the", "and"], lemmas=lem).collect()}
    assert got == {1: ["cat", "dog"], 2: [], 3: ["not", "good"]}


def test_keyword_profile_and_category(spark):
    # made-up reviews for the test
    df = spark.createDataFrame([(1, "Late delivery, very late delivery!"), (2, "great price"), (3, None)],
                               "id int, text string")
    d = spark.createDataFrame([("late delivery", "shipping", 1), ("price", "pricing", 2), ("delivery", "shipping", 3)],
                              "phrase string, subject string, priority int")
    got = {(r.id, r.phrase): r["count"] for r in L.keyword_profile(df, "id", "text", d.drop("priority")).collect()}
    assert got == {(1, "late delivery"): 2, (1, "delivery"): 2, (2, "price"): 1}
    cat = {r.id: r.category for r in L.first_category(df, "id", "text", d).collect()}
    assert cat == {1: "shipping", 2: "pricing", 3: "other"}


def test_text_match(spark):
    df = spark.createDataFrame([("a a b", "a b b"), ("x", "y"), (None, "y"), ("Same text", "same TEXT")],
                               "l string, r string")
    got = [r.match_pct for r in L.text_match(df, "l", "r").collect()]
    assert got == [80.0, 0.0, None, 100.0]


def test_entities_and_redaction(spark):
    # made-up note for the test
    df = spark.createDataFrame([(1, "Met Anna in Cape Town on 2024-03-01; Annalise stayed in Cape."), (2, None)],
                               "id long, text string")
    gaz = spark.createDataFrame([("cape town", "place"), ("cape", "place"), ("anna", "person")],
                                "phrase string, label string")
    ents = L.extract_entities(df, "id", "text", gaz)
    got = sorted((r.entity, r.label, r.start, r.end) for r in ents.collect())
    assert got == [("Anna", "person", 4, 8), ("Cape", "place", 56, 60), ("Cape Town", "place", 12, 21)]
    red = L.redact_text(df, "id", "text", ents, {"date": L.REDACTION_PATTERNS["date"]}, allow=["cape"]).collect()
    red = {r.id: r.text_redacted for r in red}
    assert red[1] == "Met [PERSON] in [PLACE] on [DATE]; Annalise stayed in Cape."
    assert red[2] is None


def test_semantic_chunks(spark):
    text = "Red apples are sweet. Red apples are tasty. Trucks need diesel fuel. Trucks need new tyres."
    df = spark.createDataFrame([(1, text), (2, ""), (3, "One sentence only")], "id int, text string")
    got = {(r.id, r.chunk_no): r.chunk for r in L.semantic_chunks(df, "id", "text", threshold=0.3).collect()}
    assert got == {(1, 0): "Red apples are sweet. Red apples are tasty.",
                   (1, 1): "Trucks need diesel fuel. Trucks need new tyres.", (3, 0): "One sentence only"}
    capped = L.semantic_chunks(df, "id", "text", threshold=0.0, size=5).where(F.col("id") == 1).count()
    assert capped == 4


def test_rank_profiles(spark):
    # made-up CVs and job briefs for the test
    cvs = spark.createDataFrame([(1, "python spark", "data engineer"), (2, "welding", None), (3, None, "  ")],
                                "cv_id long, skills string, title string")
    jobs = spark.createDataFrame([(10, "spark data engineer")], "job_id long, brief string")
    got = L.rank_profiles(cvs, jobs, "cv_id", "job_id", ["skills", "title"], ["brief"], k=2).orderBy("rank").collect()
    # the blank CV has no vector and never matches; hashed words may collide, so others score low
    assert got[0].cv_id == 1 and got[0].match_pct > 80
    assert 3 not in [r.cv_id for r in got] and all(r.match_pct < 50 for r in got[1:])


def test_word_error(spark):
    df = spark.createDataFrame([("the cat sat", "the cat sat"), ("the cat sat", "a cat sat down"), (None, "x")],
                               "truth string, pred string")
    r = L.word_error(df, "truth", "pred").first()
    assert r.rows == 3 and abs(r.mean_edits - 1.0) < 1e-12 and abs(r.word_error_rate - 3 / 6) < 1e-12


def test_udf_surface(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 0.0)], "k string, v double")
    got = U.apply_scalar(df, lambda s: s * 2, ["v"], "double", "v2").orderBy("v").collect()
    assert [r.v2 for r in got] == [0.0, 2.0, 6.0]

    def per_group(pdf):
        if pdf["k"].iloc[0] == "b":
            raise ValueError("bad group")
        return pdf.groupby("k", as_index=False)["v"].mean()

    res = {r.k: (r.v, r.error) for r in U.apply_per_group(df, ["k"], per_group, "k string, v double, error string").collect()}
    assert res["a"] == (2.0, None) and res["b"][0] is None and "bad group" in res["b"][1]
    med = U.group_aggregate_udf(lambda s: float(s.median()))
    assert {r.k: r.m for r in df.groupBy("k").agg(med("v").alias("m")).collect()} == {"a": 2.0, "b": 0.0}
