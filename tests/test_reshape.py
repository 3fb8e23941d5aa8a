"""General operators on small hand-made tables with NULLs and repeated keys."""

import datetime as dt

from pyspark.sql import functions as F

from marketlens.operators import reshape as R


def test_split_and_filter(spark):
    df = spark.createDataFrame([(1, "a, b,,c"), (2, None), (3, "X")], "id int, tags string")
    got = sorted((r.id, r.tags) for r in R.split_multivalue(df, "tags").collect())
    assert got == [(1, "a"), (1, "b"), (1, "c"), (3, "X")]
    assert [r.id for r in R.filter_contains(df, ["tags"], "x").collect()] == [3]


def test_expand_pivot_unpivot(spark):
    df = spark.createDataFrame([("a", "m1", 2), ("a", "m2", 1), ("b", "m1", None)], "k string, m string, w int")
    assert R.expand_by_weight(df, "w").count() == 3
    wide = R.pivot_wide(df, ["k"], "m", ["m1", "m2"], F.sum("w"), fill=0).orderBy("k").collect()
    assert [(r.k, r.m1, r.m2) for r in wide] == [("a", 2, 1), ("b", 0, 0)]
    long = R.unpivot_long(spark.createDataFrame([("a", 1, 2)], "k string, x int, y int"), ["k"], ["x", "y"])
    assert sorted((r.variable, r.value) for r in long.collect()) == [("x", 1), ("y", 2)]


def test_counts_and_crosstab(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("a", "x"), (None, "x")], "r string, c string")
    ft = {r.r: (r["count"], r.share) for r in R.frequency_table(df, "r").collect()}
    assert ft["a"] == (3, 0.75) and ft[None] == (1, 0.25)
    ct = {(r.r, r.c): r.row_share for r in R.crosstab(df, "r", "c").collect()}
    assert abs(ct[("a", "x")] - 2 / 3) < 1e-12 and ct[(None, "x")] == 1.0


def test_complete_periods_and_backfill(spark):
    days = [(dt.date(2024, 2, 1) + dt.timedelta(days=i),) for i in range(29)] + [(dt.date(2024, 3, 5),)]
    got = R.complete_periods(spark.createDataFrame(days, "d date"), "d").collect()
    assert [r.month for r in got] == [dt.date(2024, 2, 1)]
    s = spark.createDataFrame([("k", 1, None), ("k", 2, None), ("k", 3, 7.0), ("k", 4, None)], "k string, t int, v double")
    assert [r.v for r in R.backfill(s, ["k"], "t", "v").orderBy("t").collect()] == [7.0, 7.0, 7.0, None]


def test_parsing(spark):
    # made-up messy text for the test
    df = spark.createDataFrame([("2024//01/05", "R 1,234.50"), ("bad", "n/a"), (None, None)], "d string, a string")
    got = df.select(R.parse_dates("d").alias("d"), R.parse_amount("a").alias("a")).collect()
    assert got[0].d == dt.datetime(2024, 1, 5) and got[0].a == 1234.5
    assert got[1].d is None and got[1].a is None and got[2].d is None


def test_ngrams_and_tags(spark):
    df = spark.createDataFrame([(["a", "b", "a", "b"],), (["a"],)], "w array<string>")
    top = R.top_ngrams(df, "w", 2, 2).collect()
    assert [(r.ngram, r["count"]) for r in top] == [("a b", 2), ("b a", 1)]
    # made-up chat message for the test
    msg = spark.createDataFrame([("hi <plan>\nstep 1\n</plan> bye",)], "text string")
    r = R.split_tagged_text(msg, "text", "plan").first()
    assert r.plan_text == "step 1" and r.text_without_plan == "hi  bye"


def test_regression_summary(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.5)], "y double, prediction double")
    r = R.regression_summary(df, "y").first()
    assert abs(r.mse - 1 / 6) < 1e-12 and abs(r.r2 - 0.75) < 1e-12 and abs(r.vif - 4.0) < 1e-9
