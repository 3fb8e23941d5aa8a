"""Model-building operators on small made-up tables."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marketlens.operators import modeling as M


def _data(spark, n=300, seed=1):
    rng = np.random.default_rng(seed)
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    y = (x1 + 0.2 * rng.normal(size=n) > 0.8).astype(int)
    return spark.createDataFrame(pd.DataFrame({"id": np.arange(n), "x1": x1, "x2": x2, "label": y,
                                               "channel": rng.choice(["web", "app", None], size=n)}))


def test_encode_and_scale(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 3.0), (None, 5.0), ("a", None)], "c string, v double")
    enc = {(r.c, r.c_index) for r in M.encode_categories(df, ["c"]).collect()}
    assert enc == {("a", 0.0), ("b", 1.0), (None, 2.0)}
    z = [r.v_scaled for r in M.scale_features(df, ["v"]).collect()]
    assert abs(z[0] + 1.224744871) < 1e-6 and z[3] is None
    mm = [r.v_scaled for r in M.scale_features(df, ["v"], "minmax").collect()]
    assert mm[:3] == [0.0, 0.5, 1.0]
    l2 = M.scale_features(spark.createDataFrame([(3.0, 4.0), (0.0, 0.0)], "a double, b double"), ["a", "b"], "l2").collect()
    assert (l2[0].a_scaled, l2[0].b_scaled) == (0.6, 0.8) and l2[1].a_scaled is None


def test_transforms(spark):
    rng = np.random.default_rng(0)
    df = spark.createDataFrame(pd.DataFrame({"v": np.exp(rng.normal(size=500)), "w": rng.normal(size=500)}))
    assert M.best_power(df, "v") == 0.0          # log-normal data wants the log
    out = M.transform_features(df, {"lv": ("log1p", "v"), "pv": ("power", "v"), "vw": ("product", "v", "w")}).first()
    assert abs(out.lv - np.log1p(out.v)) < 1e-12 and abs(out.pv - np.log(out.v)) < 1e-12 and out.vw == out.v * out.w


def test_rebalance(spark):
    df = _data(spark).withColumn("features", F.array("x1", "x2"))
    w = {r.label: r.weight for r in M.rebalance_classes(df, "label").select("label", "weight").distinct().collect()}
    n1 = df.where("label = 1").count()
    assert abs(w[1] - 300 / (2 * n1)) < 1e-12
    sm = M.rebalance_classes(df, "label", "smote", key="id")
    counts = {r.label: r["count"] for r in sm.groupBy("label").count().collect()}
    assert abs(counts[1] - counts[0]) <= 0.2 * counts[0] and sm.where("synthetic").count() > 0
    # synthetic points lie inside the minority range
    lo = df.where("label = 1").agg(F.min("x1")).first()[0]
    assert sm.where("synthetic").agg(F.min(F.col("features")[0])).first()[0] >= lo - 1e-12


def test_train_compare_explain_score(spark, tmp_path):
    df = _data(spark)
    train, test = df.where(F.col("id") % 5 != 0), df.where(F.col("id") % 5 == 0)
    cmp = {r.family: r.auc for r in M.compare_classifiers(train, test, "label", ["x1", "x2"],
                                                             ["logistic", "tree", "svm"]).collect()}
    assert cmp["logistic"] > 0.9
    mlp = M.train_classifier(train, "label", ["x1", "x2"], "mlp")
    assert mlp.transform(test).count() == test.count()
    model = M.train_classifier(train, "label", ["x1", "x2"], "logistic")
    imp, contrib = M.explain_model(model, test, key="id")
    assert [r.feature for r in imp.collect()][0] == "x1" and contrib.count() == test.count()
    path = str(tmp_path / "m")
    model.write().overwrite().save(path)
    scored = M.score_table(path, test, keep=["id"])
    assert scored.count() == test.count() and scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    reg = M.train_regressor(train, "x1", ["x2", "label"], "linear", reg=0.1)
    ev = M.evaluate_regressor(reg.transform(test), "x1").first()
    assert ev.n == test.count() and ev.r2 > 0.3
    lv = M.ordinal_predictions(reg.transform(test), -1, 1).agg(F.min("prediction_level"), F.max("prediction_level")).first()
    assert lv[0] >= -1 and lv[1] <= 1
