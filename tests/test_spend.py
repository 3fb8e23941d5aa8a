"""Spend predictions, random search and the comparison of churn classifiers."""

import json

import numpy as np
import pytest

from marketlens.operators.tuning import draw_candidates, random_search
from marketlens.plans import ml, spend
from marketlens.plans.orders import filter_valid_sales
from marketlens.sources.tables import Tables


@pytest.fixture(scope="module")
def actual(spark, sf_small):
    """Spend of the last quarter per user, from the valid sale lines."""
    lines = filter_valid_sales(spark, sf_small).toPandas()
    users = Tables(spark, sf_small).signups.toPandas()
    known = users.loc[users["signup_at"] < "2024-10-01", "user_id"]
    spent = lines[lines["placed_at"] >= "2024-10-01"].groupby("customer_id")["value"].sum()
    return known.to_frame().set_index("user_id").join(spent)["value"].fillna(0.0)


def test_predict_spend(spark, sf_small, actual):
    got = spend.predict_spend(spark, sf_small).toPandas().set_index("user_id").sort_index()
    test = actual[actual.index % 5 == 0].sort_index()
    assert got.index.tolist() == test.index.tolist() and got["actual"].tolist() == pytest.approx(test.tolist())
    assert (got["predicted"] >= 0).all() and np.allclose(got["residual"], got["actual"] - got["predicted"])
    top = got.sort_values("predicted", ascending=False).head(len(got) // 5)
    assert top["actual"].sum() >= 0.5 * got["actual"].sum()
    mean = actual[actual.index % 5 != 0].mean()
    assert np.sqrt((got["residual"] ** 2).mean()) <= 0.9 * np.sqrt(((test - mean) ** 2).mean())


def test_tune_spend_model(spark, sf_small, actual):
    got = spend.tune_spend_model(spark, sf_small).toPandas()
    assert got["candidate"].tolist() == list(range(1, 11)) and got["parameters"].is_unique and got["best"].sum() == 1
    best = got[got["folds"] == 4].sort_values(["rmse", "candidate"]).iloc[0]
    assert best["best"] and set(json.loads(best["parameters"])) == {"regParam", "elasticNetParam"}
    train = actual[actual.index % 5 != 0]
    fold = train.index % 5
    baseline = np.sqrt(np.mean(np.concatenate([(train[fold == f] - train[fold != f].mean()) ** 2 for f in range(1, 5)])))
    assert best["rmse"] <= 0.9 * baseline


def test_random_search_is_repeatable_and_matches_the_grid(spark):
    ranges = {"shrink": ("uniform", 0.0, 1.0)}
    assert [c.settings for c in draw_candidates(ranges, 8, 3)] == [c.settings for c in draw_candidates(ranges, 8, 3)]
    rng = np.random.default_rng(0)
    data = spark.createDataFrame([(int(i % 4), float(x)) for i, x in enumerate(rng.normal(5, 1, 200))], "fold int, y double")

    class Mean:
        def __init__(self, value):
            self.value = value

        def transform(self, frame):
            from pyspark.sql import functions as F
            return frame.withColumn("prediction", F.lit(self.value))

    def fit(frame, settings):
        return Mean(settings["shrink"] * frame.agg({"y": "avg"}).first()[0])

    found = random_search(data, "y", [0, 1, 2, 3], draw_candidates(ranges, 8, 3), fit)
    best = next(c for c in found if c.best)
    assert best.folds == 4 and best.settings["shrink"] == max(c.settings["shrink"] for c in found)
    assert sum(c.folds for c in found) == 8 + 4 + 2 + 2


def test_compare_classifiers(spark, sf_small):
    got = spend.compare_classifiers(spark, sf_small).toPandas().set_index("family")
    labels = ml.churn_features(spark, sf_small).where("user_id % 5 = 0").toPandas()["label"]
    assert sorted(got.index) == ["boosted_trees", "logistic_regression", "random_forest"]
    assert (got["tp"] + got["fn"] == (labels == 1).sum()).all() and (got["fp"] + got["tn"] == (labels == 0).sum()).all()
    assert np.allclose(got["accuracy"], (got["tp"] + got["tn"]) / len(labels))
    assert got["best"].sum() == 1 and got.loc[got["best"], "auc"].iloc[0] == got["auc"].max() >= 0.6
