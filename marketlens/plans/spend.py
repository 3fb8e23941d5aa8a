"""What customers will spend in the next quarter, and choosing models for it and for churn."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.modeling import evaluate_regressor, explain_model, train_classifier
from marketlens.operators.tuning import draw_candidates, random_search
from marketlens.plans.ml import CUTOFF, HORIZON_END, MODEL_FEATURES, _model_frame, churn_feature_table, classification_report, split_by_key
from marketlens.plans.orders import SALE_COLUMNS, order_lines, valid_sale_lines
from marketlens.session import job_dir, path_tag
from marketlens.sources.files import kept, write_table
from marketlens.sources.tables import Tables

# Days before the cutoff over which orders and value are summed.
PERIODS = [30, 90, 180, 400]
SPEND_FEATURES = [f"{what}_{days}" for days in PERIODS for what in ("value", "orders")] + ["largest", "recent", "age"]

# Strength of the penalty on the coefficients and its share that is absolute rather than squared.
SEARCHED = {"regParam": ("log", 0.01, 1000.0), "elasticNetParam": ("uniform", 0.0, 1.0)}
CANDIDATES, SEED = 10, 7

FAMILIES = {"boosted_trees": "boosted", "logistic_regression": "logistic", "random_forest": "forest"}


def spend_table(users: DataFrame, orders: DataFrame, cutoff: dt.datetime = CUTOFF, end: dt.datetime = HORIZON_END) -> DataFrame:
    """Buying history before ``cutoff`` of every user signed up by then, and ``actual``: what they spent until ``end``."""
    lines = order_lines(orders, SALE_COLUMNS)
    bought = (valid_sale_lines(lines, dt.datetime(1970, 1, 1), cutoff).groupBy(F.col("customer_id").alias("user_id"), "order_id")
              .agg(F.sum("value").alias("value"), F.datediff(F.lit(cutoff), F.max("placed_at")).alias("days")))
    history = bought.groupBy("user_id").agg(
        *(f.alias(f"{what}_{days}") for days in PERIODS
          for what, f in (("value", F.sum(F.when(F.col("days") <= days, F.col("value")))), ("orders", F.count_if(F.col("days") <= days)))),
        F.max("value").alias("largest"), (1 / (1 + F.min("days"))).alias("recent"))
    spent = valid_sale_lines(lines, cutoff, end).groupBy(F.col("customer_id").alias("user_id")).agg(F.sum("value").alias("actual"))
    known = users.where(F.col("signup_at") < F.lit(cutoff)).select("user_id", F.datediff(F.lit(cutoff), "signup_at").alias("age"))
    joined = known.join(history, "user_id", "left").join(spent, "user_id", "left")
    return joined.select("user_id", *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in [*SPEND_FEATURES, "actual"]))


def fit_spend(data: DataFrame, settings: dict[str, float]) -> PipelineModel:
    regression = LinearRegression(featuresCol="inputs", labelCol="actual", maxIter=100, **settings)
    return Pipeline(stages=[VectorAssembler(inputCols=SPEND_FEATURES, outputCol="inputs"), regression]).fit(data)


def _spend_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    spend = spend_table(t.signups, t.shop_orders)
    return kept(spend.join(split_by_key(t.signups), "user_id"), "spend_features")


def _saved_and_scored(model: PipelineModel, test: DataFrame, tables_dir: str, name: str) -> DataFrame:
    """Save the model, score the test users with the saved one, and write its errors as a table beside it."""
    spark = test.sparkSession
    path = job_dir(spark, "models", path_tag(tables_dir), name)
    model.write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(test).withColumn("prediction", F.greatest("prediction", F.lit(0.0)))
    write_table(evaluate_regressor(scored, "actual"), f"{path}_errors")
    return scored


def predict_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-quarter spend of the test users, predicted by a saved linear model of their history."""
    data = _spend_data(spark, tables_dir)
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    if train.isEmpty():
        return test.select("user_id", F.lit(0.0).alias("predicted"), "actual", F.col("actual").alias("residual"))
    scored = _saved_and_scored(fit_spend(train, {"regParam": 1.0, "elasticNetParam": 0.0}), test, tables_dir, "spend_model")
    return scored.select("user_id", F.col("prediction").alias("predicted"), "actual", (F.col("actual") - F.col("prediction")).alias("residual"))


def tune_spend_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settings of the spend model drawn at random, with their errors; the best model is saved."""
    schema = "candidate int, parameters string, folds int, rmse double, best boolean"
    data = _spend_data(spark, tables_dir)
    train = data.where("split = 'train'")
    if train.isEmpty():
        return spark.createDataFrame([], schema)
    candidates = random_search(train, "actual", [1, 2, 3, 4], draw_candidates(SEARCHED, CANDIDATES, SEED), fit_spend)
    best = next(c for c in candidates if c.best)
    _saved_and_scored(fit_spend(train, best.settings), data.where("split = 'test'"), tables_dir, "tuned_spend_model")
    return spark.createDataFrame([c.row() for c in candidates], schema)


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three kinds of churn classifier on the same test users; the best is saved with its feature importances."""
    t = Tables(spark, tables_dir)
    data = kept(_model_frame(churn_feature_table(t.signups, t.shop_orders)).join(split_by_key(t.signups), "user_id"), "churn_model_inputs")
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    models, measured = {}, []
    for family, kind in FAMILIES.items():
        models[family] = train_classifier(train, "label_d", MODEL_FEATURES, kind)
        scored = models[family].transform(test).select("label", vector_to_array("probability")[1].alias("score"))
        found = classification_report(scored).first()
        measured.append((family, *(found[c] for c in ("tp", "fp", "tn", "fn", "accuracy", "auc"))))
    best = max(measured, key=lambda row: row[-1] or 0.0)[0]  # the first of equals: families are in the order of their names
    path = job_dir(spark, "models", path_tag(tables_dir), "best_churn_model")
    models[best].write().overwrite().save(path)
    write_table(explain_model(models[best], features=MODEL_FEATURES)[0], f"{path}_importances")
    return spark.createDataFrame([(*row, row[0] == best) for row in measured],
                                 "family string, tp long, fp long, tn long, fn long, accuracy double, auc double, best boolean")
