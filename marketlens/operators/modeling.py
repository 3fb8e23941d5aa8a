"""Model-building operators on Spark ML: category encoding, feature scaling and
transforms, class rebalancing, classifier and regressor training with a
side-by-side comparison, regression evaluation, model explanation and scoring a
saved pipeline over a whole table.

Fitting and scoring run as Spark ML jobs over the partitioned table; the driver
only holds model coefficients and a handful of summary numbers.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def encode_categories(df: DataFrame, cols: Sequence[str], method: str = "onehot") -> DataFrame:
    """``label``: alphabetical index per column (``<col>_index``, NULL kept as its own
    last index); ``onehot``: also a 0/1 vector per column (``<col>_onehot``, every
    level kept)."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_index", stringOrderType="alphabetAsc", handleInvalid="keep")
           for c in cols]
    stages = list(idx)
    if method == "onehot":
        stages.append(OneHotEncoder(inputCols=[f"{c}_index" for c in cols], outputCols=[f"{c}_onehot" for c in cols],
                                    dropLast=False))
    return Pipeline(stages=stages).fit(df).transform(df)


def scale_features(df: DataFrame, cols: Sequence[str], method: str = "zscore") -> DataFrame:
    """``zscore``: (x - mean) / population deviation; ``minmax``: to [0, 1]; ``l2``: each
    row's vector of ``cols`` divided by its Euclidean norm.  Outputs ``<col>_scaled``;
    a constant column scales to NULL (no spread), as does a zero row under ``l2``."""
    if method == "l2":
        norm = F.sqrt(sum((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) ** 2 for c in cols), F.lit(0.0)))
        return df.select("*", *[F.try_divide(F.col(c).cast("double"), F.nullif(norm, F.lit(0.0))).alias(f"{c}_scaled")
                                for c in cols])
    if method == "zscore":
        stats = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                       *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)]).first()
        return df.select("*", *[F.try_divide(F.col(c) - F.lit(stats[f"m_{i}"]), F.nullif(F.lit(stats[f"s_{i}"]), F.lit(0.0)))
                                .alias(f"{c}_scaled") for i, c in enumerate(cols)])
    stats = df.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(cols)],
                   *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
    return df.select("*", *[F.try_divide(F.col(c) - F.lit(stats[f"lo_{i}"]),
                                         F.nullif(F.lit(stats[f"hi_{i}"]) - F.lit(stats[f"lo_{i}"]), F.lit(0)))
                            .cast("double").alias(f"{c}_scaled") for i, c in enumerate(cols)])


def _box_cox(x: Column, lam: float) -> Column:
    return F.log(x) if abs(lam) < 1e-12 else (F.pow(x, F.lit(lam)) - 1) / F.lit(lam)


def best_power(df: DataFrame, col: str, grid: Sequence[float] = tuple(i / 4 for i in range(-8, 9))) -> float:
    """Box-Cox power with the highest profile log-likelihood over ``grid`` for the
    positive values of ``col``, from one aggregation over all grid points."""
    x = F.col(col).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.log(x)).alias("sl")]
    for i, lam in enumerate(grid):
        y = _box_cox(x, lam)
        aggs += [F.var_pop(y).alias(f"v{i}")]
    r = df.where(x > 0).agg(*aggs).first()
    n, sl = r["n"], r["sl"]
    if not n:
        return 1.0

    def ll(i, lam):
        v = r[f"v{i}"]
        return float("-inf") if not v or v <= 0 else -n / 2 * math.log(v) + (lam - 1) * sl

    return max(((ll(i, lam), -abs(lam - 1), lam) for i, lam in enumerate(grid)))[2]


def transform_features(df: DataFrame, spec: Mapping[str, tuple]) -> DataFrame:
    """``spec`` maps an output to ``("log1p", col)``, ``("power", col)`` (Box-Cox with the
    power chosen by ``best_power``; non-positive values give NULL) or
    ``("product", col_a, col_b)`` for an interaction."""
    out = df
    for name, (kind, *cols) in spec.items():
        if kind == "log1p":
            out = out.withColumn(name, F.log1p(F.col(cols[0]).cast("double")))
        elif kind == "power":
            lam = best_power(df, cols[0])
            x = F.col(cols[0]).cast("double")
            out = out.withColumn(name, F.when(x > 0, _box_cox(x, lam)))
        elif kind == "product":
            out = out.withColumn(name, F.col(cols[0]) * F.col(cols[1]))
        else:
            raise ValueError(f"unknown transform {kind!r}")
    return out


def rebalance_classes(df: DataFrame, label: str, method: str = "weights", features: str = "features",
                      key: str = "id", k: int = 5, seed: int = 7) -> DataFrame:
    """``weights``: a ``weight`` column ``n / (classes * n_class)``.  ``smote``: add
    synthetic rows for every minority class of a binary or multi-class label until
    each class is about as large as the largest one; each synthetic row lies at a
    hashed-random point between a minority row and one of its ``k`` nearest
    minority neighbours (exact blocked search on ``features``, an array of
    numbers).  Synthetic rows get a NULL ``key`` and ``synthetic = true``.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    if method == "weights":
        tot = counts.agg(F.sum("_n").alias("_t"), F.count(F.lit(1)).alias("_k")).first()   # two numbers
        w = counts.select(label, (F.lit(tot["_t"]) / (F.lit(tot["_k"]) * F.col("_n"))).alias("weight"))
        return df.join(F.broadcast(w), label, "left")   # one row per class
    from marketlens.operators.neighbours import nearest

    sizes = {r[label]: r["_n"] for r in counts.collect()}   # one row per class
    top = max(sizes.values())
    out = df.withColumn("synthetic", F.lit(False))
    for cls, n in sizes.items():
        need = top - n
        if need <= 0 or n < 2:
            continue
        minority = df.where(F.col(label) == F.lit(cls)).select(F.col(key).cast("long").alias("_id"),
                                                               F.col(features).cast("array<double>").alias("_vec"))
        nb = nearest(minority, minority, k, "euclidean", exclude_self=True)
        per_row = -(-need // n)
        pairs = nb.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(per_row - 1)))) \
            .where(F.pmod(F.xxhash64("query_id", "_copy", F.lit(seed)), F.lit(k)) + 1 == F.col("rank"))
        # keep about ``need`` rows: each (row, copy) survives with probability need / (n * per_row)
        u = (F.pmod(F.xxhash64("query_id", "_copy", F.lit(seed + 1)), F.lit(1_000_003)) / F.lit(1_000_003.0))
        pairs = pairs.where(u < F.lit(need / (n * per_row)))
        a = minority.select(F.col("_id").alias("query_id"), F.col("_vec").alias("_a"))
        b = minority.select(F.col("_id").alias("neighbour_id"), F.col("_vec").alias("_b"))
        gap = (F.pmod(F.xxhash64("query_id", "_copy", F.lit(seed + 2)), F.lit(1_000_003)) / F.lit(1_000_003.0))
        syn = pairs.join(a, "query_id").join(b, "neighbour_id").select(
            F.zip_with("_a", "_b", lambda x, y: x + gap * (y - x)).alias(features))
        syn = syn.select(*[F.lit(cls).cast(dict(df.dtypes)[label]).alias(c) if c == label
                           else (F.col(features) if c == features else F.lit(None).cast(dict(df.dtypes)[c]).alias(c))
                           for c in df.columns], F.lit(True).alias("synthetic"))
        out = out.unionByName(syn)
    return out


_CLASSIFIERS = {
    "logistic": lambda: LogisticRegression(maxIter=100),
    "tree": lambda: DecisionTreeClassifier(maxDepth=5, seed=7),
    "forest": lambda: RandomForestClassifier(numTrees=50, maxDepth=6, seed=7),
    "boosted": lambda: GBTClassifier(maxIter=50, maxDepth=4, seed=7),
    "svm": lambda: LinearSVC(maxIter=100),
}


def train_classifier(df: DataFrame, label: str, features: Sequence[str], family: str = "logistic",
                     weight: str | None = None, hidden: Sequence[int] = (8,)) -> PipelineModel:
    """Fit ``features`` -> ``label`` with one of: logistic, tree, forest, boosted (gradient
    boosted trees, standing in for any boosting library), svm (linear) or mlp (a
    perceptron network with ``hidden`` layer sizes)."""
    if family == "mlp":
        n_classes = df.select(label).distinct().count()
        est = MultilayerPerceptronClassifier(layers=[len(features), *hidden, int(n_classes)], maxIter=200, seed=7)
    else:
        est = _CLASSIFIERS[family]()
    est = est.setLabelCol(label).setFeaturesCol("_x")
    if weight and est.hasParam("weightCol"):
        est = est.setWeightCol(weight)
    assembler = VectorAssembler(inputCols=list(features), outputCol="_x", handleInvalid="keep")
    return Pipeline(stages=[assembler, est]).fit(df)


def compare_classifiers(train: DataFrame, test: DataFrame, label: str, features: Sequence[str],
                        families: Sequence[str] = ("logistic", "tree", "forest", "boosted")) -> DataFrame:
    """Area under the ROC curve and accuracy of each family on the test rows, side by side."""
    rows = []
    for fam in families:
        scored = train_classifier(train, label, features, fam).transform(test)
        raw = "rawPrediction"
        auc = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=raw).evaluate(scored)
        acc = scored.agg(F.avg((F.col("prediction") == F.col(label)).cast("double"))).first()[0]
        rows.append((fam, float(auc), float(acc)))
    return train.sparkSession.createDataFrame(rows, "family string, auc double, accuracy double")


def train_regressor(df: DataFrame, label: str, features: Sequence[str], family: str = "linear",
                    reg: float = 0.0) -> PipelineModel:
    """Fit ``features`` -> ``label`` with linear (ridge when ``reg`` > 0), forest or boosted trees."""
    est = {"linear": lambda: LinearRegression(regParam=reg, elasticNetParam=0.0),
           "forest": lambda: RandomForestRegressor(numTrees=50, maxDepth=6, seed=7),
           "boosted": lambda: GBTRegressor(maxIter=50, maxDepth=4, seed=7)}[family]()
    est = est.setLabelCol(label).setFeaturesCol("_x")
    assembler = VectorAssembler(inputCols=list(features), outputCol="_x", handleInvalid="keep")
    return Pipeline(stages=[assembler, est]).fit(df)


def ordinal_predictions(scored: DataFrame, lo: int, hi: int, prediction: str = "prediction") -> DataFrame:
    """Ordinal ridge: a regression prediction rounded to the nearest level and clipped to ``[lo, hi]``."""
    return scored.withColumn(f"{prediction}_level",
                             F.least(F.greatest(F.round(prediction).cast("int"), F.lit(lo)), F.lit(hi)))


def evaluate_regressor(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """MSE, RMSE, R², residual five-number summary and the variance inflation 1 / (1 - R²)."""
    from marketlens.operators.reshape import regression_summary

    return regression_summary(scored, label, prediction)


def explain_model(model: PipelineModel, df: DataFrame | None = None, features: Sequence[str] | None = None,
                  key: str | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Feature importance of a fitted pipeline's last stage, and for linear models the
    per-row contribution ``coefficient * (value - column mean)`` of every feature.

    Returns ``(importance, contributions)``; ``contributions`` is None for tree models
    or when no rows are given.
    """
    from pyspark.sql import SparkSession

    stage = model.stages[-1]
    names = list(features or model.stages[0].getInputCols())
    spark = df.sparkSession if df is not None else SparkSession.getActiveSession()
    if hasattr(stage, "featureImportances"):
        imp = [float(v) for v in stage.featureImportances.toArray()]
        coef = None
    else:
        coef = [float(v) for v in stage.coefficients.toArray()]
        imp = [abs(c) for c in coef]
    importance = spark.createDataFrame(list(zip(names, imp)), "feature string, importance double") \
        .orderBy(F.col("importance").desc(), "feature")
    if coef is None or df is None:
        return importance, None
    means = df.agg(*[F.avg(c).alias(c) for c in names]).first()
    contrib = df.select(*([key] if key else []),
                        *[(F.lit(c) * (F.col(n) - F.lit(means[n]))).alias(f"{n}_contribution") for n, c in zip(names, coef)])
    return importance, contrib


def score_table(model_path: str, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Load a saved pipeline and score a whole table; probability of the positive class
    as ``score`` when the model gives probabilities."""
    scored = PipelineModel.load(model_path).transform(df)
    cols = [*keep, "prediction"]
    if "probability" in scored.columns:
        return scored.select(*cols, vector_to_array("probability")[1].alias("score"))
    return scored.select(*cols)
