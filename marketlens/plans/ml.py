"""Machine-learning jobs on Spark MLlib: churn features and labels, splits, class
weights, classifiers with saved models, evaluation, gains, propensity bands,
k-means segments, association rules, popularity, related items, k-NN, Poisson
GLM, grid search and payment outlier scores."""

from __future__ import annotations

import datetime as dt
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.distributions import normal_two_sided_p_values
from marketlens.operators.factorisation import multiply, transformed, truncated_svd
from marketlens.operators.local_outliers import local_outlier_factors, neighbour_distances
from marketlens.operators.neighbours import nearest
from marketlens.operators.relational import cumulative_by_value, global_position
from marketlens.plans.customers import rfmd
from marketlens.plans.orders import SALE_COLUMNS, distinct_orders, order_lines, sales_lines, valid_sale_lines
from marketlens.session import job_dir, path_tag
from marketlens.sources.files import kept
from marketlens.sources.tables import Tables

CUTOFF = dt.datetime(2024, 10, 1)
HORIZON_END = dt.datetime(2025, 1, 1)
FITS_AT_ONCE = 3
CHANNELS = ["organic", "paid_search", "social", "referral"]


def read_often(rows: DataFrame, name: str) -> DataFrame:
    """Rows for a fit that passes over them hundreds of times.

    A shuffle leaves many small partitions, and every pass pays for each of them: in time and in
    results sent to Spark's driver.  Read from files, small ones share a partition.
    """
    return kept(rows, name)


# ---------------------------------------------------------------- features and labels

def churn_feature_table(users: DataFrame, orders: DataFrame, cutoff=CUTOFF, end=HORIZON_END) -> DataFrame:
    """Per user signed up before ``cutoff``: history before it, z-scores, channel one-hot,
    and label 1 when the user makes no valid purchase in ``[cutoff, end)``."""
    lines = order_lines(orders, SALE_COLUMNS)
    before = valid_sale_lines(lines, dt.datetime(1970, 1, 1), cutoff)
    after = valid_sale_lines(lines, cutoff, end)
    hist = before.groupBy(F.col("customer_id").alias("user_id")).agg(
        F.count_distinct("order_id").alias("orders_before"), F.sum("value").alias("value_before"),
        F.max(F.to_date("placed_at")).alias("_last"))
    active = after.select(F.col("customer_id").alias("user_id")).distinct().withColumn("_active", F.lit(True))
    base = users.where(F.col("signup_at") < F.lit(cutoff)).select("user_id", "channel")
    j = base.join(hist, "user_id", "left").join(active, "user_id", "left")
    ch = F.lower(F.trim("channel"))
    feats = j.select(
        "user_id", F.coalesce("orders_before", F.lit(0)).cast("long").alias("orders_before"),
        F.coalesce("value_before", F.lit(0.0)).alias("value_before"),
        F.datediff(F.lit(cutoff.date()), "_last").alias("days_since_last"),
        *[F.coalesce(ch == c, F.lit(False)).alias(f"is_{c}") for c in CHANNELS],
        F.when(F.col("_active"), 0).otherwise(1).cast("int").alias("label"))
    stats = feats.agg(F.avg("orders_before").alias("mo"), F.stddev_pop("orders_before").alias("so"),
                      F.avg("value_before").alias("mv"), F.stddev_pop("value_before").alias("sv")).first()
    z = lambda c, m, s: F.try_divide(F.col(c) - F.lit(m), F.lit(s)) if s else F.lit(None).cast("double")
    return feats.select("user_id", "orders_before", "value_before", "days_since_last",
                        z("orders_before", stats["mo"], stats["so"]).alias("z_orders"),
                        z("value_before", stats["mv"], stats["sv"]).alias("z_value"),
                        *[f"is_{c}" for c in CHANNELS], "label")


def churn_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return churn_feature_table(t.signups, t.shop_orders)


def split_by_key(df: DataFrame, key: str = "user_id", folds: int = 5) -> DataFrame:
    """Deterministic split: fold = key mod ``folds``; fold 0 is the test split."""
    fold = F.pmod(F.col(key), F.lit(folds)).cast("int")
    return df.select(key, F.when(fold == 0, "test").otherwise("train").alias("split"), fold.alias("fold"))


def split_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_by_key(Tables(spark, tables_dir).signups)


def balanced_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """``n / (k * n_class)`` per label value."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    w = Window.partitionBy(F.lit(0))
    return per.select(label, "n_class", (F.sum("n_class").over(w) / (F.count(F.lit(1)).over(w) * F.col("n_class")))
                      .alias("weight"))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balanced_weights(churn_features(spark, tables_dir))


MODEL_FEATURES = ["f_days", "f_none", "f_orders", "f_value"] + [f"f_{c}" for c in CHANNELS]


def _model_frame(features: DataFrame) -> DataFrame:
    """Model inputs: log-scaled recency, history and spend, a no-history flag and channels."""
    return features.select(
        "*",
        # no purchase yet counts as a gap longer than the year of history
        F.log1p(F.coalesce(F.col("days_since_last").cast("double"), F.lit(400.0))).alias("f_days"),
        F.col("days_since_last").isNull().cast("double").alias("f_none"),
        F.log1p(F.col("orders_before").cast("double")).alias("f_orders"),
        F.log1p(F.greatest(F.col("value_before"), F.lit(0.0))).alias("f_value"),
        *[F.col(f"is_{c}").cast("double").alias(f"f_{c}") for c in CHANNELS],
        F.col("label").cast("double").alias("label_d"))


def churn_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=MODEL_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True),
        LogisticRegression(featuresCol="_features", labelCol="label_d", regParam=0.01, maxIter=100),
    ])


def train_and_score(features: DataFrame, splits: DataFrame, model_path: str) -> DataFrame:
    """Fit on the train split, save the model, reload it and score the test split."""
    data = _model_frame(features).join(splits, "user_id")
    model = churn_pipeline().fit(data.where(F.col("split") == "train"))
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(data.where(F.col("split") == "test"))
    score = vector_to_array("probability")[1]
    return scored.select("user_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "label")


def train_churn_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    feats = churn_feature_table(t.signups, t.shop_orders)
    path = job_dir(spark, "models", path_tag(tables_dir), "churn_model")
    return train_and_score(feats, split_by_key(t.signups), path)


def tune_table(features: DataFrame, folds: int = 3) -> DataFrame:
    """Grid search of the churn model's regularisation with cross-validation on key folds."""
    data = read_often(_model_frame(features).withColumn("_fold", F.pmod(F.col("user_id"), F.lit(folds)).cast("int")), "tuning_rows").persist()
    pipe = churn_pipeline()
    lr = pipe.getStages()[-1]
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.001, 0.01, 0.1]).addGrid(lr.elasticNetParam, [0.0, 0.5]).build()
    ev = BinaryClassificationEvaluator(labelCol="label_d", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    scores = [[ev.evaluate(pipe.fit(data.where(F.col("_fold") != fold), params).transform(data.where(F.col("_fold") == fold)))
               for fold in range(folds)] for params in grid]
    data.unpersist()
    rows = [(float(p[lr.regParam]), float(p[lr.elasticNetParam]), sum(s) / folds) for p, s in zip(grid, scores)]
    best = max(rows, key=lambda r: (r[2], r[0], -r[1]))
    return features.sparkSession.createDataFrame(
        [(r, e, m, (r, e, m) == best) for r, e, m in rows],
        "reg_param double, elastic_net double, mean_auc double, best boolean")


def tune_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tune_table(churn_features(spark, tables_dir))


# ---------------------------------------------------------------- evaluation

def auc_by_ranks(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Probability a random positive outscores a random negative, ties counting one half.

    Computed from average ranks of the scores (distributed running counts).
    """
    counted = scored.select(F.col(score).cast("double").alias("_s"), F.col(label).alias("_y")) \
        .groupBy("_s").agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("_y")).alias("_pos"))
    cum = cumulative_by_value(counted, "_s", "_n", descending=False)
    avg_rank = F.col("cumulative") - (F.col("_n") - 1) / 2.0
    return cum.agg(F.sum(F.col("_pos") * avg_rank).alias("_rsum"), F.sum("_pos").alias("_p"),
                   (F.sum("_n") - F.sum("_pos")).alias("_q")) \
        .select(F.try_divide(F.col("_rsum") - F.col("_p") * (F.col("_p") + 1) / 2.0,
                             F.col("_p") * F.col("_q")).alias("auc"))


def classification_report(scored: DataFrame, score: str = "score", label: str = "label",
                          threshold: float = 0.5) -> DataFrame:
    pred = F.col(score) >= threshold
    y = F.col(label) == 1
    c = scored.agg(F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
                   F.count_if(~pred & ~y).alias("tn"), F.count_if(~pred & y).alias("fn"))
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    out = c.select("tp", "fp", "tn", "fn", F.try_divide(tp + tn, tp + fp + tn + fn).alias("accuracy"),
                   precision.alias("precision"), recall.alias("recall"))
    out = out.withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"),
                                            F.col("precision") + F.col("recall")))
    auc = auc_by_ranks(scored, score, label).withColumn("_k", F.lit(1))
    return out.withColumn("_k", F.lit(1)).join(F.broadcast(auc), "_k").drop("_k")


def gains(scored: DataFrame, score: str = "score", label: str = "label", key: str = "user_id",
          bins: int = 10) -> DataFrame:
    """Responders, cumulative gain and lift per score decile (score descending, key ascending)."""
    pos = global_position(scored.select(key, score, label), score, [F.col(key).asc()], descending=True)
    n = scored.count()
    total_pos = scored.agg(F.sum(label)).first()[0] or 0
    dec = pos.withColumn("decile", (1 + F.floor(F.lit(bins) * (F.col("position") - 1) / F.lit(n))).cast("int"))
    per = dec.groupBy("decile").agg(F.count(F.lit(1)).alias("rows"), F.sum(label).cast("long").alias("responders"))
    run = Window.partitionBy(F.lit(0)).orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    rate = total_pos / n if n else None
    return per.select("decile", "rows", "responders",
                      F.try_divide(F.sum("responders").over(run), F.lit(total_pos)).alias("cumulative_gain"),
                      F.try_divide(F.col("responders") / F.col("rows"), F.lit(rate)).alias("lift"))


def equal_width_band(col: str, lo: float, hi: float, bands: int = 10):
    """Band 1 holds the highest scores; all rows get band 1 when the range is empty."""
    if lo is None or hi is None or hi == lo:
        return F.lit(1)
    b = F.lit(bands) - F.floor(F.lit(bands) * (F.col(col) - F.lit(lo)) / F.lit(hi - lo))
    return F.least(F.greatest(b, F.lit(1)), F.lit(bands)).cast("int")


def propensity_bands(scores: DataFrame, score_cols: list[str], key: str = "user_id") -> DataFrame:
    """Equal-width bands per score and for their mean."""
    df = scores.withColumn("combined", sum(F.col(c) for c in score_cols) / len(score_cols))
    cols = score_cols + ["combined"]
    mm = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    names = {c: f"band{i + 1}" for i, c in enumerate(score_cols)}
    names["combined"] = "combined_band"
    return df.select(key, *score_cols, *[equal_width_band(c, mm[f"lo_{c}"], mm[f"hi_{c}"]).alias(names[c])
                                         for c in score_cols], "combined",
                     equal_width_band("combined", mm["lo_combined"], mm["hi_combined"]).alias("combined_band"))


# ---------------------------------------------------------------- clustering

def scaled_metrics(metrics: DataFrame, cols: list[str]) -> DataFrame:
    """Population z-scores as a feature vector."""
    st = metrics.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    z = [F.try_divide(F.col(c) - F.lit(st[f"m_{c}"]), F.lit(st[f"s_{c}"] or None)).alias(f"_z_{c}") for c in cols]
    out = metrics.select("*", *z).fillna(0.0, subset=[f"_z_{c}" for c in cols])
    return VectorAssembler(inputCols=[f"_z_{c}" for c in cols], outputCol="_features").transform(out)


def best_kmeans(data: DataFrame, k: int, seeds: int = 10):
    """Lowest-cost k-means over several k-means|| seeds, a few of which are fitted at the same time."""
    def fit(seed: int):
        return KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster", maxIter=50).fit(data)

    with ThreadPool(min(seeds, FITS_AT_ONCE)) as pool:
        models = pool.map(inheritable_thread_target(data.sparkSession)(fit), range(seeds))
    return min(models, key=lambda m: m.summary.trainingCost)


def segment_table(metrics: DataFrame, cols=("recency", "frequency", "monetary"), k: int = 4) -> DataFrame:
    data = scaled_metrics(read_often(metrics, "customer_metrics"), list(cols)).persist()
    model = best_kmeans(data, k)
    pred = model.transform(data)
    centres = model.clusterCenters()
    centre_df = data.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, _c array<double>")
    z = F.array(*[F.col(f"_z_{c}") for c in cols])
    sq = F.aggregate(F.zip_with(z, F.col("_c"), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
    j = pred.join(F.broadcast(centre_df), "cluster")
    return j.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(f"mean_{c}") for c in cols], F.sum(sq).alias("inertia"))


def segment_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_table(rfmd(sales_lines(spark, tables_dir)))


def choose_k_table(metrics: DataFrame, cols=("recency", "frequency", "monetary"), ks=range(2, 9)) -> DataFrame:
    data = scaled_metrics(read_often(metrics, "customer_metrics"), list(cols)).persist()
    ev = ClusteringEvaluator(featuresCol="_features", predictionCol="cluster", metricName="silhouette")
    rows = []
    for k in ks:
        m = best_kmeans(data, k, seeds=3)
        rows.append((k, float(m.summary.trainingCost), float(ev.evaluate(m.transform(data)))))
    return metrics.sparkSession.createDataFrame(rows, "k int, inertia double, silhouette double")


def choose_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return choose_k_table(rfmd(sales_lines(spark, tables_dir)))


# ---------------------------------------------------------------- baskets and recommendations

def baskets(orders: DataFrame) -> DataFrame:
    """Distinct product sets of distinct orders; empty baskets are kept (they count in N)."""
    o = distinct_orders(orders, [], ["product_line_id"])
    items = F.array_distinct(F.filter(F.transform(F.coalesce("items", F.array()), lambda x: x["product_line_id"]),
                                      lambda p: p.isNotNull()))
    return o.select("order_id", F.array_sort(items).alias("items"))


def rules_table(baskets_df: DataFrame, min_support: float = 0.0003, min_confidence: float = 0.05,
                min_lift: float = 2.0) -> DataFrame:
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    model = fp.fit(baskets_df)
    r = model.associationRules
    return r.where((F.col("lift") >= min_lift) & (F.col("support") >= min_support)).select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        "support", "confidence", "lift")


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules_table(baskets(Tables(spark, tables_dir).shop_orders))


def popular_table(lines: DataFrame, k: int = 100) -> DataFrame:
    per = lines.groupBy("product_line_id").agg(F.count_distinct("customer_id").alias("buyers"),
                                              F.sum("quantity").cast("long").alias("units"))
    top = per.orderBy(F.col("buyers").desc(), F.col("product_line_id").asc()).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("buyers").desc(), F.col("product_line_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_line_id", "buyers", "units")


def popular_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popular_table(sales_lines(spark, tables_dir, "product_line_id", "quantity"))


def related_table(lines: DataFrame, rank: int = 10, min_corr: float = 0.9, k: int = 10) -> DataFrame:
    """Items most correlated with each item in a low-rank factorisation of item-by-customer units.

    Two items correlate if their rows of the low-rank matrix do, over all customers.  With
    the mean customer taken out of the factors, that correlation is their cosine, so the
    exact blocked neighbour search does the pairing.
    """
    units = kept(lines.where("customer_id is not null and product_line_id is not null").groupBy(
        F.col("product_line_id").alias("row"), F.col("customer_id").alias("column")).agg(F.sum("quantity").alias("value")), "units_bought")
    vectors, values = truncated_svd(units, rank)
    vectors, values = kept(vectors, "item_factors"), np.array(values + [0.0] * (rank - len(values)))
    mean = multiply(units, vectors, "row", "column", rank).agg(
        F.count(F.lit(1)).alias("customers"), *(F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(rank))).first()
    customers = max(mean["customers"], 1)
    shared = np.array([(mean[f"s{i}"] or 0.0) / v if v else 0.0 for i, v in enumerate(values)]) / np.sqrt(customers)
    squares, turn = np.linalg.eigh(np.eye(rank) - np.outer(shared, shared))
    centred = transformed(vectors, "vector", values[:, None] * turn * np.sqrt(np.maximum(squares, 0))).toDF("_id", "_vec")
    # an item outside the low-rank picture has only rounding errors for factors
    centred = centred.where(F.aggregate("_vec", F.lit(0.0), lambda a, x: a + x * x) > (1e-6 * float(values[0])) ** 2)
    nb = nearest(centred, centred, k + 1, "cosine", exclude_self=True)
    return nb.where(F.col("score") >= min_corr).where(F.col("rank") <= k).select(
        F.col("query_id").alias("product_line_id"), "rank", F.col("neighbour_id").alias("related_id"),
        F.col("score").alias("correlation"))


def related_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related_table(sales_lines(spark, tables_dir, "product_line_id", "quantity"))


def knn_table(train: DataFrame, test: DataFrame, k: int = 3) -> DataFrame:
    """Majority label of the ``k`` nearest training vectors (ties: the nearest one's label)."""
    nb = nearest(train.select(F.col("vec_id").alias("_id"), F.col("embedding").alias("_vec")),
                 test.select(F.col("vec_id").alias("_id"), F.col("embedding").alias("_vec")), k, "euclidean")
    lab = train.select(F.col("vec_id").alias("neighbour_id"), F.col("label").alias("_l"))
    j = nb.join(lab, "neighbour_id")
    votes = j.groupBy("query_id", "_l").agg(F.count(F.lit(1)).alias("_v"), F.min("rank").alias("_best"))
    pick = votes.groupBy("query_id").agg(F.min_by("_l", F.struct((-F.col("_v")).alias("v"), F.col("_best"))).alias("predicted"))
    return test.select(F.col("vec_id"), "label").join(pick.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")


def knn_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    emb = Tables(spark, tables_dir).embeddings
    test = emb.where(F.pmod(F.col("vec_id"), F.lit(5)) == 0)
    train = emb.where((F.pmod(F.col("vec_id"), F.lit(5)) != 0) & F.col("label").isNotNull())
    return knn_table(train, test)


# ---------------------------------------------------------------- GLM

def glm_table(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Poisson regression (log link) of authorised orders per user on channel and signup month."""
    auth = (distinct_orders(orders, ["customer_id", "auth_status"]).where(F.lower(F.trim("auth_status")) == "authorised")
            .groupBy(F.col("customer_id").alias("user_id")).agg(F.count_distinct("order_id").alias("_y")))
    ch = F.lower(F.trim("channel"))
    levels = [c for c in CHANNELS if c != "organic"]
    others = (users.select(ch.alias("c")).where(F.col("c").isNotNull() & (F.col("c") != "organic"))
              .distinct().collect())
    levels = sorted(set(levels) | {r["c"] for r in others})
    d = users.join(auth, "user_id", "left").select(
        F.coalesce("_y", F.lit(0)).cast("double").alias("y"),
        *[F.coalesce(ch == lv, F.lit(False)).cast("double").alias(f"channel_{lv}") for lv in levels],
        F.month("signup_at").cast("double").alias("signup_month"))
    terms = [f"channel_{lv}" for lv in levels] + ["signup_month"]
    data = VectorAssembler(inputCols=terms, outputCol="_x").transform(d)
    model = GeneralizedLinearRegression(family="poisson", link="log", featuresCol="_x", labelCol="y",
                                        maxIter=50, tol=1e-10).fit(data)
    se = model.summary.coefficientStandardErrors
    est = list(model.coefficients) + [model.intercept]
    names = terms + ["intercept"]
    z = [e / s if s else None for e, s in zip(est, se)]
    p = normal_two_sided_p_values([v if v is not None else float("nan") for v in z])
    rows = [(n, float(e), float(s), None if zz is None else float(zz), None if zz is None else float(pp))
            for n, e, s, zz, pp in zip(names, est, se, z, p)]
    return users.sparkSession.createDataFrame(rows, "term string, estimate double, std_error double, z double, p_value double")


def fit_glm(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return glm_table(t.signups, t.shop_orders)


# ---------------------------------------------------------------- outliers

def outlier_table(payments: DataFrame, contamination: float = 0.05, bins: int = 20) -> DataFrame:
    """Five outlier scores per payment and a flag for the top ``contamination`` share of each.

    * histogram: sum over features of -log(bin density) (equal-width bins)
    * cluster: distance to the nearest k-means centre
    * pca: reconstruction error outside the first two principal components
    * neighbour: distance to the 5th nearest payment
    * local: how thinly it is surrounded compared with its 20 nearest payments
    """
    f = payments.where(F.col("principal_e8").isNotNull()).select(
        "payment_id", F.log1p(F.abs(F.col("principal_e8") / 1e8)).alias("log_amount"),
        F.hour(F.timestamp_millis("created_ms")).cast("double").alias("hour"),
        F.col("type").cast("double").alias("type_code"), F.col("status").cast("double").alias("status_code"))
    cols = ["log_amount", "hour", "type_code", "status_code"]
    data = scaled_metrics(f, cols).persist()
    # histogram score
    mm = data.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    n = data.count()
    hb = data
    for c in cols:
        lo, hi = mm[f"lo_{c}"], mm[f"hi_{c}"]
        width = (hi - lo) / bins if hi is not None and hi > lo else 1.0
        b = F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
        hb = hb.withColumn(f"_b_{c}", b)
        cnt = hb.groupBy(f"_b_{c}").agg(F.count(F.lit(1)).alias(f"_n_{c}"))
        hb = hb.join(F.broadcast(cnt), f"_b_{c}")
    hist = sum(-F.log(F.col(f"_n_{c}") / F.lit(float(n))) for c in cols)
    hb = hb.withColumn("histogram_score", hist)
    km = KMeans(k=4, seed=1, featuresCol="_features", predictionCol="_cl").fit(data)
    centres = km.clusterCenters()
    centre_df = data.sparkSession.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)],
                                                  "_cl int, _c array<double>")
    z = F.array(*[F.col(f"_z_{c}") for c in cols])
    dist = F.sqrt(F.aggregate(F.zip_with(z, F.col("_c"), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    clus = km.transform(hb).join(F.broadcast(centre_df), "_cl").withColumn("cluster_score", dist)
    pca = PCA(k=2, inputCol="_features", outputCol="_p").fit(data)
    comps = pca.pc.toArray()
    scored = pca.transform(clus).withColumn("_pa", vector_to_array("_p"))
    recon = [sum(F.col("_pa")[j] * float(comps[i][j]) for j in range(comps.shape[1])) for i in range(len(cols))]
    err = F.sqrt(sum((F.col(f"_z_{c}") - recon[i]) * (F.col(f"_z_{c}") - recon[i]) for i, c in enumerate(cols)))
    scored = scored.withColumn("pca_score", err)
    points = kept(data.select(F.col("payment_id").alias("id"), vector_to_array("_features").alias("point")), "payment_points")
    near = neighbour_distances(points, 5).toDF("payment_id", "neighbour_score")
    local = local_outlier_factors(points, 20).toDF("payment_id", "local_score")
    qs = ["histogram_score", "cluster_score", "pca_score", "neighbour_score", "local_score"]
    out = kept(scored.join(near, "payment_id", "left").join(local, "payment_id", "left").select("payment_id", *qs), "payment_outliers")
    data.unpersist()
    cut = out.agg(*[F.percentile_approx(c, 1 - contamination, 10000).alias(c) for c in qs]).first()
    flags = [(F.col(c) > F.lit(cut[c])).alias(c.replace("_score", "_flag")) for c in qs]
    return out.select("*", *flags)


def outlier_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlier_table(Tables(spark, tables_dir).payments)
