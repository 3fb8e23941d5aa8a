"""Model jobs checked by their laws: held-out quality, optimum reached, brute-force answers."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.plans import ml
from marketlens.plans.customers import rfmd
from marketlens.plans.orders import sales_lines
from marketlens.sources.tables import Tables


def auc(scores, labels):
    s = pd.Series(scores).rank(method="average").to_numpy()
    y = np.asarray(labels)
    p, n = (y == 1).sum(), (y == 0).sum()
    return (s[y == 1].sum() - p * (p + 1) / 2) / (p * n)


def test_churn_classifier_beats_single_feature(spark, sf_small, tmp_path):
    t = Tables(spark, sf_small)
    feats = ml.churn_feature_table(t.signups, t.shop_orders)
    scored = ml.train_and_score(feats, ml.split_by_key(t.signups), str(tmp_path / "model")).toPandas()
    base = feats.toPandas().merge(scored[["user_id"]], on="user_id")
    base_score = base.days_since_last.fillna(1e9).to_numpy()
    got = auc(scored.score, scored.label)
    assert got >= 0.6
    assert got >= auc(base_score, base.label) - 0.02
    assert ((scored.score >= 0) & (scored.score <= 1)).all()


def test_rank_auc_with_ties(spark):
    df = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0), (0.5, 1)], "score double, label int")
    got = ml.auc_by_ranks(df).first().auc
    pos, neg = [0.9, 0.5, 0.5], [0.5, 0.1]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / 6
    assert abs(got - want) < 1e-12


def test_kmeans_segments_law(spark, sf_small):
    metrics = rfmd(sales_lines(spark, sf_small))
    seg = ml.segment_table(metrics).toPandas()
    m = metrics.toPandas()
    assert seg["size"].sum() == len(m)
    x = m[["recency", "frequency", "monetary"]].to_numpy(float)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    rng = np.random.default_rng(0)
    best = np.inf
    for _ in range(10):
        c = [x[rng.integers(len(x))]]
        for _ in range(3):
            d = np.min(((x[:, None, :] - np.array(c)[None]) ** 2).sum(-1), axis=1)
            c.append(x[rng.choice(len(x), p=d / d.sum())])
        c = np.array(c)
        for _ in range(100):
            lab = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
            c = np.array([x[lab == k].mean(axis=0) if (lab == k).any() else c[k] for k in range(4)])
        best = min(best, ((x - c[lab]) ** 2).sum())
    assert seg.inertia.sum() <= 1.05 * best


def test_knn_matches_brute_force(spark, sf_small):
    emb = Tables(spark, sf_small).embeddings
    got = {r.vec_id: r.predicted for r in ml.knn_classify(spark, sf_small).collect()}
    pdf = emb.toPandas()
    train = pdf[(pdf.vec_id % 5 != 0) & pdf.label.notna()]
    tm = np.stack(train.embedding.to_numpy()).astype(float)
    for _, r in pdf[pdf.vec_id % 5 == 0].iterrows():
        d = np.sqrt(((tm - np.asarray(r.embedding, float)) ** 2).sum(axis=1))
        order = np.lexsort((train.vec_id.to_numpy(), d))[:3]
        labs = train.label.to_numpy()[order]
        counts = pd.Series(labs).value_counts()
        top = counts[counts == counts.max()].index
        want = labs[0] if len(top) > 1 and labs[0] in top else (top[0] if len(top) == 1 else labs[0])
        assert got[r.vec_id] == want


def test_association_rules_brute_force(spark, sf_small):
    from itertools import combinations

    b = ml.baskets(Tables(spark, sf_small).shop_orders).toPandas()
    rules = ml.rules_table(ml.baskets(Tables(spark, sf_small).shop_orders)).toPandas()
    sets = [frozenset(x) for x in b["items"]]
    n = len(sets)
    count = lambda s: sum(1 for t in sets if s <= t)
    for _, r in rules.sample(min(50, len(rules)), random_state=1).iterrows():
        a = frozenset(r.antecedent)
        both = count(a | {r.consequent})
        assert abs(r.support - both / n) < 1e-12
        assert abs(r.confidence - both / count(a)) < 1e-12
        assert abs(r.lift - r.confidence / (count(frozenset([r.consequent])) / n)) < 1e-9
        assert list(r.antecedent) == sorted(r.antecedent)
    # every frequent pair rule that meets the minimums is present
    pairs = {}
    for t in sets:
        for x, y in combinations(sorted(t), 2):
            pairs[(x, y)] = pairs.get((x, y), 0) + 1
    singles = {}
    for t in sets:
        for x in t:
            singles[x] = singles.get(x, 0) + 1
    have = {(tuple(r.antecedent), r.consequent) for _, r in rules.iterrows()}
    for (x, y), c in list(pairs.items())[:2000]:
        for a, cons in ((x, y), (y, x)):
            sup, conf = c / n, c / singles[a]
            lift = conf / (singles[cons] / n)
            if sup >= 0.0003 and conf >= 0.05 and lift >= 2:
                assert ((a,), cons) in have


def test_rows_read_often_share_partitions(spark):
    many = spark.range(1000).repartition(100)
    rows = ml.read_often(many, "numbers")
    assert rows.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in rows.collect()) == list(range(1000))


@pytest.mark.parametrize("fit", [ml.segment_table, ml.choose_k_table])
def test_clusterings_pass_over_few_partitions(spark, monkeypatch, fit):
    seen = []
    monkeypatch.setattr(ml, "best_kmeans", lambda data, k, seeds=10, best=ml.best_kmeans: seen.append(data.rdd.getNumPartitions()) or best(data, k, 1))
    metrics = spark.range(300).selectExpr("id % 7 * 1.0 as recency", "id % 5 * 1.0 as frequency", "id * 1.0 as monetary").repartition(60)
    assert fit(metrics).count() in (4, 7)
    assert max(seen) <= 2 * spark.sparkContext.defaultParallelism
