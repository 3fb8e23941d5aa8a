"""Truncated factorisation and recommendations against numpy."""

import numpy as np
import pytest

from marketlens.operators.factorisation import truncated_svd
from marketlens.plans.ml import related_items
from marketlens.plans.orders import sales_lines
from marketlens.plans.recommend import recommend_products, recommendations


def matrix_of(frame, row, column, value):
    rows, r = np.unique(frame[row], return_inverse=True)
    columns, c = np.unique(frame[column], return_inverse=True)
    out = np.zeros((len(rows), len(columns)))
    np.add.at(out, (r, c), frame[value])
    return rows, columns, out


def test_singular_values_and_vectors(spark):
    rng = np.random.default_rng(2)
    dense = rng.poisson(0.3, (60, 90)) * rng.integers(1, 4, (60, 90)) + np.outer(rng.random(60), rng.random(90)).round(1)
    entries = [(int(i), int(j), float(dense[i, j])) for i, j in zip(*np.nonzero(dense))]
    vectors, values = truncated_svd(spark.createDataFrame(entries, "row long, column long, value double"), 5)
    left, expected, _ = np.linalg.svd(dense)
    assert values == pytest.approx(expected[:5].tolist(), rel=1e-6)
    got = {r.id: r.vector for r in vectors.collect()}
    got = np.array([got[i] for i in range(60)])
    assert np.abs((got * left[:, :5]).sum(axis=0)) == pytest.approx([1] * 5, abs=1e-5)


def test_low_rank_and_empty(spark):
    vectors, values = truncated_svd(spark.createDataFrame([(1, 1, 3.0), (2, 1, 4.0)], "row long, column long, value double"), 3)
    assert values == pytest.approx([5.0])
    assert {r.id: [abs(x) for x in r.vector] for r in vectors.collect()} == {1: pytest.approx([0.6, 0, 0]), 2: pytest.approx([0.8, 0, 0])}
    assert truncated_svd(spark.createDataFrame([], "row long, column long, value double"), 3)[0].collect() == []


def test_recommendations(spark, sf_tiny):
    lines = sales_lines(spark, sf_tiny, "product_line_id", "quantity").select("customer_id", "product_line_id", "quantity").toPandas().dropna(subset=["customer_id"])
    products, customers, units = matrix_of(lines, "product_line_id", "customer_id", "quantity")
    left, values, right = np.linalg.svd(units, full_matrices=False)
    true = (left[:, :10] * values[:10]) @ right[:10]
    bought = matrix_of(lines.assign(one=1), "product_line_id", "customer_id", "one")[2] > 0
    true[bought] = -np.inf
    got = recommend_products(spark, sf_tiny).toPandas()
    assert not got.duplicated(["customer_id", "product_line_id"]).any()
    assert (got.groupby("customer_id")["rank"].apply(sorted).map(tuple) == tuple(range(1, 11))).all()
    assert sorted(got["customer_id"].unique()) == customers.tolist()
    chosen = true[np.searchsorted(products, got["product_line_id"]), np.searchsorted(customers, got["customer_id"])]
    assert np.isfinite(chosen).all()
    assert chosen.sum() >= 0.95 * np.sort(true, axis=0)[-10:].sum()


def test_related_items(spark, sf_tiny):
    lines = sales_lines(spark, sf_tiny, "product_line_id", "quantity").select("customer_id", "product_line_id", "quantity").toPandas().dropna(subset=["customer_id"])
    products, _, units = matrix_of(lines, "product_line_id", "customer_id", "quantity")
    left, values, right = np.linalg.svd(units, full_matrices=False)
    low_rank = (left[:, :10] * values[:10]) @ right[:10]
    present = low_rank.std(axis=1) * np.sqrt(low_rank.shape[1]) > 1e-6 * values[0]
    products, expected = products[present], np.corrcoef(low_rank[present])
    np.fill_diagonal(expected, -1)
    got = related_items(spark, sf_tiny).toPandas()
    item, other = (np.searchsorted(products, got[c]) for c in ("product_line_id", "related_id"))
    assert got["correlation"].tolist() == pytest.approx(expected[item, other].tolist(), abs=1e-5)
    assert abs(len(got) - np.minimum((expected >= 0.9).sum(axis=1), 10).sum()) <= 0.01 * len(got)


def test_fewer_products_than_asked(spark):
    rows = [(1, 10, 2), (1, 11, 1), (2, 10, 1), (3, 12, None), (None, 13, 1)]
    got = recommendations(spark.createDataFrame(rows, "customer_id long, product_line_id long, quantity int")).collect()
    assert sorted((r.customer_id, r.product_line_id) for r in got) == [(1, 12), (2, 11), (2, 12), (3, 10), (3, 11)]
