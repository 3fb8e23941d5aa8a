"""Local outlier factors against a direct calculation."""

import numpy as np
import pytest
from marketlens.plans.customers import customer_outliers, rfmd_metrics
from marketlens.plans.ml import outlier_scores
from marketlens.sources.tables import Tables


def direct(points, k=35):
    points = np.array(points, dtype=float)
    away = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    np.fill_diagonal(away, np.inf)
    reach = np.sort(away, axis=1)[:, min(k, len(points) - 1) - 1]
    near = away <= reach[:, None]
    mean = (np.where(near, np.maximum(away, reach[None, :]), 0)).sum(axis=1) / near.sum(axis=1)
    density = 1 / (mean + 1e-10)
    return (near * density[None, :]).sum(axis=1) / near.sum(axis=1) / density


def test_customers(spark, sf_tiny):
    metrics = rfmd_metrics(spark, sf_tiny).toPandas()
    values = metrics[["recency", "frequency", "monetary", "duration"]].astype(float)
    expected = direct((values - values.mean()) / values.std(ddof=0))
    got = customer_outliers(spark, sf_tiny).toPandas().set_index("customer_id").loc[metrics["customer_id"]]
    assert got["score"].tolist() == pytest.approx(expected.tolist(), rel=1e-6)
    assert (got["is_outlier"] == (got["score"] > np.quantile(got["score"], 0.75))).all()


def test_payment_scores(spark, sf_tiny):
    payments = Tables(spark, sf_tiny).payments.where("principal_e8 is not null").toPandas()
    values = np.stack([np.log1p(np.abs(payments["principal_e8"] / 1e8)), payments["created_ms"] // 3_600_000 % 24, payments["type"], payments["status"]], axis=1).astype(float)
    points = (values - values.mean(axis=0)) / values.std(axis=0)
    got = outlier_scores(spark, sf_tiny).toPandas().set_index("payment_id").loc[payments["payment_id"]]
    away = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    ratio = got["neighbour_score"].to_numpy() / np.maximum(np.sort(away, axis=1)[:, 5], 1e-12)
    assert np.ptp(ratio[got["neighbour_score"] > 1e-6]) < 0.01  # the deviation may be that of a sample
    assert got["local_score"].to_numpy() == pytest.approx(direct(points, 20), rel=1e-3)
    share = got[[c for c in got if c.endswith("_flag")]].mean()
    assert (share <= 0.06).all()
