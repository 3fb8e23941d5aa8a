"""Linear and Poisson models against numpy."""

import numpy as np
import pytest
from marketlens.operators.least_squares import fit_least_squares
from marketlens.plans import ml
from marketlens.plans.orders import load_order_lines
from marketlens.sources.tables import Tables

ORDER = "order_id long, value double, units long, voucher int, app int"


def test_exact_fit_has_no_p_value(spark):
    frame = spark.createDataFrame([(float(i), 2.0) for i in range(9)], "a double, y double")
    model = fit_least_squares(frame, "y", ["a"])
    assert model.estimates.tolist() == pytest.approx([2, 0])
    assert [row[3:] for row in model.summary(0.0, 0.0)] == [(None, None, None)] * 2


def test_poisson_regression(spark, sf_small):
    t = Tables(spark, sf_small)
    got = ml.glm_table(t.signups, t.shop_orders).toPandas().set_index("term")
    users, orders = t.signups.toPandas(), t.shop_orders.select("order_id", "customer_id", "auth_status").toPandas()
    orders = orders[orders["auth_status"].str.strip().str.lower() == "authorised"].drop_duplicates("order_id")
    y = users["user_id"].map(orders["customer_id"].value_counts()).fillna(0).to_numpy(float)
    channel = users["channel"].str.strip().str.lower()
    design = {"intercept": np.ones(len(users)), "signup_month": users["signup_at"].dt.month.to_numpy(float)}
    design |= {name: (channel == name.removeprefix("channel_")).to_numpy(float) for name in got.index if name.startswith("channel_")}
    x, b = np.stack(list(design.values()), axis=1), np.r_[np.log(y.mean()), np.zeros(len(design) - 1)]
    for _ in range(50):
        mean = np.exp(x @ b)
        b = b + np.linalg.solve(x.T @ (x * mean[:, None]), x.T @ (y - mean))
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ (x * np.exp(x @ b)[:, None]))))
    assert got.loc[list(design), "estimate"].tolist() == pytest.approx(b.tolist(), abs=1e-5)
    assert got.loc[list(design), "std_error"].tolist() == pytest.approx(errors.tolist(), rel=1e-4)
