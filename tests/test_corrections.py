"""Cases that went wrong before: quoted links, places across the 180th meridian, fees of cancelled lines, tuning folds."""

import datetime as dt

from marketlens.plans import delivery, ml, retail


def test_nearest_place_lies_across_the_180th_meridian(spark):
    places = spark.createDataFrame([(1, "West", "X", -17.0, 179.2), (2, "East", "Y", -17.0, -179.95)],
                                   "place_id long, city string, country string, latitude double, longitude double")
    points = spark.createDataFrame([(7, -17.0, 179.9), (8, -17.0, -179.9)], "stop_id long, latitude double, longitude double")
    assert {r.stop_id: r.city for r in delivery.reverse_geocode(points, places).collect()} == {7: "East", 8: "East"}


def test_cancelled_lines_and_test_orders_carry_no_fees(spark):
    schema = ("order_item_id long, seller_id long, seller_type string, auth_norm string, status_norm string, quantity int, "
              "sales double, placed_at timestamp, is_test boolean, is_cancelled boolean")
    row = lambda i, status, test=None, cancelled=None: (
        i, 5, "marketplace", "authorised", status, 2, 100.0, dt.datetime(2024, 12, 3), test, cancelled)
    lines = spark.createDataFrame([row(1, "shipped"), row(2, "cancelled"), row(3, "shipped", True), row(4, "shipped", None, True), row(5, None)], schema)
    got = {(r.order_item_id, r.fee_type): r.amount for r in retail.fee_ledger(lines).collect()}
    assert got == {(1, "commission"): 15.0, (1, "fulfilment"): 24.0, (5, "fulfilment"): 24.0}


def test_tuning_scores_every_grid_point(spark, sf_small):
    rows = ml.tune_model(spark, sf_small).collect()
    assert len({(r.reg_param, r.elastic_net) for r in rows}) == 6 and sum(r.best for r in rows) == 1
    assert all(0.4 < r.mean_auc <= 1 for r in rows) and max(r.mean_auc for r in rows) == next(r.mean_auc for r in rows if r.best)
