"""Delivery planning laws on the sample tables and known answers on made-up stops."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.plans import delivery as D


@pytest.fixture(scope="module")
def tables(spark, sf_small):
    from marketlens.sources.tables import Tables

    t = Tables(spark, sf_small)
    return t.delivery_stops, t.fleet


def test_one_degree_east_on_equator(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    r = df.select(D.haversine_km("a", "b", "c", "d").alias("km"), D.bearing_deg("a", "b", "c", "d").alias("br")).first()
    assert abs(r.km - 111.195) < 1e-3 and abs(r.br - 90.0) < 1e-9


def test_cluster_laws(spark, tables):
    stops, fleet = tables
    got = D.cluster_table(stops, fleet).toPandas()
    valid = D.valid_stops(stops).toPandas()
    assert sorted(got.stop_id) == sorted(valid.stop_id)
    f = fleet.toPandas().set_index("vehicle_id")
    m = got.merge(valid[["stop_id", "weight_kg", "depot"]], on="stop_id")
    a = m.dropna(subset=["cluster_id"])
    for (plan, cid), g in a.groupby(["plan_id", "cluster_id"]):
        vid = g.vehicle_id.iloc[0]
        assert (g.vehicle_id == vid).all()
        assert f.loc[vid, "depot"] == g.depot.iloc[0] and bool(f.loc[vid, "active"])
        assert len(g) <= f.loc[vid, "max_stops"] and g.weight_kg.sum() <= f.loc[vid, "max_weight_kg"] + 1e-9
    per_plan = a.groupby("plan_id").apply(lambda g: g.groupby("cluster_id").vehicle_id.first().is_unique)
    assert per_plan.all()


def test_unassigned_only_when_no_room(spark):
    # made-up stops and vehicles for the test
    stops = spark.createDataFrame(
        [(1, "P", "D1", 1.0, 1.0, 50.0), (2, "P", "D1", 1.1, 1.0, 60.0), (3, "P", "D1", 1.2, 1.0, 500.0)],
        "stop_id long, plan_id string, depot string, latitude double, longitude double, weight_kg double")
    fleet = spark.createDataFrame([("V1", "D1", "van", 100.0, 5, True), ("V2", "D1", "van", 80.0, 5, True),
                                   ("V3", "D1", "van", 900.0, 5, False)],
                                  "vehicle_id string, depot string, vehicle_type string, max_weight_kg double, max_stops int, active boolean")
    got = {r.stop_id: (r.cluster_id, r.vehicle_id) for r in D.cluster_table(stops, fleet).collect()}
    assert got[3] == (None, None)
    assert {got[1][1], got[2][1]} == {"V1", "V2"}


def test_sequence_visits_nearest_first(spark):
    stops = spark.createDataFrame(
        [(1, "P", 0.0, 0.3, 1.0), (2, "P", 0.0, -0.1, 1.0), (3, "P", 0.0, 0.1, 1.0), (4, "P", 0.0, 0.1, 1.0)],
        "stop_id long, plan_id string, latitude double, longitude double, weight_kg double")
    clusters = spark.createDataFrame([(i, "P", 1, "V") for i in (1, 2, 3, 4)],
                                     "stop_id long, plan_id string, cluster_id int, vehicle_id string")
    got = sorted((r.visit_no, r.stop_id, r.leg_km) for r in D.sequence_table(stops, clusters).collect())
    # centroid at longitude 0.1: stops 3 and 4 share it; 1 and 2 are both 0.2 deg away, so the smaller id goes first
    assert [g[1] for g in got] == [3, 4, 1, 2]
    assert got[0][2] < 1e-9 and got[1][2] < 1e-9


def test_silhouette_known_values(spark):
    pdf = pd.DataFrame({"stop_id": [1, 2, 3, 4], "plan_id": "P", "latitude": [0.0, 0.0, 0.0, 0.0],
                        "longitude": [0.0, 0.01, 1.0, 1.01], "cluster_id": [1, 1, 2, 2]})
    out = D.silhouettes(pdf)
    assert (out.silhouette > 0.9).all() and (out.poor_share == 0).all()
