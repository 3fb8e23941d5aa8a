"""Round trips and late stops against their rules and plain calculations."""

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marketlens.plans import delivery as D
from marketlens.plans.routing import add_late_stops, plan_delivery_routes, shorten
from marketlens.sources.tables import Tables


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    x = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(x, 1)))


def length(points):
    return sum(map(km, points, points[1:]))


def check_route(start, points, ids):
    """No exchange or reversal shortens the round trip, and it is no longer than by nearest neighbour."""
    whole = length([start, *points, start])
    for i, j in itertools.combinations(range(len(points)), 2):
        swapped = list(points)
        swapped[i], swapped[j] = swapped[j], swapped[i]
        turned = points[:i] + points[i:j + 1][::-1] + points[j + 1:]
        assert min(length([start, *swapped, start]), length([start, *turned, start])) >= whole - 1e-6
    left, route = sorted(zip(ids, points)), [start]
    while left:
        left.sort(key=lambda s: (km(route[-1], s[1]), s[0]))
        route.append(left.pop(0)[1])
    assert whole <= length([*route, start]) + 1e-6
    return whole


def test_shorten_random_routes():
    rng = np.random.default_rng(4)
    for n in (1, 2, 3, 9, 25):
        places = [tuple(p) for p in rng.random((n + 1, 2))]
        table = np.array([[km(a, b) for b in places] for a in places])
        route = shorten(np.r_[np.arange(n + 1), 0], table)
        assert sorted(route[1:-1]) == list(range(1, n + 1)) and route[0] == route[-1] == 0
        whole = length([places[i] for i in route])
        for i, j in itertools.combinations(range(1, n + 1), 2):
            swapped, turned = route.copy(), route.copy()
            swapped[[i, j]] = route[[j, i]]
            turned[i:j + 1] = route[i:j + 1][::-1]
            assert min(length([places[k] for k in r]) for r in (swapped, turned)) >= whole - 1e-6


def test_planned_routes(spark, sf_tiny):
    stops = D.valid_stops(Tables(spark, sf_tiny).delivery_stops).toPandas()
    centre = stops.groupby("plan_id")[["latitude", "longitude"]].mean()
    got = plan_delivery_routes(spark, sf_tiny).toPandas().merge(stops[["stop_id", "latitude", "longitude"]], on="stop_id")
    assert sorted(got["stop_id"]) == sorted(stops["stop_id"])
    assert got.loc[got["cluster_id"].isna(), ["vehicle_id", "visit_no", "leg_km", "route_km"]].isna().all(axis=None)
    for (plan, _), trip in got.dropna(subset=["cluster_id"]).groupby(["plan_id", "cluster_id"]):
        trip = trip.sort_values("visit_no")
        assert trip["visit_no"].tolist() == list(range(1, len(trip) + 1))
        start, points = tuple(centre.loc[plan]), list(zip(trip["latitude"], trip["longitude"]))
        assert np.allclose(trip["leg_km"], [km(a, b) for a, b in zip([start, *points], points)], atol=1e-6)
        assert np.allclose(trip["route_km"], check_route(start, points, trip["stop_id"].tolist()), atol=1e-6)


def test_late_stops(spark, sf_small):
    t = Tables(spark, sf_small)
    late = F.col("stop_id") % 2 == 0
    got = add_late_stops(t.delivery_stops.where(~late), t.delivery_stops.where(late), t.fleet).toPandas()
    stops = D.valid_stops(t.delivery_stops).toPandas().set_index("stop_id")
    fleet = t.fleet.toPandas().set_index("vehicle_id")
    assert sorted(got["stop_id"]) == sorted(stops.index)
    joined = 0
    for plan, rows in got.groupby("plan_id"):
        planned = rows[~rows["is_late"] & rows["cluster_id"].notna()]
        state = {}
        for cluster, members in planned.groupby("cluster_id"):
            own, vehicle = stops.loc[members["stop_id"]], fleet.loc[members["vehicle_id"].iloc[0]]
            state[cluster] = [(own["latitude"].mean(), own["longitude"].mean()), vehicle["max_stops"] - len(own),
                              vehicle["max_weight_kg"] - own["weight_kg"].sum()]
        for row in rows[rows["is_late"]].sort_values("stop_id").itertuples():
            stop = stops.loc[row.stop_id]
            options = [(km((stop["latitude"], stop["longitude"]), centre), cluster) for cluster, (centre, places, weight) in state.items()
                       if places >= 1 and weight >= stop["weight_kg"]]
            if not options:
                assert pd.isna(row.cluster_id) and row.vehicle_id is None
                continue
            best = min(options)[1]
            assert row.cluster_id == best
            state[best][1] -= 1
            state[best][2] -= stop["weight_kg"]
            joined += 1
    assert joined > 5


def test_rebalance_moves_lightest_first():
    rng = np.random.default_rng(6)
    for _ in range(30):
        n = int(rng.integers(1, 40))
        frame = pd.DataFrame({"stop_id": rng.permutation(n), "plan_id": "p", "cluster_id": rng.integers(1, 5, n) ** 2, "weight_kg": rng.integers(1, 9, n).astype(float)})
        rows = frame.sort_values("stop_id").to_dict("records")
        cluster = {r["stop_id"]: r["cluster_id"] for r in rows}
        names = sorted(set(cluster.values()))
        target = 1.1 * sum(r["weight_kg"] for r in rows) / len(names)
        for _ in rows:
            load = {c: sum(r["weight_kg"] for r in rows if cluster[r["stop_id"]] == c) for c in names}
            heavy, light = min(names, key=lambda c: (-load[c], c)), min(names, key=lambda c: (load[c], c))
            weight, stop = min((r["weight_kg"], r["stop_id"]) for r in rows if cluster[r["stop_id"]] == heavy)
            if load[heavy] <= target or load[light] + weight >= load[heavy]:
                break
            cluster[stop] = light
        got = D.rebalance(frame)
        assert dict(zip(got["stop_id"], got["new_cluster_id"])) == cluster
        assert (got["moved"] == (got["cluster_id"] != got["new_cluster_id"])).all()


def test_productivity(spark):
    # made-up stops for the test
    day = "2024-05-01"
    stops = spark.createDataFrame([(i, "D", day) for i in range(1, 7)], "stop_id long, depot string, delivery_date string")
    clusters = spark.createDataFrame([(1, "P", 1, "a"), (2, "P", 1, "a"), (3, "Q", 1, "a"), (4, "P", 2, "b"), (5, "P", None, None)],
                                     "stop_id long, plan_id string, cluster_id int, vehicle_id string")
    got = {r.vehicle_id: (r.trips, r.orders, r.depot_trips, r.depot_orders, r.relative_to_depot, r.order_share)
           for r in D.productivity_table(stops, clusters).collect()}
    assert got == {"a": (2, 3, 1.5, 2.0, 1.5, 0.75), "b": (1, 1, 1.5, 2.0, 0.5, 0.25)}
