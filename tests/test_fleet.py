"""Place and fleet operators against brute force on small made-up tables."""

import math

import numpy as np

from marketlens.plans import delivery as D


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(x, 1.0)))


def test_reverse_geocode_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    # made-up places: a dense cluster and a few far apart
    places = [(i, f"city{i}", "ZA", float(-34 + rng.random()), float(18 + rng.random())) for i in range(1, 40)]
    places += [(100, "far", "NA", -22.0, 17.0), (101, "north", "NO", 70.0, 20.0)]
    pts = [(i, float(-34 + 1.5 * rng.random()), float(18 + 1.5 * rng.random())) for i in range(1, 60)]
    pts += [(200, -25.0, 16.0), (201, 69.0, 25.0), (202, None, 3.0)]
    pl = spark.createDataFrame(places, "place_id long, city string, country string, latitude double, longitude double")
    pt = spark.createDataFrame(pts, "stop_id long, latitude double, longitude double")
    got = {r.stop_id: (r.place_id, r.km) for r in D.reverse_geocode(pt, pl, cell_deg=0.25).collect()}
    for sid, la, lo in pts:
        if la is None:
            assert sid not in got
            continue
        best = min((_hav(la, lo, p[3], p[4]), p[0]) for p in places)
        assert got[sid][0] == best[1] and abs(got[sid][1] - best[0]) < 1e-6


def test_assign_and_insert(spark):
    loads = spark.createDataFrame([("p1", "D", 0, 900.0, 5), ("p1", "D", 1, 400.0, 3), ("p1", "D", 2, 5000.0, 1),
                                   ("p2", "D", 0, 100.0, 1)],
                                  "plan_id string, depot string, cluster_id int, weight_kg double, stops int")
    fleet = spark.createDataFrame([("v1", "D", "van", 500.0, 10, True), ("v2", "D", "truck", 1000.0, 10, True),
                                   ("v3", "D", "truck", 9000.0, 10, False)],
                                  "vehicle_id string, depot string, vehicle_type string, max_weight_kg double, "
                                  "max_stops int, active boolean")
    got = {(r.plan_id, r.cluster_id): r.vehicle_id for r in D.assign_vehicles(loads, fleet).collect()}
    assert got == {("p1", 0): "v2", ("p1", 1): "v1", ("p1", 2): None, ("p2", 0): "v1"}
    clusters = spark.createDataFrame([("p1", 0, -34.0, 18.0, 90.0, 100.0), ("p1", 1, -34.5, 18.5, 0.0, 100.0)],
                                     "plan_id string, cluster_id int, c_lat double, c_lon double, load_kg double, "
                                     "capacity_kg double")
    new = spark.createDataFrame([(1, "p1", -34.01, 18.0, 8.0), (2, "p1", -34.01, 18.0, 8.0), (3, "p1", -34.0, 18.0, 500.0),
                                 (4, "p9", -34.0, 18.0, 1.0)],
                                "stop_id long, plan_id string, latitude double, longitude double, weight_kg double")
    got = {r.stop_id: r.cluster_id for r in D.insert_stops(new, clusters).collect()}
    # the first new stop fills cluster 0, so the second goes to the farther cluster 1
    assert got == {1: 0, 2: 1, 3: None, 4: None}


def test_savings_and_status(spark):
    trips = spark.createDataFrame([(1, 0.0, 0.0, 0.0, 1.0, 131.195)],
                                  "trip_id int, start_lat double, start_lon double, end_lat double, end_lon double, road_km double")
    r = D.distance_savings(trips, price_per_litre=20.0).first()
    assert abs(r.extra_km - 20.0) < 0.01 and abs(r.extra_minutes - 12.0) < 0.01 and abs(r.extra_cost - 20 / 13 * 20) < 0.02
    drivers = spark.createDataFrame([(1, "Active", True, [7, 8]), (2, "suspended", None, []), (3, None, False, None)],
                                    "driver_id int, status string, on_shift boolean, permitted_hubs array<int>")
    hubs = spark.createDataFrame([(7, "north"), (8, "south")], "hub_id int, branch string")
    got = {r.driver_id: (r.is_active, r.is_suspended, r.is_on_shift, r.has_hub, r.branch)
           for r in D.fleet_status(drivers, hubs).collect()}
    assert got == {1: (True, False, True, True, "north"), 2: (False, True, False, False, None),
                   3: (None, None, False, False, None)}
