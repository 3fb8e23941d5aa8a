"""Delivery planning: stop distances, capacity-bounded clusters per plan, visiting
order, cluster quality, rebalancing, address resolution, reminders and driver load.

Plans (one depot and day) are small and independent, so the sequential heuristics
run per plan inside ``applyInPandas``; everything else is native Spark.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.geo import bearing_deg, haversine_km
from marketlens.session import ship_package
from marketlens.sources.tables import Tables

EARTH_RADIUS_KM = 6371.0
# Stops whose distances to the whole plan are held at a time.
SILHOUETTE_ROWS = 256


def valid_stops(stops: DataFrame) -> DataFrame:
    """Stops with coordinates: both present and not the (0, 0) placeholder."""
    return stops.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                       & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))


def plan_centroids(stops: DataFrame) -> DataFrame:
    return valid_stops(stops).groupBy("plan_id").agg(F.avg("latitude").alias("c_lat"), F.avg("longitude").alias("c_lon"))


def distance_table(stops: DataFrame) -> DataFrame:
    v = valid_stops(stops).join(plan_centroids(stops), "plan_id")
    return v.select("stop_id", "plan_id", haversine_km("c_lat", "c_lon", "latitude", "longitude").alias("km"),
                    bearing_deg("c_lat", "c_lon", "latitude", "longitude").alias("bearing"))


def stop_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distance_table(Tables(spark, tables_dir).delivery_stops)


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dphi = p2 - p1
    dl = np.radians(lon2) - np.radians(lon1)
    a = np.sin(dphi / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1.0)))


def assign_clusters(pdf: pd.DataFrame, vehicles: list) -> pd.DataFrame:
    """Capacity-bounded clustering of one plan's stops.

    Vehicles are taken largest first.  As many clusters are opened as the plan's
    total weight and stop count need; their centres are seeded by farthest-point
    selection from the plan centroid.  Stops, in stop_id order, join the nearest
    open cluster whose vehicle still has stop and weight room; when none has room
    the next unused vehicle is opened at that stop, and only when every vehicle
    is full does the stop stay unassigned.
    """
    pdf = pdf.sort_values("stop_id").reset_index(drop=True)
    n, k_all = len(pdf), len(vehicles)
    lat, lon = pdf["latitude"].to_numpy(float), pdf["longitude"].to_numpy(float)
    ids = pdf["stop_id"].to_numpy()
    weights = pdf["weight_kg"].to_numpy(float)
    need, cap_w, cap_s = 0, 0.0, 0
    for vid, max_w, max_s in vehicles:
        if cap_w >= weights.sum() and cap_s >= n:
            break
        need += 1
        cap_w += max_w
        cap_s += max_s
    need = max(1, min(need, k_all, n)) if n and k_all else 0
    c_lat, c_lon = [], []
    if need:
        d0 = _hav(lat.mean(), lon.mean(), lat, lon)
        first = int(np.lexsort((ids, -d0))[0])
        c_lat.append(lat[first])
        c_lon.append(lon[first])
        mind = _hav(lat[first], lon[first], lat, lon)
        while len(c_lat) < need:
            nxt = int(np.lexsort((ids, -mind))[0])
            c_lat.append(lat[nxt])
            c_lon.append(lon[nxt])
            mind = np.minimum(mind, _hav(lat[nxt], lon[nxt], lat, lon))
    load = [0.0] * len(c_lat)
    count = [0] * len(c_lat)
    cluster = [None] * n
    vehicle = [None] * n

    def fits(c, i):
        _, max_w, max_s = vehicles[c]
        return count[c] + 1 <= max_s and load[c] + weights[i] <= max_w

    for i in range(n):
        chosen = None
        if c_lat:
            d = _hav(lat[i], lon[i], np.array(c_lat), np.array(c_lon))
            chosen = next((c for c in sorted(range(len(c_lat)), key=lambda j: (d[j], j)) if fits(c, i)), None)
        while chosen is None and len(c_lat) < k_all:
            c_lat.append(lat[i])
            c_lon.append(lon[i])
            load.append(0.0)
            count.append(0)
            if fits(len(c_lat) - 1, i):
                chosen = len(c_lat) - 1
        if chosen is not None:
            cluster[i], vehicle[i] = chosen + 1, vehicles[chosen][0]
            count[chosen] += 1
            load[chosen] += weights[i]
    return pd.DataFrame({"stop_id": pdf["stop_id"].astype("int64"), "plan_id": pdf["plan_id"],
                         "cluster_id": pd.array(cluster, dtype="Int32"), "vehicle_id": pd.Series(vehicle, dtype="object")})


def _vehicles(fleet_pdf: pd.DataFrame) -> list:
    """Vehicles of one depot, largest first: (id, max weight, max stops)."""
    v = [(r.vehicle_id, float(r.max_weight_kg), int(r.max_stops)) for r in fleet_pdf.itertuples(index=False)]
    return sorted(v, key=lambda x: (-x[1], -x[2], x[0]))


def _cluster_plan(stops_pdf: pd.DataFrame, fleet_pdf: pd.DataFrame) -> pd.DataFrame:
    if stops_pdf.empty:
        return pd.DataFrame(columns=["stop_id", "plan_id", "cluster_id", "vehicle_id"])
    return assign_clusters(stops_pdf, _vehicles(fleet_pdf))


def cluster_table(stops: DataFrame, fleet: DataFrame) -> DataFrame:
    """Capacity-bounded clusters per plan.

    Each plan's stops meet the active vehicles of its depot in one cogroup: the
    fleet is paired with the plans of its depot by a join, so no table passes
    through the driver and each task holds one plan and one depot's vehicles.
    """
    ship_package(stops.sparkSession)
    v = valid_stops(stops).select("stop_id", "plan_id", "depot", "latitude", "longitude", "weight_kg")
    plans = v.select(F.col("plan_id").alias("_plan"), F.col("depot").alias("_depot")).distinct()
    vehicles = (fleet.where(F.col("active") & F.col("max_weight_kg").isNotNull() & F.col("max_stops").isNotNull())
                .join(plans, F.col("depot") == F.col("_depot"))
                .select(F.col("_plan").alias("plan_id"), "vehicle_id", "max_weight_kg", "max_stops"))
    return v.groupBy("plan_id").cogroup(vehicles.groupBy("plan_id")).applyInPandas(
        _cluster_plan, "stop_id long, plan_id string, cluster_id int, vehicle_id string")


def cluster_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cluster_table(t.delivery_stops, t.fleet)


def nearest_neighbour_route(pdf: pd.DataFrame) -> pd.DataFrame:
    """Visit order from the plan centroid: always the nearest unvisited stop (ties: smaller id)."""
    pdf = pdf.sort_values("stop_id").reset_index(drop=True)
    lat, lon = pdf["latitude"].to_numpy(float), pdf["longitude"].to_numpy(float)
    ids = pdf["stop_id"].to_numpy()
    cur_lat, cur_lon = float(pdf["c_lat"].iloc[0]), float(pdf["c_lon"].iloc[0])
    left = list(range(len(pdf)))
    order, legs = [], []
    while left:
        d = _hav(cur_lat, cur_lon, lat[left], lon[left])
        j = min(range(len(left)), key=lambda x: (d[x], ids[left[x]]))
        i = left.pop(j)
        order.append(i)
        legs.append(float(d[j]))
        cur_lat, cur_lon = lat[i], lon[i]
    return pd.DataFrame({"stop_id": ids[order].astype("int64"), "plan_id": pdf["plan_id"].iloc[0],
                         "cluster_id": np.int32(pdf["cluster_id"].iloc[0]),
                         "visit_no": np.arange(1, len(order) + 1, dtype="int32"), "leg_km": legs})


def sequence_table(stops: DataFrame, clusters: DataFrame) -> DataFrame:
    ship_package(stops.sparkSession)
    assigned = clusters.where(F.col("cluster_id").isNotNull()).select("stop_id", "cluster_id")
    s = (valid_stops(stops).select("stop_id", "plan_id", "latitude", "longitude")
         .join(assigned, "stop_id").join(plan_centroids(stops), "plan_id"))
    return s.groupBy("plan_id", "cluster_id").applyInPandas(
        nearest_neighbour_route, "stop_id long, plan_id string, cluster_id int, visit_no int, leg_km double")


def sequence_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sequence_table(t.delivery_stops, cluster_table(t.delivery_stops, t.fleet))


def silhouettes(pdf: pd.DataFrame) -> pd.DataFrame:
    """Silhouette of each stop within its plan's clusters (haversine km), and the poor share."""
    lat, lon = pdf["latitude"].to_numpy(float), pdf["longitude"].to_numpy(float)
    lab = pdf["cluster_id"].to_numpy()
    n = len(pdf)
    _, cluster = np.unique(lab, return_inverse=True)
    sizes = np.bincount(cluster)
    sil = np.zeros(n)
    if len(sizes) > 1:
        member = np.eye(len(sizes))[cluster]
        for start in range(0, n, SILHOUETTE_ROWS):
            rows = np.arange(start, min(start + SILHOUETTE_ROWS, n))
            own = cluster[rows]
            # summed distances from these stops to every cluster
            sums = _hav(lat[rows, None], lon[rows, None], lat[None, :], lon[None, :]) @ member
            at = np.arange(len(rows)), own
            a = sums[at] / np.maximum(sizes[own] - 1, 1)
            means = sums / sizes
            means[at] = np.inf
            b = means.min(axis=1)
            largest = np.maximum(a, b)
            sil[rows] = np.where((sizes[own] > 1) & (largest > 0), (b - a) / np.where(largest > 0, largest, 1), 0.0)
    poor = float((sil < -0.5).mean()) if n else 0.0
    return pd.DataFrame({"stop_id": pdf["stop_id"].astype("int64"), "plan_id": pdf["plan_id"],
                         "silhouette": sil, "poor_share": poor})


def quality_table(stops: DataFrame, clusters: DataFrame) -> DataFrame:
    ship_package(stops.sparkSession)
    s = (valid_stops(stops).select("stop_id", "latitude", "longitude")
         .join(clusters.where(F.col("cluster_id").isNotNull()), "stop_id"))
    return s.groupBy("plan_id").applyInPandas(silhouettes, "stop_id long, plan_id string, silhouette double, poor_share double")


def cluster_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality_table(t.delivery_stops, cluster_table(t.delivery_stops, t.fleet))


def rebalance(pdf: pd.DataFrame, tolerance: float = 1.1) -> pd.DataFrame:
    """Move the lightest stops of overloaded clusters to the least loaded cluster.

    Overloaded means above ``tolerance`` times the plan's mean cluster weight.  A
    move happens only when it lowers the larger of the two loads, so it ends.
    """
    pdf = pdf.sort_values("stop_id").reset_index(drop=True)
    new = pdf["cluster_id"].to_numpy().copy()
    w = pdf["weight_kg"].to_numpy(float)
    ids = sorted(set(new.tolist()))
    if len(ids) > 1:
        target = w.sum() / len(ids) * tolerance
        loads = {c: w[new == c].sum() for c in ids}
        lightest = {c: [(w[i], i) for i in np.flatnonzero(new == c)] for c in ids}
        for heap in lightest.values():
            heapq.heapify(heap)
        for _ in range(len(pdf)):
            heavy = max(ids, key=lambda c: (loads[c], -c))
            light = min(ids, key=lambda c: (loads[c], c))
            if loads[heavy] <= target or heavy == light:
                break
            weight, i = lightest[heavy][0]
            if max(loads[heavy] - weight, loads[light] + weight) >= loads[heavy]:
                break
            heapq.heappush(lightest[light], heapq.heappop(lightest[heavy]))
            loads[heavy] -= weight
            loads[light] += weight
            new[i] = light
    return pd.DataFrame({"stop_id": pdf["stop_id"].astype("int64"), "plan_id": pdf["plan_id"],
                         "cluster_id": pdf["cluster_id"].astype("int32"), "new_cluster_id": new.astype("int32"),
                         "weight_kg": w, "moved": new != pdf["cluster_id"].to_numpy()})


def rebalance_table(stops: DataFrame, clusters: DataFrame, tolerance: float = 1.1) -> DataFrame:
    ship_package(stops.sparkSession)
    s = (stops.select("stop_id", "weight_kg")
         .join(clusters.where(F.col("cluster_id").isNotNull()).select("stop_id", "plan_id", "cluster_id"), "stop_id"))
    return s.groupBy("plan_id").applyInPandas(
        lambda p: rebalance(p, tolerance),
        "stop_id long, plan_id string, cluster_id int, new_cluster_id int, weight_kg double, moved boolean")


def rebalance_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rebalance_table(t.delivery_stops, cluster_table(t.delivery_stops, t.fleet))


def normalize_address(col: str = "address"):
    return F.upper(F.trim(F.regexp_replace(F.col(col), r"\s+", " ")))


def geocode_table(stops: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Resolve each distinct normalised address once against a gazetteer; misses keep NULLs."""
    addresses = stops.select(normalize_address().alias("address")).groupBy("address").agg(
        F.count(F.lit(1)).alias("stops"))
    out = addresses.join(gazetteer, "address", "left")
    return out.select("address", "stops", "latitude", "longitude",
                      F.when(F.col("latitude").isNull(), "miss").otherwise("resolved").alias("status"))


def gazetteer_from_stops(stops: DataFrame) -> DataFrame:
    """Address book built from stops whose coordinates were captured (mean per address)."""
    return valid_stops(stops).groupBy(normalize_address().alias("address")).agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))


def geocode_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    stops = Tables(spark, tables_dir).delivery_stops
    return geocode_table(stops, gazetteer_from_stops(stops))


def productivity_table(stops: DataFrame, clusters: DataFrame) -> DataFrame:
    """Trips and orders of every vehicle and day, beside the mean of its depot's vehicles that day.

    ``relative_to_depot`` is its orders over that mean, ``order_share`` its share of the
    depot's orders of the day.
    """
    s = clusters.where(F.col("vehicle_id").isNotNull()).join(stops.select("stop_id", "depot", "delivery_date"), "stop_id")
    daily = s.groupBy("vehicle_id", "depot", "delivery_date").agg(
        F.count_distinct("plan_id", "cluster_id").alias("trips"), F.count(F.lit(1)).alias("orders"))
    depot = daily.groupBy("depot", "delivery_date").agg(
        F.avg("trips").alias("depot_trips"), F.avg("orders").alias("depot_orders"), F.sum("orders").alias("_all"))
    return daily.join(depot, ["depot", "delivery_date"]).select(
        "vehicle_id", "depot", "delivery_date", "trips", "orders", "depot_trips", "depot_orders",
        (F.col("orders") / F.col("depot_orders")).alias("relative_to_depot"), (F.col("orders") / F.col("_all")).alias("order_share"))


def driver_productivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return productivity_table(t.delivery_stops, cluster_table(t.delivery_stops, t.fleet))


# ---------------------------------------------------------------- fleet and place operators

KM_PER_DEGREE = 111.19


def _nearest_place_cell():
    def run(points: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
        plat, plon = places["_plat"].to_numpy(), places["_plon"].to_numpy()
        pid = places["_pid"].to_numpy()
        out_k, out_p, out_d = [], [], []
        for s in range(0, len(points), 1024):
            b = points.iloc[s:s + 1024]
            d = _hav(b["_lat"].to_numpy()[:, None], b["_lon"].to_numpy()[:, None], plat[None, :], plon[None, :])
            order = np.lexsort((np.broadcast_to(pid, d.shape), d), axis=1)[:, 0]
            out_k.extend(b["_key"].tolist())
            out_p.extend(pid[order].tolist())
            out_d.extend(d[np.arange(len(b)), order].tolist())
        return pd.DataFrame({"_key": out_k, "_pid": out_p, "_km": out_d})

    return run


def reverse_geocode(points: DataFrame, places: DataFrame, key: str = "stop_id", cell_deg: float = 0.5) -> DataFrame:
    """City and country of the nearest known place (``place_id, city, country, latitude,
    longitude``) to each point (``key, latitude, longitude``); ties go to the smaller place id.

    Places are bucketed into a latitude/longitude grid and each point meets the
    places of its own and the eight neighbouring cells by an equi-join.  A match is
    certain when it is closer than one cell width, the least distance to any place
    outside those cells; the remaining points (sparse regions) are resolved exactly
    against all places in bounded blocks.
    """
    from marketlens.operators.blocks import block_cogroup

    # whole cells around the globe, so that the last one borders on the first
    around = math.ceil(360 / cell_deg)
    cell_deg = 360 / around
    pl = places.select(F.col("place_id").alias("_pid"), "city", "country",
                       F.col("latitude").alias("_plat"), F.col("longitude").alias("_plon")) \
        .where(F.col("_plat").isNotNull() & F.col("_plon").isNotNull())
    cells = pl.select("_pid", "_plat", "_plon", F.floor(F.col("_plat") / cell_deg).alias("_ci"),
                      F.pmod(F.floor(F.col("_plon") / cell_deg), F.lit(around)).alias("_cj"))
    pts = points.select(F.col(key).alias("_key"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")) \
        .where(F.col("_lat").isNotNull() & F.col("_lon").isNotNull())
    offsets = F.array(*[F.struct(F.lit(i).alias("di"), F.lit(j).alias("dj")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    near = pts.select("*", F.explode(offsets).alias("_o")).select(
        "_key", "_lat", "_lon", (F.floor(F.col("_lat") / cell_deg) + F.col("_o.di")).alias("_ci"),
        F.pmod(F.floor(F.col("_lon") / cell_deg) + F.col("_o.dj"), F.lit(around)).alias("_cj"))
    cand = near.join(cells, ["_ci", "_cj"]).withColumn("_km", haversine_km("_lat", "_lon", "_plat", "_plon"))
    best = cand.groupBy("_key", "_lat").agg(F.min_by(F.struct("_pid", "_km"), F.struct("_km", "_pid")).alias("_b"))
    # one cell of longitude is narrowest at the highest latitude the neighbourhood reaches
    width_km = F.lit(cell_deg * KM_PER_DEGREE) * F.cos(F.radians(F.least(F.abs("_lat") + 2 * cell_deg, F.lit(89.9))))
    certain = best.where(F.col("_b._km") < width_km).select("_key", F.col("_b._pid").alias("_pid"),
                                                             F.col("_b._km").alias("_km"))
    rest = pts.join(certain.select("_key"), "_key", "left_anti")
    exact = block_cogroup(rest, pl.select("_pid", "_plat", "_plon"), "_key", "_pid", 5_000, 200_000,
                          _nearest_place_cell(), f"_key {dict(pts.dtypes)['_key']}, _pid long, _km double")
    exact = exact.groupBy("_key").agg(F.min_by(F.struct("_pid", "_km"), F.struct("_km", "_pid")).alias("_b")) \
        .select("_key", F.col("_b._pid").alias("_pid"), F.col("_b._km").alias("_km"))
    found = certain.unionByName(exact)
    return found.join(pl.select("_pid", "city", "country"), "_pid").select(
        F.col("_key").alias(key), F.col("_pid").alias("place_id"), "city", "country", F.col("_km").alias("km"))


def stop_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and country of the known place nearest to each stop with coordinates."""
    t = Tables(spark, tables_dir)
    places = t.gazetteer.where("label = 'place'").select(F.col("entry_id").alias("place_id"), F.col("phrase").alias("city"),
                                                         "country", "latitude", "longitude")
    return reverse_geocode(valid_stops(t.delivery_stops), places).withColumnRenamed("place_id", "entry_id")


def _assign(loads: pd.DataFrame, fleet: pd.DataFrame) -> pd.DataFrame:
    fleet = fleet.sort_values("vehicle_id")
    used: set = set()
    out = []
    for r in loads.sort_values("cluster_id").itertuples(index=False):
        pick = None
        for v in fleet.itertuples(index=False):
            if v.vehicle_id in used or v.max_weight_kg < r.weight_kg or (v.max_stops is not None and v.max_stops < r.stops):
                continue
            pick = v.vehicle_id
            break
        if pick is not None:
            used.add(pick)
        out.append((r.plan_id, r.cluster_id, pick))
    return pd.DataFrame(out, columns=["plan_id", "cluster_id", "vehicle_id"])


def assign_vehicles(loads: DataFrame, fleet: DataFrame) -> DataFrame:
    """For each plan, in cluster order, the first unused active vehicle of the depot (by
    vehicle id) that carries the cluster's weight and stop count, else NULL.

    ``loads`` has ``plan_id, depot, cluster_id, weight_kg, stops``.  The depot's
    vehicles are paired with each of its plans and every plan is one cogroup.
    """
    ship_package(loads.sparkSession)
    plans = loads.select(F.col("plan_id").alias("_plan"), F.col("depot").alias("_depot")).distinct()
    f = fleet.where(F.col("active")).join(plans, F.col("depot") == F.col("_depot")).select(
        F.col("_plan").alias("plan_id"), "vehicle_id", "max_weight_kg", "max_stops")
    l_ = loads.select("plan_id", "cluster_id", F.col("weight_kg").cast("double"), F.col("stops").cast("long"))
    return l_.groupBy("plan_id").cogroup(f.groupBy("plan_id")).applyInPandas(
        _assign, "plan_id string, cluster_id int, vehicle_id string")


def _insert(new: pd.DataFrame, clusters: pd.DataFrame) -> pd.DataFrame:
    room = (clusters["capacity_kg"] - clusters["load_kg"]).to_numpy(dtype=float)
    places = clusters["free_stops"].to_numpy(dtype=float)
    clat, clon = clusters["c_lat"].to_numpy(), clusters["c_lon"].to_numpy()
    cid = clusters["cluster_id"].to_numpy()
    out = []
    for r in new.sort_values("stop_id").itertuples(index=False):
        if len(cid) == 0 or r.latitude is None or np.isnan(r.latitude):
            out.append((r.stop_id, r.plan_id, None, None))
            continue
        d = _hav(r.latitude, r.longitude, clat, clon)
        ok = (room >= r.weight_kg) & (places >= 1)
        if not ok.any():
            out.append((r.stop_id, r.plan_id, None, None))
            continue
        cand = np.where(ok)[0]
        i = cand[np.lexsort((cid[cand], d[cand]))[0]]
        room[i] -= r.weight_kg
        places[i] -= 1
        out.append((r.stop_id, r.plan_id, int(cid[i]), float(d[i])))
    return pd.DataFrame(out, columns=["stop_id", "plan_id", "cluster_id", "km"])


def insert_stops(new: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add new stops (``stop_id, plan_id, latitude, longitude, weight_kg``), in stop order,
    to the nearest cluster centre (``plan_id, cluster_id, c_lat, c_lon, load_kg,
    capacity_kg`` and, where the number of stops is limited, ``free_stops``) that still has
    room; a stop no cluster can take stays unassigned (NULL).  Room used by one new stop is seen by the next, so each plan is one cogroup."""
    ship_package(new.sparkSession)
    n = new.select("stop_id", "plan_id", F.col("latitude").cast("double"), F.col("longitude").cast("double"),
                   F.coalesce(F.col("weight_kg"), F.lit(0.0)).cast("double").alias("weight_kg"))
    c = clusters.select("plan_id", "cluster_id", "c_lat", "c_lon", F.col("load_kg").cast("double"),
                        F.col("capacity_kg").cast("double"),
                        (F.col("free_stops") if "free_stops" in clusters.columns else F.lit(float("inf"))).cast("double").alias("free_stops"))
    return n.groupBy("plan_id").cogroup(c.groupBy("plan_id")).applyInPandas(
        _insert, "stop_id long, plan_id string, cluster_id int, km double")


def distance_savings(trips: DataFrame, price_per_litre: float, speed_kmh: float = 100.0,
                     km_per_litre: float = 13.0) -> DataFrame:
    """Road distance (an input, ``road_km``) minus the straight line between
    ``start_lat/start_lon`` and ``end_lat/end_lon``, as kilometres, minutes at
    ``speed_kmh``, litres at ``km_per_litre`` and fuel cost."""
    straight = haversine_km("start_lat", "start_lon", "end_lat", "end_lon")
    t = trips.withColumn("straight_km", straight).withColumn("extra_km", F.col("road_km") - F.col("straight_km"))
    return t.withColumn("extra_minutes", F.col("extra_km") / speed_kmh * 60) \
        .withColumn("extra_litres", F.col("extra_km") / km_per_litre) \
        .withColumn("extra_cost", F.col("extra_litres") * price_per_litre)


def fleet_status(drivers: DataFrame, hubs: DataFrame) -> DataFrame:
    """Driver state flags (active, suspended, on shift, has a permitted hub) and the branch
    of the first permitted hub; drivers are ``driver_id, status, on_shift,
    permitted_hubs`` (array of hub ids), hubs are ``hub_id, branch``."""
    status = F.lower(F.trim("status"))
    d = drivers.select("*", (status == "active").alias("is_active"), (status == "suspended").alias("is_suspended"),
                       F.coalesce(F.col("on_shift"), F.lit(False)).alias("is_on_shift"),
                       (F.coalesce(F.size("permitted_hubs"), F.lit(0)) > 0).alias("has_hub"),
                       F.try_element_at("permitted_hubs", F.lit(1)).alias("_hub"))
    h = hubs.select(F.col("hub_id").alias("_hub"), "branch").dropDuplicates(["_hub"])
    return d.join(h, "_hub", "left").withColumnRenamed("_hub", "first_hub")
