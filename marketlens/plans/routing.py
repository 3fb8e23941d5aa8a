"""Round trips of delivery vehicles, and late stops that join trips already planned."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.delivery import _hav, cluster_table, insert_stops, nearest_neighbour_route, plan_centroids, valid_stops
from marketlens.session import ship_package
from marketlens.sources.tables import Tables

# Kilometres that a change must save to be made, so that rounding never drives it.
LEAST_GAIN = 1e-7


def shorten(route: np.ndarray, km: np.ndarray) -> np.ndarray:
    """Shorten a round trip until no reversed stretch, exchanged pair or moved stop helps.

    ``route`` lists places by number and starts and ends at the depot, place 0; ``km``
    holds their distances.  Each step makes the best change of all.
    """
    route = route.copy()
    n = len(route) - 2
    if n < 2:
        return route
    i, j = np.triu_indices(n, 1)
    i, j = i + 1, j + 1
    apart = j > i + 1
    out, to = np.nonzero(~np.eye(n + 1, dtype=bool)[1:])  # stop out + 1 moves between places to and to + 1
    out = out + 1
    elsewhere = to != out - 1
    out, to = out[elsewhere], to[elsewhere]
    while True:
        at, before, after = route[1:-1], route[:-2], route[2:]
        leg = km[route[:-1], route[1:]]
        reverse = km[route[i - 1], route[j]] + km[route[i], route[j + 1]] - leg[i - 1] - leg[j]
        exchange = np.where(apart, km[route[i - 1], route[j]] + km[route[j], route[i + 1]] + km[route[j - 1], route[i]] + km[route[i], route[j + 1]]
                            - leg[i - 1] - leg[i] - leg[j - 1] - leg[j], 0)
        closed = km[before, after] - km[before, at] - km[at, after]
        move = closed[out - 1] + km[route[to], route[out]] + km[route[out], route[to + 1]] - leg[to]
        gains = [c.min(initial=0) for c in (reverse, exchange, move)]
        kind = int(np.argmin(gains))
        if gains[kind] > -LEAST_GAIN:
            return route
        if kind == 0:
            k = int(np.argmin(reverse))
            route[i[k]:j[k] + 1] = route[i[k]:j[k] + 1][::-1]
        elif kind == 1:
            k = int(np.argmin(exchange))
            route[[i[k], j[k]]] = route[[j[k], i[k]]]
        else:
            k = int(np.argmin(move))
            stop = route[out[k]]
            route = np.insert(np.delete(route, out[k]), to[k] + (to[k] < out[k]), stop)


def plan_routes(stops: pd.DataFrame) -> pd.DataFrame:
    """The round trips of one plan, each from the centroid through a vehicle's stops and back."""
    trips = [stops[stops["cluster_id"].isna()].assign(visit_no=None, leg_km=None, route_km=None)]
    for _, trip in stops[stops["cluster_id"].notna()].groupby("cluster_id"):
        trip = trip.set_index("stop_id", drop=False).loc[nearest_neighbour_route(trip)["stop_id"]]
        lat, lon = np.r_[trip["c_lat"].iloc[0], trip["latitude"]], np.r_[trip["c_lon"].iloc[0], trip["longitude"]]
        km = _hav(lat[:, None], lon[:, None], lat, lon)
        route = shorten(np.r_[np.arange(len(trip) + 1), 0], km)
        legs = km[route[:-1], route[1:]]
        trips.append(trip.iloc[route[1:-1] - 1].assign(visit_no=np.arange(1, len(trip) + 1), leg_km=legs[:-1], route_km=legs.sum()))
    columns = ["stop_id", "plan_id", "cluster_id", "vehicle_id", "visit_no", "leg_km", "route_km"]
    return pd.concat([trip[columns] for trip in trips if len(trip)]).astype({"cluster_id": "Int32", "visit_no": "Int32", "leg_km": float, "route_km": float})


def route_table(stops: DataFrame, clusters: DataFrame) -> DataFrame:
    """Visiting order, legs and length of the round trip of every cluster; a plan is one group."""
    ship_package(stops.sparkSession)
    placed = (clusters.join(valid_stops(stops).select("stop_id", "latitude", "longitude"), "stop_id")
              .join(plan_centroids(stops), "plan_id"))
    return placed.groupBy("plan_id").applyInPandas(
        plan_routes, "stop_id long, plan_id string, cluster_id int, vehicle_id string, visit_no int, leg_km double, route_km double")


def plan_delivery_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which vehicle takes which stops of the day, in which order, on a short round trip."""
    t = Tables(spark, tables_dir)
    return route_table(t.delivery_stops, cluster_table(t.delivery_stops, t.fleet))


def add_late_stops(planned: DataFrame, late: DataFrame, fleet: DataFrame) -> DataFrame:
    """Clusters of the planned stops, and the cluster that each late stop joins.

    Late stops go one by one, by ``stop_id``, to the nearest cluster of their plan whose
    vehicle has room for another stop and its weight.  Planned stops stay where they are.
    """
    clusters = cluster_table(planned, fleet)
    room = (clusters.where("cluster_id is not null").join(planned.select("stop_id", "latitude", "longitude", "weight_kg"), "stop_id")
            .groupBy("plan_id", "cluster_id", "vehicle_id")
            .agg(F.avg("latitude").alias("c_lat"), F.avg("longitude").alias("c_lon"), F.sum("weight_kg").alias("load_kg"), F.count(F.lit(1)).alias("stops"))
            .join(fleet.select("vehicle_id", F.col("max_weight_kg").alias("capacity_kg"), "max_stops"), "vehicle_id")
            .withColumn("free_stops", F.col("max_stops") - F.col("stops")))
    joined = insert_stops(valid_stops(late), room).join(room.select("plan_id", "cluster_id", "vehicle_id"), ["plan_id", "cluster_id"], "left")
    columns = ["stop_id", "plan_id", "is_late", "cluster_id", "vehicle_id"]
    return clusters.withColumn("is_late", F.lit(False)).select(columns).union(joined.withColumn("is_late", F.lit(True)).select(columns))
