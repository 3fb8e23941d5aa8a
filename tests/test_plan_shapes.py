"""Physical plan shapes that matter at scale: filters and column pruning reach the
Parquet scan, exact searches never form a cross product, and shares need no
single-partition window."""

import datetime as dt

from pyspark.sql import functions as F

from marketlens.operators.neighbours import nearest
from marketlens.operators.relational import cumulative_by_value, global_position
from marketlens.operators.reshape import frequency_table
from marketlens.plans.orders import distinct_orders, order_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_exact_search_plans_cogroup_without_cross_product(spark, sf_small):
    emb = spark.read.parquet(f"{sf_small}/embeddings.parquet")
    vecs = emb.select(F.col("vec_id").alias("_id"), F.col("embedding").alias("_vec"))
    plan = _plan(nearest(vecs, vecs.where(F.col("_id") % 10 == 0), 5))
    assert "FlatMapCoGroupsInPandas" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_positions_meet_their_bounds_without_cross_product(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(1000).withColumn("weight", F.lit(1))
        for placed in (global_position(df, "id", [], descending=False), cumulative_by_value(df, "id", "weight", descending=False)):
            assert "CartesianProduct" not in _plan(placed)
            assert all(row.id + 1 == row[-1] for row in placed.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_value_shares_have_no_single_partition_window(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/payments.parquet")
    plan = _plan(frequency_table(df, "currency"))
    assert "Window" not in plan


def test_latest_load_wins_whatever_fields_are_read(spark, sf_tiny):
    schema = spark.read.parquet(f"{sf_tiny}/shop_orders.parquet").schema
    day = dt.datetime(2024, 5, 1)

    def order(order_id, customer, channel, loaded, *items):
        row = dict.fromkeys(schema.names) | {"order_id": order_id, "customer_id": customer, "channel": channel,
                                             "placed_at": day, "loaded_at": loaded}
        row["items"] = [(n, 7, 100, "retail", q, 1.0, float(q), "shipped") for n, q in items] if items != (None,) else None
        return tuple(row[c] for c in schema.names)

    later = day + dt.timedelta(days=1)
    orders = spark.createDataFrame([
        order(1, 9, "web", day, (1, 5), (2, 6)), order(1, 3, "app", later, (1, 2)),   # a later version with fewer lines
        order(2, 4, "web", day, (1, 8)), order(2, 4, "web", day, (1, 8)),             # loaded twice
        order(3, 5, "web", None, (1, 1)), order(3, 6, None, day, None),               # the dated load has no items
    ], schema)
    assert {(r.order_id, r.channel) for r in distinct_orders(orders, ["channel"]).collect()} == \
        {(1, "app"), (2, "web"), (3, None)}
    whole = {(r.order_item_id, r.customer_id, r.quantity) for r in order_lines(orders).collect()}
    narrow = order_lines(orders, ["order_item_id", "customer_id", "quantity"])
    assert narrow.columns == ["order_item_id", "customer_id", "quantity"]
    assert {tuple(r) for r in narrow.collect()} == whole == {(101, 3, 2), (201, 4, 8)}
