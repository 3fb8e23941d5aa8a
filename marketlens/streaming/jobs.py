"""Streaming jobs over the marketplace feeds.

Each ``*_stream`` function turns a streaming DataFrame into the stream to be
written; each ``stream_*`` job of (spark, tables_dir) replays a table folder as a
stream into a fresh output and checkpoint under the shared work folder and
returns what the sink holds.  History comes in slices of bounded size by event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.clickstream import IMPRESSION_COLUMNS, flatten_impressions, is_real_traffic, parseable
from marketlens.plans.orders import ORDER_ITEM_STATE_COLUMNS, change_rows
from marketlens.plans.payments import amount_decimal, is_deposit
from marketlens.session import fresh_dir
from marketlens.sources.tables import Tables
from marketlens.streaming.runner import latest_from_log, replay, run_append, run_updates

LATENESS = "4 days"


# 1 January 2100 in epoch milliseconds: the time of the heartbeat that ends a replay.
FAR_FUTURE = 4_102_444_800_000


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_dir(spark, "streams", name)
    return f"{base}/out", f"{base}/checkpoint"


# ---------------------------------------------------------------- deposits

def velocity_stream(payments: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Deposits per user in one-day tumbling event-time windows (UTC midnight aligned)."""
    d = (payments.withColumn("event_time", F.timestamp_millis("created_ms"))
         .withWatermark("event_time", lateness).where(is_deposit()))
    agg = d.groupBy("user_id", F.window("event_time", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("deposits"), F.sum(amount_decimal()).alias("_amount"),
        F.collect_set("currency").alias("_currencies"))
    return agg.select("user_id", F.to_date(F.col("w.start")).alias("day"), "deposits",
                      F.col("_amount").cast("decimal(28,8)").alias("amount"),
                      F.size("_currencies").cast("long").alias("currencies"))


def stream_deposit_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every finished day; a day is finished when the watermark has passed it."""
    out, ck = _paths(spark, "deposit_velocity")
    payments = Tables(spark, tables_dir).payments
    heartbeat = payments.where(is_deposit()).limit(1).withColumn("created_ms", F.lit(FAR_FUTURE))
    replay(payments, "created_ms", lambda stream: run_append(velocity_stream(stream), out, ck), heartbeat)
    return spark.read.schema("user_id long, day date, deposits long, amount decimal(28,8), currencies long").parquet(out)


# ---------------------------------------------------------------- impressions

EVENT_MILLIS = "payload.event_timestamp"


def with_event_time(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Device event time (epoch milliseconds, UTC) with the lateness allowance as watermark."""
    return (events.withColumn("_event_time", F.timestamp_millis("payload.event_timestamp"))
            .withWatermark("_event_time", lateness))


def impressions_stream(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Real-traffic impressions, each event_id once within the allowance, payload flattened."""
    e = with_event_time(events, lateness).where(parseable(events) & is_real_traffic())
    e = e.dropDuplicatesWithinWatermark(["event_id"])
    return flatten_impressions(e).select(*IMPRESSION_COLUMNS)


def stream_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _paths(spark, "impressions")
    replay(Tables(spark, tables_dir).page_impressions, EVENT_MILLIS,
           lambda stream: run_append(impressions_stream(stream), out, ck, ["event_day"]))
    return spark.read.parquet(out).select(*IMPRESSION_COLUMNS)


# ---------------------------------------------------------------- sessions

def sessions_stream(events: DataFrame, gap: str = "30 minutes", lateness: str = LATENESS) -> DataFrame:
    """Closed sessions of known users: events split at gaps above ``gap`` (session windows)."""
    e = with_event_time(events, lateness).where(F.col("user_id").isNotNull() & parseable(events))
    e = e.dropDuplicatesWithinWatermark(["event_id"])
    s = e.groupBy("user_id", F.session_window("_event_time", gap).alias("sw")).agg(
        F.min("_event_time").alias("session_start"), F.max("_event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_name") == "product_view").alias("product_views"))
    return s.select("user_id", "session_start", "session_end", "events", "product_views")


def stream_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every session once its gap has passed; the end of the replay closes the last ones."""
    out, ck = _paths(spark, "sessions")
    events = Tables(spark, tables_dir).page_impressions
    heartbeat = (events.where(F.col("user_id").isNotNull() & parseable(events)).limit(1).withColumn("event_id", F.lit("heartbeat"))
                 .withColumn("payload", F.col("payload").withField("event_timestamp", F.lit(FAR_FUTURE))))
    replay(events, EVENT_MILLIS, lambda stream: run_append(sessions_stream(stream), out, ck), heartbeat)
    return spark.read.schema("user_id long, session_start timestamp, session_end timestamp, events long, product_views long").parquet(out)


# ---------------------------------------------------------------- change log

def latest_items_stream(log: DataFrame) -> DataFrame:
    """One state row per order line holding its newest image (updated_at, insert_time, 'u' over 'c')."""
    rows = change_rows(log)
    cols = [c for c in ORDER_ITEM_STATE_COLUMNS if c != "order_item_id"]
    order = F.struct(F.col("updated_at"), F.col("insert_time"), (F.col("op") == "u").cast("int"), F.col("op"),
                     F.col("status"), F.col("return_reason"), F.col("quantity"), F.col("product_line_id"),
                     F.col("order_id"))
    agg = rows.groupBy("order_item_id").agg(F.max_by(F.struct(*cols), order).alias("_r"))
    return agg.select("order_item_id", *[F.col("_r")[c].alias(c) for c in cols])


def stream_latest_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the current order-line table from the change log; publish it as a new version."""
    out, ck = _paths(spark, "order_items")
    replay(Tables(spark, tables_dir).order_item_log, "unix_millis(insert_time)",
           lambda stream: run_updates(latest_items_stream(stream), out, ck))
    current = latest_from_log(spark, out, ["order_item_id"]).select(*ORDER_ITEM_STATE_COLUMNS)
    published = out.rsplit("/", 1)[0] + "/current"
    current.write.mode("overwrite").parquet(published)
    return spark.read.parquet(published).select(*ORDER_ITEM_STATE_COLUMNS)


# ---------------------------------------------------------------- prices

def recent_prices_stream(events: DataFrame, window: str = "24 hours", slide: str = "6 hours",
                         lateness: str = LATENESS) -> DataFrame:
    """Last observed price per product and seller over a sliding look-back window."""
    imp = impressions_stream(events, lateness).where(
        F.col("product_line_id").isNotNull() & F.col("purchase_price").isNotNull())
    agg = imp.groupBy(F.window("event_time", window, slide).alias("w"), "product_line_id", "seller_id").agg(
        F.max_by("purchase_price", F.struct("event_time", "purchase_price")).alias("last_price"),
        F.count(F.lit(1)).alias("observations"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "product_line_id", "seller_id", "last_price", "observations")


def stream_recent_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _paths(spark, "recent_prices")
    replay(Tables(spark, tables_dir).page_impressions, EVENT_MILLIS,
           lambda stream: run_updates(recent_prices_stream(stream), out, ck))
    return latest_from_log(spark, out, ["window_start", "product_line_id", "seller_id"]).select(
        "window_start", "window_end", "product_line_id", "seller_id", "last_price", "observations")


def recent_prices_batch(imp: DataFrame, hours: int = 24, slide_hours: int = 6) -> DataFrame:
    """Batch twin: each observation falls in ``hours / slide_hours`` overlapping windows."""
    p = imp.where(F.col("product_line_id").isNotNull() & F.col("purchase_price").isNotNull())
    w = p.select("*", F.window("event_time", f"{hours} hours", f"{slide_hours} hours").alias("w"))
    return w.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "product_line_id", "seller_id").agg(
        F.max_by("purchase_price", F.struct("event_time", "purchase_price")).alias("last_price"),
        F.count(F.lit(1)).alias("observations"))


# ---------------------------------------------------------------- buy box pairs

def _offers(events: DataFrame, marketplace: bool, lateness: str, only_buybox: bool) -> DataFrame:
    e = with_event_time(events, lateness).where(parseable(events))
    e = e.where(F.col("payload.data.product.market_place_listing") == F.lit(marketplace))
    if only_buybox:
        e = e.where(F.col("event_name") == "buybox_impression")
    e = e.dropDuplicatesWithinWatermark(["event_id"])
    return e.select("event_id", F.col("_event_time").alias("t"),
                    F.col("payload.data.product.product_line_id").alias("product_line_id"),
                    F.col("payload.data.product.purchase_price").alias("price"))


def buybox_pairs_stream(winner_events: DataFrame, retail_events: DataFrame, hours: int = 2,
                        lateness: str = LATENESS) -> DataFrame:
    """Marketplace-won featured offers paired with retail sightings of the same product
    within ``hours`` either side (a watermarked stream-stream interval join).

    Both sides also meet on a stretch of time, with each sighting copied to the stretches
    beside its own, so a product with many events is spread over tasks.
    """
    stretch = F.floor(F.unix_seconds("t") / F.lit(hours * 3600))
    w = _offers(winner_events, True, lateness, True).withColumn("stretch", stretch).alias("w")
    r = _offers(retail_events, False, lateness, False).withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1))).alias("r")
    cond = ((F.col("w.product_line_id") == F.col("r.product_line_id")) & (F.col("w.stretch") == F.col("r.stretch"))
            & (F.col("r.t") >= F.col("w.t") - F.expr(f"INTERVAL {hours} HOURS"))
            & (F.col("r.t") <= F.col("w.t") + F.expr(f"INTERVAL {hours} HOURS")))
    return w.join(r, cond, "inner").select(
        F.col("w.event_id").alias("winner_event_id"), F.col("r.event_id").alias("retail_event_id"),
        F.col("w.product_line_id").alias("product_line_id"), F.col("w.t").alias("winner_time"),
        F.col("r.t").alias("retail_time"), F.col("w.price").alias("winner_price"),
        F.col("r.price").alias("retail_price"))


def stream_buybox_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _paths(spark, "buybox_pairs")
    replay(Tables(spark, tables_dir).page_impressions, EVENT_MILLIS,
           lambda stream: run_append(buybox_pairs_stream(stream, stream), out, ck))
    return spark.read.parquet(out)


def buybox_pairs_batch(events: DataFrame, hours: int = 2) -> DataFrame:
    """Batch twin of the interval join, equi-joined on (product, time bucket).

    Retail sightings are copied into the neighbouring buckets, so a hot product's
    rows spread over many join keys instead of one.
    """
    e = events.where(parseable(events)).dropDuplicates(["event_id"]).select(
        "event_id", "event_name", F.timestamp_millis("payload.event_timestamp").alias("t"),
        F.col("payload.data.product.product_line_id").alias("product_line_id"),
        F.col("payload.data.product.purchase_price").alias("price"),
        F.col("payload.data.product.market_place_listing").alias("mp"))
    width = hours * 3600
    bucket = F.floor(F.unix_seconds("t") / F.lit(width))
    w = e.where((F.col("event_name") == "buybox_impression") & (F.col("mp") == F.lit(True))).withColumn("_b", bucket)
    r = (e.where(F.col("mp") == F.lit(False))
         .withColumn("_b", F.explode(F.array(bucket - 1, bucket, bucket + 1))))
    j = w.alias("w").join(r.alias("r"), ["product_line_id", "_b"]).where(
        (F.col("r.t") >= F.col("w.t") - F.expr(f"INTERVAL {hours} HOURS"))
        & (F.col("r.t") <= F.col("w.t") + F.expr(f"INTERVAL {hours} HOURS")))
    return j.select(F.col("w.event_id").alias("winner_event_id"), F.col("r.event_id").alias("retail_event_id"),
                    "product_line_id", F.col("w.t").alias("winner_time"), F.col("r.t").alias("retail_time"),
                    F.col("w.price").alias("winner_price"), F.col("r.price").alias("retail_price")).distinct()
