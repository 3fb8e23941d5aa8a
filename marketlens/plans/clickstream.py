"""Clickstream jobs: ingestion of raw page impressions, sessions, engagement,
featured-offer (buy box) reports, observed prices and search terms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import day_of_week, month_key
from marketlens.functions.text import normalize_term
from marketlens.operators.relational import band, top_k_per_group
from marketlens.plans.common import product_hierarchy
from marketlens.plans.orders import sales_lines
from marketlens.session import job_dir, path_tag
from marketlens.sources.files import read_written, write_table
from marketlens.sources.tables import Tables

REAL_APPS = ("web", "android", "ios")
NON_HUMAN_AGENTS = ("bot", "crawler", "python-requests")

IMPRESSION_COLUMNS = [
    "event_id", "event_time", "event_day", "log_time", "user_id", "session_id", "event_name", "app",
    "url", "product_line_id", "seller_id", "purchase_price", "in_stock", "market_place_listing", "n_offers",
]


def is_real_traffic(apps=REAL_APPS, agents=NON_HUMAN_AGENTS) -> Column:
    """Known app (NULL app is dropped) and a user agent that is no crawler or script.

    A NULL URL does not disqualify a row.
    """
    ua = F.lower(F.coalesce(F.col("user_agent"), F.lit("")))
    ok = F.col("app").isin(list(apps))
    for a in agents:
        ok = ok & ~ua.contains(a)
    return F.coalesce(ok, F.lit(False))


def parseable(events: DataFrame) -> Column:
    return F.col("payload").isNotNull() & F.col("payload.event_timestamp").isNotNull()


def flatten_impressions(events: DataFrame) -> DataFrame:
    """Payload fields to flat columns; event time from the device's epoch milliseconds.

    A stream brings that time as ``_event_time`` with its watermark, which later windows need.
    """
    prod = F.col("payload.data.product")
    et = F.col("_event_time") if "_event_time" in events.columns else F.timestamp_millis("payload.event_timestamp")
    return events.select(
        "event_id", et.alias("event_time"), F.to_date(et).alias("event_day"), "log_time", "user_id",
        "session_id", "event_name", "app", "url",
        prod["product_line_id"].alias("product_line_id"), prod["seller_id"].alias("seller_id"),
        prod["purchase_price"].alias("purchase_price"), prod["in_stock"].alias("in_stock"),
        prod["market_place_listing"].alias("market_place_listing"),
        F.coalesce(F.size("payload.data.products"), F.lit(0)).cast("int").alias("n_offers"))


def impressions(events: DataFrame) -> DataFrame:
    """Real-traffic impressions, each event_id once, payload flattened."""
    real = events.where(is_real_traffic()).dropDuplicates(["event_id"])
    return flatten_impressions(real)


def impressions_path(spark: SparkSession, tables_dir: str) -> str:
    return job_dir(spark, "tables", path_tag(tables_dir), "impressions")


def ingest_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw clickstream to a day-partitioned impressions table.

    Rows whose payload cannot be read go to a quarantine table instead; days are
    replaced on rerun (dynamic partition overwrite), never doubled.
    """
    raw = Tables(spark, tables_dir).page_impressions
    base = impressions_path(spark, tables_dir)
    write_table(raw.where(~parseable(raw)).withColumn("quarantined_because", F.lit("payload unreadable")),
                base + "_quarantine", mode="overwrite")
    good = impressions(raw.where(parseable(raw)))
    write_table(good, base, mode="overwrite", partition_by=["event_day"], dynamic_partitions=True)
    return read_written(spark, base).select(*IMPRESSION_COLUMNS)


# ---------------------------------------------------------------- sessions

def sessionize(events: DataFrame, gap_minutes: int = 30, chunk: str = "hour",
               counts: dict[str, Column] | None = None) -> DataFrame:
    """Split each user's events into sessions at gaps above ``gap_minutes``.

    One user may send a large share of all events, so the per-user ordering is
    done in two steps: sessions are cut inside (user, hour) chunks in parallel,
    then the chunk-level sessions (a few per hour) are merged across chunk
    boundaries where the gap is small.  ``events`` has user_id and event_time;
    ``counts`` maps output names to 0/1 columns to be summed per session.
    """
    counts = counts or {}
    gap = gap_minutes * 60 * 1_000_000
    ev = events.select("user_id", F.unix_micros("event_time").alias("_t"),
                       F.date_trunc(chunk, "event_time").alias("_chunk"),
                       *[c.cast("long").alias(n) for n, c in counts.items()])
    w = Window.partitionBy("user_id", "_chunk").orderBy("_t")
    ev = ev.withColumn("_new", F.when(F.lag("_t").over(w).isNull() | (F.col("_t") - F.lag("_t").over(w) > gap), 1)
                       .otherwise(0))
    ev = ev.withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    local = ev.groupBy("user_id", "_chunk", "_local").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.count(F.lit(1)).alias("events"),
        *[F.sum(n).alias(n) for n in counts])
    w2 = Window.partitionBy("user_id").orderBy("_start")
    prev_end = F.lag("_end").over(w2)
    local = local.withColumn("_new", F.when(prev_end.isNull() | (F.col("_start") - prev_end > gap), 1).otherwise(0))
    local = local.withColumn("_sid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    sess = local.groupBy("user_id", "_sid").agg(
        F.min("_start").alias("_s"), F.max("_end").alias("_e"), F.sum("events").alias("events"),
        *[F.sum(n).alias(n) for n in counts])
    return sess.select("user_id", F.timestamp_micros("_s").alias("session_start"),
                       F.timestamp_micros("_e").alias("session_end"),
                       F.col("events").cast("long"), *[F.col(n).cast("long") for n in counts])


def user_events(events: DataFrame) -> DataFrame:
    """Distinct events of known users with their device event time."""
    return (events.where(F.col("user_id").isNotNull()).dropDuplicates(["event_id"])
            .where(F.col("payload.event_timestamp").isNotNull())
            .select("user_id", "event_name", F.timestamp_millis("payload.event_timestamp").alias("event_time")))


def session_table(events: DataFrame) -> DataFrame:
    return sessionize(user_events(events),
                      counts={"product_views": (F.col("event_name") == "product_view").cast("int")})


def sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User sessions (batch form of the streaming sessionizer)."""
    return session_table(Tables(spark, tables_dir).page_impressions)


def session_activity_table(events: DataFrame) -> DataFrame:
    """Total minutes and count of real-traffic sessions by buyer/browser and week part."""
    real = events.where(is_real_traffic())
    s = sessionize(user_events(real), counts={"_carts": (F.col("event_name") == "add_to_cart").cast("int")})
    weekend = day_of_week("session_start").isin(4, 5, 6)
    return (s.groupBy(F.when(F.col("_carts") > 0, "buyer").otherwise("browser").alias("activity"),
                      F.when(weekend, "weekend").otherwise("weekday").alias("week_part"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum((F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(60_000_000.0))
                 .alias("total_minutes")))


def session_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_activity_table(Tables(spark, tables_dir).page_impressions)


# ---------------------------------------------------------------- engagement and prices

PRICE_EDGES = [0, 100, 250, 500, 1000]
PRICE_BANDS = ["0-100", "100-250", "250-500", "500-1000", "1000+"]


def seller_type_of(flag: str = "market_place_listing") -> Column:
    return F.when(F.col(flag), "marketplace").when(~F.col(flag), "retail")


def pageviews_table(imp: DataFrame, products: DataFrame) -> DataFrame:
    views = imp.where((F.col("event_name") == "product_view") & F.col("product_line_id").isNotNull())
    joined = views.join(product_hierarchy(products), "product_line_id", "left")
    return joined.groupBy(
        "event_day", "division", "department", seller_type_of().alias("seller_type"),
        band("purchase_price", PRICE_EDGES, PRICE_BANDS, closed="right").alias("price_band"),
    ).agg(F.count(F.lit(1)).alias("views"), F.count_distinct("product_line_id").alias("products"))


def pageviews_by_price_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pageviews_table(impressions(t.page_impressions), t.product_lines)


def engagement_table(imp: DataFrame) -> DataFrame:
    e = imp.where(F.col("product_line_id").isNotNull())
    n = F.col("event_name")
    return e.groupBy("event_day", "product_line_id").agg(
        F.count_if(n == "product_view").alias("views"), F.count_if(n == "add_to_cart").alias("cart_adds"),
        F.count_if(n == "add_to_wishlist").alias("wishlist_adds"),
        F.count_if(n == "buybox_impression").alias("buybox"), F.count_distinct("user_id").alias("users"))


def product_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement_table(impressions(Tables(spark, tables_dir).page_impressions))


def observed_price_table(imp: DataFrame) -> DataFrame:
    """Last price shown per product, seller and day (latest time, then highest price)."""
    p = imp.where(F.col("product_line_id").isNotNull() & F.col("purchase_price").isNotNull())
    return p.groupBy("event_day", "product_line_id", "seller_id").agg(
        F.max_by("purchase_price", F.struct("event_time", "purchase_price")).alias("last_price"),
        F.max("event_time").alias("last_seen_at"), F.min("purchase_price").alias("min_price"),
        F.max("purchase_price").alias("max_price"), F.count(F.lit(1)).alias("observations"))


def observed_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observed_price_table(impressions(Tables(spark, tables_dir).page_impressions))


def price_drop_table(observed: DataFrame, min_pct: float = 5.0) -> DataFrame:
    """Days on which a key's last price fell more than ``min_pct`` from its previous observed day."""
    w = Window.partitionBy("product_line_id", "seller_id").orderBy("event_day")
    d = observed.select("event_day", "product_line_id", "seller_id",
                        F.lag("last_price").over(w).alias("old_price"), F.col("last_price").alias("new_price"))
    d = d.where(F.col("old_price") > 0).withColumn(
        "drop_pct", (F.col("old_price") - F.col("new_price")) / F.col("old_price") * 100)
    return d.where(F.col("drop_pct") > min_pct)


def price_drop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_drop_table(observed_price_table(impressions(Tables(spark, tables_dir).page_impressions)))


# ---------------------------------------------------------------- buy box

def retail_rivals(product: Column, offers: Column) -> Column:
    """Rival offers for the same product from the retail side."""
    return F.filter(offers, lambda o: (o["market_place_listing"] == F.lit(False))
                    & (o["product_line_id"] == product["product_line_id"]))


def buybox_loss_table(events: DataFrame, as_of=dt.datetime(2024, 12, 31), lookback_hours: int = 2) -> DataFrame:
    """Products whose featured offer is held by a marketplace seller against a retail rival.

    Latest qualifying event per product in ``[as_of - lookback, as_of)``.
    """
    et = F.timestamp_millis("payload.event_timestamp")
    lo = as_of - dt.timedelta(hours=lookback_hours)
    e = (events.where(F.col("event_name") == "buybox_impression")
         .where(F.col("payload.event_timestamp") >= int(lo.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
         .where(F.col("payload.event_timestamp") < int(as_of.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
         .dropDuplicates(["event_id"]))
    prod = F.col("payload.data.product")
    rivals = retail_rivals(prod, F.col("payload.data.products"))
    q = (e.where(prod["market_place_listing"] == F.lit(True))
         .select("event_id", et.alias("event_time"), prod.alias("p"), rivals.alias("r"))
         .where(F.size("r") > 0)
         .select("event_id", "event_time", F.col("p.product_line_id").alias("product_line_id"),
                 F.col("p.seller_id").alias("winner_seller_id"), F.col("p.purchase_price").alias("winner_price"),
                 F.col("p.in_stock").alias("winner_in_stock"),
                 F.array_min(F.transform("r", lambda o: o["purchase_price"])).alias("retail_price"),
                 F.coalesce(F.exists("r", lambda o: F.coalesce(o["in_stock"], F.lit(False))),
                            F.lit(False)).alias("retail_in_stock")))
    cols = ["event_time", "winner_seller_id", "winner_price", "winner_in_stock", "retail_price", "retail_in_stock"]
    best = q.groupBy("product_line_id").agg(
        F.min_by(F.struct(*cols), F.struct((-F.unix_micros("event_time")).alias("_t"), F.col("event_id")))
        .alias("_b"), F.count(F.lit(1)).alias("events"))
    return best.select("product_line_id", *[F.col("_b")[c].alias(c) for c in cols], "events")


def buybox_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buybox_loss_table(Tables(spark, tables_dir).page_impressions)


def buybox_win_table(events: DataFrame) -> DataFrame:
    imp = impressions(events.where(F.col("event_name") == "buybox_impression"))
    b = imp.where(F.col("product_line_id").isNotNull() | F.col("market_place_listing").isNotNull()
                  | F.col("seller_id").isNotNull() | F.col("purchase_price").isNotNull())
    return b.groupBy(month_key("event_time").alias("month"), seller_type_of().alias("seller_type")).agg(
        F.count(F.lit(1)).alias("impressions"), F.count_distinct("product_line_id").alias("products"))


def buybox_win_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = Tables(spark, tables_dir).page_impressions
    return buybox_win_table(ev.where(F.col("payload.data.product").isNotNull()))


# ---------------------------------------------------------------- search terms

def search_term_table(events: DataFrame, k: int = 50) -> DataFrame:
    s = (events.where((F.col("event_name") == "search") & F.col("search_term").isNotNull())
         .dropDuplicates(["event_id"])
         .select(month_key("log_time").alias("month"), normalize_term("search_term").alias("term"), "user_id"))
    per = s.groupBy("month", "term").agg(F.count(F.lit(1)).alias("searches"),
                                         F.count_distinct("user_id").alias("users"))
    top = top_k_per_group(per, ["month"], [F.col("searches").desc(), F.col("term").asc()], k)
    return top.select("month", F.col("rank").cast("int"), "term", "searches", "users")


def search_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_term_table(Tables(spark, tables_dir).page_impressions)


# ---------------------------------------------------------------- shopping funnel

def funnel_table(imp: DataFrame, sales: DataFrame, users: DataFrame, days: int = 7) -> DataFrame:
    """Users per month and channel who viewed a product, and who added to the cart or bought within ``days`` of it.

    A later step can belong to the first view of its own month or of the month ``days`` earlier, so
    steps meet views by user and month, never all steps of a user with all their views.
    """
    seen = imp.where("user_id is not null")
    views = seen.where("event_name = 'product_view'").groupBy("user_id", month_key("event_time").alias("month")).agg(
        F.min("event_time").alias("at"))
    steps = seen.where("event_name = 'add_to_cart'").select("user_id", F.col("event_time").alias("time"), F.lit(False).alias("buys")) \
        .union(sales.select("customer_id", "placed_at", F.lit(True)))
    back = F.make_dt_interval(F.lit(days))
    steps = steps.select("*", F.explode(F.array_distinct(F.array(month_key("time"), month_key(F.col("time") - back)))).alias("month"))
    after = steps.join(views, ["user_id", "month"]).where((F.col("time") >= F.col("at")) & (F.col("time") < F.col("at") + back)) \
        .groupBy("user_id", "month").agg(F.bool_or(~F.col("buys")).alias("carted"), F.bool_or("buys").alias("bought"))
    channels = users.select("user_id", F.lower(F.trim("channel")).alias("channel"))
    per = views.join(after, ["user_id", "month"], "left").join(channels, "user_id", "left").groupBy("month", "channel").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if("carted").alias("carted"), F.count_if("bought").alias("buyers"))
    return per.withColumn("conversion", F.col("buyers") / F.col("viewers"))


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly shopping funnel by signup channel."""
    t = Tables(spark, tables_dir)
    return funnel_table(impressions(t.page_impressions.where(parseable(t.page_impressions))), sales_lines(spark, tables_dir), t.signups)
