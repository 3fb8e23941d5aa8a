"""Retail operations reports built from the order, stock and clickstream tables:
order profitability, seller fee lines, price promotions, the marketing ledger,
stock transfers between warehouses and the assortment report.

Where the tables carry no cost feed, the rates are parameters with stated
defaults, so a team can pass its own figures.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import month_key
from marketlens.plans.clickstream import impressions, is_real_traffic, observed_price_table, parseable, seller_type_of
from marketlens.plans.orders import distinct_orders, order_lines, sales_lines
from marketlens.sources.tables import Tables


def _pos(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


# ---------------------------------------------------------------- profitability

# Order-line columns behind the profit of an order.
PROFIT_COLUMNS = ["order_id", "placed_at", "auth_norm", "has_voucher", "is_test", "product_line_id", "seller_type",
                  "quantity", "sales"]

def profitability_table(lines: DataFrame, products: DataFrame, commission_rate: float = 0.15,
                        delivery_fee: float = 45.0, processing_rate: float = 0.029,
                        voucher_rate: float = 0.10) -> DataFrame:
    """Profit per authorised order: commission (marketplace lines) plus retail margin,
    minus delivery, payment processing and voucher discount.

    A discount is a rate of the order value; it is never read from a text amount.
    """
    real = lines.where((F.col("auth_norm") == "authorised") & ~F.coalesce("is_test", F.lit(False)))
    cost = products.select("product_line_id", "cost_price").dropDuplicates(["product_line_id"])
    j = real.join(cost, "product_line_id", "left")
    mp = F.col("seller_type") == "marketplace"
    income = F.when(mp, _pos(F.col("sales")) * commission_rate).otherwise(
        _pos(F.col("sales")) - F.coalesce(F.col("cost_price") * F.col("quantity"), F.lit(0.0)))
    per = j.groupBy("order_id").agg(
        F.first("placed_at").alias("placed_at"), F.first("has_voucher").alias("has_voucher"),
        F.sum(_pos(F.col("sales"))).alias("order_value"), F.sum(income).alias("gross_income"))
    discount = F.when(F.coalesce("has_voucher", F.lit(False)), F.col("order_value") * voucher_rate).otherwise(0.0)
    out = per.select("order_id", month_key("placed_at").alias("month"), "order_value", "gross_income",
                     F.lit(delivery_fee).alias("delivery_cost"),
                     (F.col("order_value") * processing_rate).alias("processing_cost"), discount.alias("discount"))
    return out.withColumn("profit", F.col("gross_income") - F.col("delivery_cost") - F.col("processing_cost")
                          - F.col("discount")).withColumn("profitable", F.col("profit") > 0)


def order_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profitability_table(order_lines(t.shop_orders, PROFIT_COLUMNS), t.product_lines)


def profitability_summary(per_order: DataFrame) -> DataFrame:
    """Monthly totals, and mean rates among profitable orders."""
    prof = F.col("profitable")
    return per_order.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("profit").alias("profit"),
        F.count_if(prof).alias("profitable_orders"),
        F.avg(F.when(prof, F.col("gross_income") / F.col("order_value"))).alias("mean_income_rate"),
        F.avg(F.when(prof, F.col("discount") / F.col("order_value"))).alias("mean_discount_rate"))


# ---------------------------------------------------------------- seller fees

FEE_TYPES = ("commission", "fulfilment", "returns_handling")

# Order-line columns behind the fees.
FEE_COLUMNS = ["order_item_id", "placed_at", "auth_norm", "is_cancelled", "is_test", "seller_id", "seller_type",
               "quantity", "sales", "status_norm"]


def fee_ledger(lines: DataFrame, commission_rate: float = 0.15, fulfilment_per_unit: float = 12.0,
               return_fee: float = 25.0) -> DataFrame:
    """Fee lines per marketplace order line: commission on shipped sales, a per-unit
    fulfilment fee on lines that were not cancelled, and a handling fee for returned lines.
    Test and cancelled orders carry no fees."""
    real = ~F.coalesce("is_test", F.lit(False)) & ~F.coalesce("is_cancelled", F.lit(False))
    mp = lines.where((F.col("seller_type") == "marketplace") & (F.col("auth_norm") == "authorised") & real)
    fees = F.array(
        F.struct(F.lit("commission").alias("fee_type"),
                 F.when(F.col("status_norm") == "shipped", _pos(F.col("sales")) * commission_rate).alias("amount")),
        F.struct(F.lit("fulfilment").alias("fee_type"),
                 F.when(~F.col("status_norm").eqNullSafe("cancelled"),
                        F.coalesce(F.col("quantity"), F.lit(0)) * fulfilment_per_unit).cast("double").alias("amount")),
        F.struct(F.lit("returns_handling").alias("fee_type"),
                 F.when(F.col("status_norm") == "returned", F.lit(return_fee)).alias("amount")))
    return (mp.select("order_item_id", "seller_id", month_key("placed_at").alias("month"), F.explode(fees).alias("f"))
            .select("order_item_id", "seller_id", "month", "f.fee_type", "f.amount")
            .where(F.col("amount").isNotNull() & (F.col("amount") != 0)))


def seller_fee_table(ledger: DataFrame, month: str, types: Sequence[str] = FEE_TYPES) -> DataFrame:
    """A month's fee lines of the chosen types, totalled per seller and type."""
    return (ledger.where((F.col("month") == month) & F.col("fee_type").isin(list(types)))
            .groupBy("seller_id", "fee_type").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount")))


def seller_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seller_fee_table(fee_ledger(order_lines(Tables(spark, tables_dir).shop_orders, FEE_COLUMNS)), "2024-12")


# ---------------------------------------------------------------- promotions

def promotion_table(observed: DataFrame, products: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Price promotions: runs of consecutive observed days on which a seller's last
    price sits at least ``min_share`` below the list price.

    Islands of consecutive days are found with ``day - row_number`` per product and
    seller; discount and share are taken at the deepest day.
    """
    lp = products.select("product_line_id", "list_price").where(F.col("list_price") > 1).dropDuplicates(["product_line_id"])
    d = observed.join(lp, "product_line_id").where(F.col("last_price") <= F.col("list_price") * (1 - min_share))
    w = Window.partitionBy("product_line_id", "seller_id").orderBy("event_day")
    d = d.withColumn("_island", F.date_sub("event_day", F.row_number().over(w)))
    return d.groupBy("product_line_id", "seller_id", "_island").agg(
        F.min("event_day").alias("start_day"), F.max("event_day").alias("end_day"),
        F.first("list_price").alias("list_price"), F.min("last_price").alias("lowest_price")).select(
        "product_line_id", "seller_id", "start_day", "end_day", "list_price", "lowest_price",
        (F.col("list_price") - F.col("lowest_price")).alias("discount"),
        ((F.col("list_price") - F.col("lowest_price")) / F.col("list_price")).alias("discount_share"),
        F.datediff("end_day", "start_day").alias("length_days"))


def promotion_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return promotion_table(observed_price_table(impressions(t.page_impressions)), t.product_lines)


# ---------------------------------------------------------------- marketing ledger

LEDGER_COLUMNS = ["month", "feed", "channel", "user_id", "cost"]


def union_ledger(feeds: dict[str, DataFrame]) -> DataFrame:
    """Stack cost feeds with different columns into one ledger (missing columns NULL,
    NULL cost counted as 0); each row keeps the name of its feed."""
    out = None
    for name, df in feeds.items():
        part = df.withColumn("feed", F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    for c in LEDGER_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None))
    return out.select(F.col("month"), "feed", F.col("channel").cast("string"), F.col("user_id").cast("long"),
                      F.coalesce(F.col("cost").cast("double"), F.lit(0.0)).alias("cost"))


def marketing_feeds(users: DataFrame, orders: DataFrame, voucher_rate: float = 0.10, referral_bonus: float = 50.0,
                    cost_per_paid_signup: float = 35.0, cost_per_social_signup: float = 20.0) -> dict[str, DataFrame]:
    """Four cost feeds derived from signups and orders: vouchers redeemed, referral
    bonuses, and paid-search and social acquisition (media costs have no user)."""
    o = distinct_orders(orders, ["customer_id", "placed_at", "channel", "has_voucher"], ["sales"]).where(
        F.coalesce("has_voucher", F.lit(False)))
    value = F.aggregate(F.coalesce("items", F.array()), F.lit(0.0), lambda a, x: a + F.coalesce(x["sales"], F.lit(0.0)))
    vouchers = o.select(month_key("placed_at").alias("month"), F.col("customer_id").alias("user_id"),
                        F.col("channel"), (value * voucher_rate).alias("cost"))
    referrals = users.where(F.col("referred_by").isNotNull()).select(
        month_key("signup_at").alias("month"), F.col("referred_by").alias("user_id"),
        F.lower(F.trim("channel")).alias("channel"), F.lit(referral_bonus).alias("cost"))
    ch = F.lower(F.trim("channel"))
    paid = users.where(ch == "paid_search").groupBy(month_key("signup_at").alias("month")).agg(
        (F.count(F.lit(1)) * cost_per_paid_signup).alias("cost")).withColumn("channel", F.lit("paid_search"))
    social = users.where(ch == "social").groupBy(month_key("signup_at").alias("month")).agg(
        (F.count(F.lit(1)) * cost_per_social_signup).alias("cost")).withColumn("channel", F.lit("social"))
    return {"vouchers": vouchers, "referrals": referrals, "paid_search": paid, "social": social}


def marketing_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ledger = union_ledger(marketing_feeds(t.signups, t.shop_orders))
    return ledger.groupBy("month", "feed", "channel").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("user_id").alias("users"), F.sum("cost").alias("cost"))


# ---------------------------------------------------------------- stock transfers

def transfer_table(stock: DataFrame) -> DataFrame:
    """Stock moves seen between consecutive weekly snapshots of a product.

    A move is a product whose warehouse or storage area differs from its previous
    snapshot.  Requested units are those on hand before the move, available units
    the non-negative part of them; arrivals in quarantine count as damaged and
    arrivals in pick or bulk storage as put away.
    """
    s = stock.withColumn("area", F.upper(F.trim("storage_area")))
    w = Window.partitionBy("product_line_id").orderBy("snapshot_date", "site", "area")
    moves = s.select("product_line_id", "snapshot_date", F.col("site").alias("to_site"), F.col("area").alias("to_area"),
                     F.lag("site").over(w).alias("from_site"), F.lag("area").over(w).alias("from_area"),
                     F.lag("qty_on_hand").over(w).alias("_before"), F.col("qty_on_hand").alias("_after"))
    moves = moves.where(F.col("from_site").isNotNull()
                        & ((F.col("from_site") != F.col("to_site")) | (F.col("from_area") != F.col("to_area"))))
    arrived = F.greatest(F.coalesce("_after", F.lit(0)), F.lit(0))
    return moves.groupBy("snapshot_date", "from_site", "to_site", "from_area", "to_area").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum(F.coalesce("_before", F.lit(0))).cast("long").alias("requested"),
        F.sum(F.greatest(F.coalesce("_before", F.lit(0)), F.lit(0))).cast("long").alias("available"),
        F.sum(F.when(F.col("to_area") == "QUARANTINE", arrived).otherwise(0)).cast("long").alias("damaged"),
        F.sum(F.when(F.col("to_area").isin("PICK", "BULK"), arrived).otherwise(0)).cast("long").alias("put_away"))


def stock_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transfer_table(Tables(spark, tables_dir).stock_snapshots)


# ---------------------------------------------------------------- assortment

def assortment_table(stock: DataFrame, events: DataFrame, products: DataFrame) -> DataFrame:
    """In-stock products on the latest snapshot with stock, latest retail and marketplace
    prices, and the seller type that last held the featured offer.  Each input is
    reduced to one row per product before the joins."""
    last_date = stock.agg(F.max("snapshot_date")).first()[0]
    on_hand = (stock.where((F.col("snapshot_date") == F.lit(last_date)) & (F.col("qty_on_hand") > 0))
               .groupBy("product_line_id").agg(F.sum("qty_on_hand").cast("long").alias("stock"),
                                                F.count_distinct("site").alias("sites")))
    imp = impressions(events).where(F.col("product_line_id").isNotNull() & F.col("purchase_price").isNotNull())
    st = seller_type_of()
    prices = imp.groupBy("product_line_id").agg(
        F.max_by(F.when(st == "retail", F.col("purchase_price")),
                 F.when(st == "retail", F.col("event_time"))).alias("retail_price"),
        F.max_by(F.when(st == "marketplace", F.col("purchase_price")),
                 F.when(st == "marketplace", F.col("event_time"))).alias("marketplace_price"))
    winner = (imp.where(F.col("event_name") == "buybox_impression").groupBy("product_line_id")
              .agg(F.max_by(st, F.col("event_time")).alias("buybox_holder")))
    names = products.select("product_line_id", F.trim("title").alias("title"), "division").dropDuplicates(["product_line_id"])
    return (on_hand.join(names, "product_line_id", "left").join(prices, "product_line_id", "left")
            .join(winner, "product_line_id", "left")
            .select("product_line_id", "title", "division", "stock", "sites", "retail_price", "marketplace_price",
                    "buybox_holder"))


def assortment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return assortment_table(t.stock_snapshots, t.page_impressions, t.product_lines)


# ---------------------------------------------------------------- repricing policies

# Policies compared by default: the current rates and the proposed 30% commission with a 6% voucher discount.
DEFAULT_POLICIES = [("current", 0.15, 0.10), ("proposed", 0.30, 0.06)]


def reprice_table(lines: DataFrame, products: DataFrame, policies=DEFAULT_POLICIES, delivery_fee: float = 45.0,
                  processing_rate: float = 0.029) -> DataFrame:
    """Profit of every real authorised order under each ``(name, commission rate,
    voucher rate)`` policy.

    The order parts that do not depend on the policy (marketplace sales, retail
    margin, order value, voucher use) are aggregated once; the few policies ride
    along as a literal array exploded per order, so no join is needed.
    """
    real = lines.where((F.col("auth_norm") == "authorised") & ~F.coalesce("is_test", F.lit(False)))
    cost = products.select("product_line_id", "cost_price").dropDuplicates(["product_line_id"])
    mp = F.col("seller_type") == "marketplace"
    sales = _pos(F.col("sales"))
    per = real.join(cost, "product_line_id", "left").groupBy("order_id").agg(
        F.first("placed_at").alias("placed_at"), F.max(F.coalesce("has_voucher", F.lit(False))).alias("has_voucher"),
        F.sum(sales).alias("order_value"), F.sum(F.when(mp, sales).otherwise(0.0)).alias("marketplace_sales"),
        F.sum(F.when(mp, 0.0).otherwise(sales - F.coalesce(F.col("cost_price") * F.col("quantity"), F.lit(0.0))))
        .alias("retail_margin"))
    pol = F.array(*[F.struct(F.lit(n).alias("policy"), F.lit(float(c)).alias("commission_rate"),
                             F.lit(float(v)).alias("voucher_rate")) for n, c, v in policies])
    x = per.select("*", F.inline(pol))
    discount = F.when(F.col("has_voucher"), F.col("order_value") * F.col("voucher_rate")).otherwise(0.0)
    profit = (F.col("marketplace_sales") * F.col("commission_rate") + F.col("retail_margin") - F.lit(delivery_fee)
              - F.col("order_value") * processing_rate - discount)
    return x.select("order_id", month_key("placed_at").alias("month"), "policy", "commission_rate", "voucher_rate",
                    "order_value", discount.alias("discount"), profit.alias("profit"))


def reprice_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reprice_table(order_lines(t.shop_orders, PROFIT_COLUMNS), t.product_lines)


# ---------------------------------------------------------------- winning buyers, rating sellers

# Cost in USD of a user won through a paid channel, of one brought by another user, and of a voucher.
CHANNEL_COST = {"paid_search": 12.0, "social": 7.0}
REFERRAL_COST, VOUCHER_COST = 10.0, 5.0


def acquisition_table(users: DataFrame, orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Costs, signups and new buyers per month and signup channel.

    Vouchers and buyers belong to the channel through which the customer signed up; those
    without a known user share the group without a channel.
    """
    channel = F.lower(F.trim("channel")).alias("channel")
    month = lambda at: F.date_format(at, "yyyy-MM").alias("month")
    row = lambda cost=0.0, signups=0, buyers=0: (F.lit(cost).cast("double").alias("cost"), F.lit(signups).alias("signups"), F.lit(buyers).alias("buyers"))
    signed = users.select(month("signup_at"), channel, "referred_by")
    paid = signed.where(F.col("channel").isin(list(CHANNEL_COST)))
    of_user = users.select(F.col("user_id").alias("customer_id"), channel)
    vouchers = distinct_orders(orders, ["customer_id", "placed_at", "has_voucher"]).where("has_voucher").join(of_user, "customer_id", "left")
    first = sales.groupBy("customer_id").agg(F.min("placed_at").alias("first")).join(of_user, "customer_id", "left")
    rows = [signed.select("month", "channel", *row(signups=1)),
            *(paid.where(F.col("channel") == name).select("month", "channel", *row(cost)) for name, cost in CHANNEL_COST.items()),
            signed.where("referred_by is not null").select("month", F.lit("referral").alias("channel"), *row(REFERRAL_COST)),
            vouchers.select(month("placed_at"), "channel", *row(VOUCHER_COST)), first.select(month("first"), "channel", *row(buyers=1))]
    sums = reduce(DataFrame.union, rows).groupBy("month", "channel").agg(
        F.sum("cost").alias("cost_usd"), F.sum("signups").alias("signups"), F.sum("buyers").alias("new_buyers"))
    return sums.withColumn("cost_per_buyer", F.try_divide("cost_usd", "new_buyers"))


def acquisition_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What it costs per month and signup channel to win a customer who buys."""
    t = Tables(spark, tables_dir)
    return acquisition_table(t.signups, t.shop_orders, sales_lines(spark, tables_dir))


def seller_table(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Sales, cancellations, returns and featured offers per month and seller."""
    flag = lambda name: F.coalesce(F.col(name), F.lit(False))
    real = lines.where((F.col("auth_norm") == "authorised") & ~flag("is_test") & F.col("seller_id").isNotNull())
    sold = real.groupBy(F.date_format("placed_at", "yyyy-MM").alias("month"), "seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"),
        F.count_if((F.col("status_norm") == "cancelled") | flag("is_cancelled")).alias("cancelled"),
        F.count_if((F.col("status_norm") == "returned") | flag("is_returned")).alias("returned"))
    shown = events.where(is_real_traffic() & parseable(events) & (F.col("event_name") == "buybox_impression")).select(
        "event_id", F.date_format(F.timestamp_millis("payload.event_timestamp"), "yyyy-MM").alias("month"),
        F.col("payload.data.product.seller_id").alias("winner"), F.col("payload.data.products.seller_id").alias("rivals")).dropDuplicates(["event_id"])
    offers = shown.select("month", "winner", F.explode(F.array_distinct(F.concat(
        F.array("winner"), F.coalesce("rivals", F.array().cast("array<bigint>"))))).alias("seller_id")).where("seller_id is not null")
    featured = offers.groupBy("month", "seller_id").agg(F.count_if(F.col("winner") == F.col("seller_id")).alias("featured"), F.count(F.lit(1)).alias("offered"))
    counts = ["lines", "sales", "cancelled", "returned", "featured", "offered"]
    joined = sold.join(featured, ["month", "seller_id"], "full")
    return joined.select("month", "seller_id", *(F.coalesce(c, F.lit(0.0 if c == "sales" else 0)).alias(c) for c in counts)).withColumn(
        "win_share", F.try_divide("featured", "offered"))


def seller_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly scorecard per seller from orders and shown offers."""
    t = Tables(spark, tables_dir)
    columns = ["seller_id", "placed_at", "auth_norm", "is_test", "is_cancelled", "is_returned", "status_norm", "sales"]
    return seller_table(order_lines(t.shop_orders, columns), t.page_impressions)
