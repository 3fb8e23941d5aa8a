"""Customer analytics: cohorts, purchase sequences, RFM(D) scoring, Pareto customers,
lifecycle revenue, onboarding funnels and survival curves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import fiscal_year, month_index, month_key
from marketlens.operators.local_outliers import local_outlier_factors
from marketlens.operators.quantiles import column_quantiles, grouped_quantiles
from marketlens.operators.relational import cumulative_by_value, first_match
from marketlens.plans.common import product_divisions
from marketlens.plans.orders import sales_lines
from marketlens.sources.files import kept
from marketlens.sources.tables import Tables

AS_OF = dt.date(2025, 1, 1)


# ---------------------------------------------------------------- cohorts

def cohort_table(lines: DataFrame) -> DataFrame:
    """Retention by first-purchase month and calendar months since."""
    first = lines.groupBy("customer_id").agg(F.min("placed_at").alias("_first"))
    tagged = (lines.join(first, "customer_id")
              .withColumn("cohort", month_key("_first"))
              .withColumn("months_since", (month_index("placed_at") - month_index("_first")).cast("int")))
    grid = tagged.groupBy("cohort", "months_since").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("value").alias("sales"),
        F.sum("quantity").cast("long").alias("units"))
    base = grid.where(F.col("months_since") == 0).select("cohort", F.col("customers").alias("_c0"))
    return (grid.join(base, "cohort", "left").select(
        "cohort", "months_since", "customers", "orders", "sales", "units",
        (F.col("customers") / F.col("_c0")).alias("retention"),
        (F.col("orders") / F.col("customers")).alias("orders_per_customer"),
        (F.col("units") / F.col("orders")).alias("units_per_order"),
        F.when(F.col("units") != 0, F.col("sales") / F.col("units")).alias("sales_per_unit")))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohort retention of 2024 valid sales."""
    return cohort_table(sales_lines(spark, tables_dir, "quantity"))


def activity_cohorts(events: DataFrame) -> DataFrame:
    """Events by first active day and day offset, relative to the day-0 event count."""
    ev = (events.where(F.col("user_id").isNotNull()).dropDuplicates(["event_id"])
          .select("user_id", F.to_date("log_time").alias("day")))
    first = ev.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    grid = (ev.join(first, "user_id")
            .withColumn("day_offset", F.datediff("day", "cohort_day"))
            .groupBy("cohort_day", "day_offset")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))
    base = grid.where(F.col("day_offset") == 0).select("cohort_day", F.col("events").alias("_e0"))
    return grid.join(base, "cohort_day", "left").select(
        "cohort_day", "day_offset", "events", "users", (F.col("events") / F.col("_e0")).alias("ratio"))


def activity_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_cohorts(Tables(spark, tables_dir).page_impressions)


def cohort_arpu_table(lines: DataFrame, as_of=AS_OF, horizon: int = 90) -> DataFrame:
    """Mean cumulative revenue per user on days 0..horizon after the first purchase.

    Instead of a user-by-day spine (users x 91 rows) the sales are reduced to
    (cohort, first day, offset) sums; the spine is then built per first day, whose
    count is bounded by the calendar, not by the number of users.
    """
    days = lines.select("customer_id", F.to_date("placed_at").alias("day"), "value")
    first = days.groupBy("customer_id").agg(F.min("day").alias("first_day"))
    per_user = days.join(first, "customer_id").withColumn("offset", F.datediff("day", "first_day"))
    sums = (per_user.where(F.col("offset") <= horizon)
            .groupBy("first_day", "offset").agg(F.sum("value").alias("_v")))
    starts = first.groupBy("first_day").agg(F.count(F.lit(1)).alias("_users"))
    spine = starts.select("first_day", "_users",
                          F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("offset"))
    run = Window.partitionBy("first_day").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    cum = (spine.join(sums, ["first_day", "offset"], "left")
           .withColumn("_cum", F.sum(F.coalesce("_v", F.lit(0.0))).over(run))
           .where(F.date_add("first_day", F.col("offset")) < F.lit(as_of))
           .withColumn("cohort", month_key("first_day")))
    return (cum.groupBy("cohort", F.col("offset").cast("int").alias("day_offset"))
            .agg(F.sum("_users").cast("long").alias("users"), F.sum("_cum").alias("_tot"))
            .select("cohort", "day_offset", "users", (F.col("_tot") / F.col("users")).alias("arpu")))


def cohort_arpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_arpu_table(sales_lines(spark, tables_dir))


# ---------------------------------------------------------------- purchase sequences

def purchase_days(lines: DataFrame, by: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """One row per entity and purchase day: purchase number, gap and new/repeat label."""
    per_day = (lines.groupBy(*by, F.to_date("placed_at").alias("day"))
               .agg(F.sum("value").alias("value")))
    w = Window.partitionBy(*by).orderBy("day")
    return (per_day
            .withColumn("purchase_no", F.row_number().over(w).cast("int"))
            .withColumn("days_since", F.datediff("day", F.lag("day").over(w)))
            .withColumn("kind", F.when(F.col("purchase_no") == 1, "new").otherwise("repeat")))


def purchase_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_days(sales_lines(spark, tables_dir)).select(
        "customer_id", "day", "purchase_no", "days_since", "kind", "value")


def journey_table(lines: DataFrame, products: DataFrame, cap: int = 20) -> DataFrame:
    """Customers and mean gap by fiscal year, division and purchase number (pooled above ``cap``)."""
    with_div = lines.join(product_divisions(products), "product_line_id", "left")
    seq = purchase_days(with_div, by=("customer_id", "division"))
    return (seq.withColumn("fiscal_year", fiscal_year("day"))
            .withColumn("purchase_bucket", F.least(F.col("purchase_no"), F.lit(cap + 1)).cast("int"))
            .groupBy("fiscal_year", "division", "purchase_bucket")
            .agg(F.count_distinct("customer_id").alias("customers"), F.avg("days_since").alias("mean_gap")))


def purchase_journey(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return journey_table(sales_lines(spark, tables_dir, "product_line_id"), t.product_lines)


# ---------------------------------------------------------------- RFM(D)

def rfmd(lines: DataFrame, as_of=AS_OF) -> DataFrame:
    """Recency, frequency (distinct orders), monetary, duration and repeater flag per customer."""
    agg = lines.groupBy("customer_id").agg(
        F.max(F.to_date("placed_at")).alias("_last"), F.min(F.to_date("placed_at")).alias("_first"),
        F.count_distinct("order_id").alias("frequency"), F.sum("value").alias("monetary"))
    return agg.select(
        "customer_id", F.datediff(F.lit(as_of), "_last").alias("recency"), "frequency", "monetary",
        F.datediff("_last", "_first").alias("duration"), (F.col("frequency") > 1).alias("repeater"))


def rfmd_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfmd(sales_lines(spark, tables_dir))


def customer_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who buy unlike those most similar to them: a local outlier factor over the four metrics.

    The highest quarter of the scores counts as outliers.
    """
    metrics = kept(rfmd_metrics(spark, tables_dir), "customer_metrics")
    names = ["recency", "frequency", "monetary", "duration"]
    spread = metrics.agg(*(F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("deviation")).alias(c) for c in names)).first()
    scaled = [((F.col(c) - spread[c]["mean"]) / spread[c]["deviation"] if spread[c]["deviation"] else F.lit(0.0)).cast("double") for c in names]
    scores = kept(local_outlier_factors(metrics.select(F.col("customer_id").alias("id"), F.array(*scaled).alias("point"))), "outlier_scores")
    limit = column_quantiles(scores, ["score"], [0.75])["score"][0]
    return scores.select(F.col("id").alias("customer_id"), "score", (F.col("score") > F.lit(limit)).alias("is_outlier"))


def quartile_score(col: str, qs: list, reverse: bool = False):
    """1..4 by ``<=`` against the three quartiles; reversed for recency."""
    q1, q2, q3 = qs
    c = F.col(col)
    s = (F.when(c <= F.lit(q1), 1).when(c <= F.lit(q2), 2).when(c <= F.lit(q3), 3).otherwise(4))
    return (F.lit(5) - s).cast("int") if reverse else s.cast("int")


def score_rfmd(metrics: DataFrame) -> DataFrame:
    """Quartile scores per metric (quartiles over all customers) and the segment label."""
    probs = [0.25, 0.5, 0.75]
    metrics = metrics.persist()  # read once per metric's quantiles and once for scoring
    q = column_quantiles(metrics, ["recency", "frequency", "monetary", "duration"], probs)
    scored = metrics.select(
        "customer_id",
        quartile_score("recency", q["recency"], reverse=True).alias("r_score"),
        quartile_score("frequency", q["frequency"]).alias("f_score"),
        quartile_score("monetary", q["monetary"]).alias("m_score"),
        quartile_score("duration", q["duration"]).alias("d_score"))
    r, f, m, d = (F.col(c) for c in ("r_score", "f_score", "m_score", "d_score"))
    segment = first_match([
        ((r >= 3) & (f >= 3) & (m < 3), "deal_hunter"),
        ((r < 3) & (f >= 3) & (m >= 3), "rising_star"),
        ((r == 4) & (f == 4) & (m == 4) & (d >= 3), "best"),
        ((f >= 3) & (m >= 3), "loyal"),
        ((r <= 2) & (f >= 2), "at_risk"),
        ((r >= 3) & (f <= 2), "new"),
    ], "other")
    return scored.withColumn("segment", segment)


def rfmd_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_rfmd(rfmd(sales_lines(spark, tables_dir)))


def rfm_level_table(metrics: DataFrame) -> DataFrame:
    """Quartile R and M, banded F, and the seven levels of their sum."""
    probs = [0.25, 0.5, 0.75]
    metrics = metrics.persist()
    fr = F.col("frequency")
    q = column_quantiles(metrics, ["recency", "monetary"], probs)
    scored = metrics.select(
        "customer_id",
        quartile_score("recency", q["recency"], reverse=True).alias("r_score"),
        F.when(fr < 10, 1).when(fr <= 35, 2).when(fr <= 50, 3).otherwise(4).cast("int").alias("f_score"),
        quartile_score("monetary", q["monetary"]).alias("m_score"))
    total = (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    level = (F.when(total >= 9, "champion").when(total == 8, "loyal").when(total == 7, "potential")
             .when(total == 6, "promising").when(total == 5, "needs_attention").when(total == 4, "at_risk")
             .otherwise("lost"))
    return scored.withColumn("total", total).withColumn("level", level)


def rfm_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm_level_table(rfmd(sales_lines(spark, tables_dir)))


# ---------------------------------------------------------------- Pareto and lifecycle

def pareto_table(lines: DataFrame, share: float = 0.8) -> DataFrame:
    """Customers within ``share`` of total revenue, by descending cumulative revenue (ties together)."""
    revenue = lines.groupBy("customer_id").agg(F.sum("value").alias("revenue"))
    total = revenue.agg(F.sum("revenue")).first()[0] or 0.0
    cum = cumulative_by_value(revenue, "revenue", "revenue", descending=True)
    return (cum.where(F.col("cumulative") <= F.lit(share * total))
            .select("customer_id", "revenue", "cumulative",
                    F.try_divide(F.col("cumulative"), F.lit(total)).alias("cumulative_share")))


def pareto_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pareto_table(sales_lines(spark, tables_dir))


def lifecycle_table(lines: DataFrame) -> DataFrame:
    """Monthly revenue and the shares from first-month and from reactivated customers."""
    cm = lines.groupBy("customer_id", month_key("placed_at").alias("month"),
                       month_index("placed_at").alias("_mi")).agg(F.sum("value").alias("_rev"))
    w = Window.partitionBy("customer_id").orderBy("_mi")
    prev = F.lag("_mi").over(w)
    tagged = cm.withColumn("_state", F.when(prev.isNull(), "new")
                           .when(prev < F.col("_mi") - 1, "reactivated").otherwise("retained"))
    agg = tagged.groupBy("month").agg(
        F.sum("_rev").alias("revenue"),
        F.sum(F.when(F.col("_state") == "new", F.col("_rev")).otherwise(0.0)).alias("_new"),
        F.sum(F.when(F.col("_state") == "reactivated", F.col("_rev")).otherwise(0.0)).alias("_re"))
    return agg.select("month", "revenue", (F.col("_new") / F.col("revenue")).alias("new_share"),
                      (F.col("_re") / F.col("revenue")).alias("reactivated_share"))


def revenue_by_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle_table(sales_lines(spark, tables_dir))


# ---------------------------------------------------------------- onboarding

def _minutes_between(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(60_000_000.0)


def funnel_table(users: DataFrame, days: int = 7, timing_days: int = 6) -> DataFrame:
    """Share of all signups of a month that complete each step within ``days``."""
    u = users.withColumn("month", month_key("signup_at"))

    def within(col, limit):
        m = _minutes_between(col, "signup_at")
        return m.isNotNull() & (m >= 0) & (m < limit * 1440)

    counts = u.groupBy("month").agg(
        F.count(F.lit(1)).alias("signups"),
        F.count_if(within("email_verified_at", days)).alias("_e"),
        F.count_if(within("phone_verified_at", days)).alias("_p"),
        F.count_if(within("identity_verified_at", days)).alias("_i"))
    timed = (u.where(within("email_verified_at", timing_days))
             .withColumn("_m", _minutes_between("email_verified_at", "signup_at")))
    qs = grouped_quantiles(timed, ["month"], "_m", [0.5, 0.25],
                           names=["median_email_minutes", "q1_email_minutes"])
    return counts.join(qs, "month", "left").select(
        "month", "signups", (F.col("_e") / F.col("signups")).alias("email_share"),
        (F.col("_p") / F.col("signups")).alias("phone_share"),
        (F.col("_i") / F.col("signups")).alias("identity_share"),
        "median_email_minutes", "q1_email_minutes")


def onboarding_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel_table(Tables(spark, tables_dir).signups)


def authorised_buyers(orders: DataFrame) -> DataFrame:
    """Distinct customer ids of authorised orders."""
    return (orders.where(F.lower(F.trim("auth_status")) == "authorised")
            .where(F.col("customer_id").isNotNull())
            .select(F.col("customer_id").alias("user_id")).distinct())


def first_purchase_table(users: DataFrame, orders: DataFrame) -> DataFrame:
    verified = users.where(F.col("identity_verified_at").isNotNull()
                           & (F.col("identity_verified_at") >= F.col("signup_at")))
    buyers = authorised_buyers(orders).withColumn("_b", F.lit(True))
    return (verified.join(buyers, "user_id", "left")
            .groupBy(F.coalesce("_b", F.lit(False)).alias("has_bought"),
                     F.upper(F.trim("country")).alias("country"), F.lower(F.trim("channel")).alias("channel"))
            .agg(F.count_distinct("user_id").alias("users")))


def first_purchase_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return first_purchase_table(t.signups, t.shop_orders)


# ---------------------------------------------------------------- survival

def time_to_first_purchase(users: DataFrame, orders: DataFrame, as_of=AS_OF) -> DataFrame:
    """Whole days from signup to the first authorised order at or after signup; censored at ``as_of``."""
    auth = (orders.where(F.lower(F.trim("auth_status")) == "authorised")
            .select(F.col("customer_id").alias("user_id"), "placed_at"))
    base = users.select("user_id", "signup_at", "channel")
    first = (base.join(auth, "user_id").where(F.col("placed_at") >= F.col("signup_at"))
             .groupBy("user_id").agg(F.min("placed_at").alias("_first")))
    everyone = base.join(first, "user_id", "left")
    end = F.coalesce(F.col("_first"), F.lit(dt.datetime.combine(as_of, dt.time())))
    days = F.floor((F.unix_micros(end) - F.unix_micros(F.col("signup_at"))) / F.lit(86_400_000_000)).cast("int")
    return everyone.select("user_id", F.lower(F.trim("channel")).alias("channel"),
                           days.alias("duration"), F.col("_first").isNotNull().alias("observed"))


def survival_table(durations: DataFrame, by: tuple[str, ...] = ("channel",)) -> DataFrame:
    """Kaplan-Meier survival and Nelson-Aalen cumulative hazard per group and event time.

    Reduced first to counts per (group, duration); the at-risk count is a reverse
    running sum over those counts, the products are ``exp(sum(log(1 - d/n)))`` with
    ``d = n`` handled exactly (survival drops to 0).
    """
    per = durations.groupBy(*by, "duration").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if("observed").alias("events"))
    rev = Window.partitionBy(*by).orderBy(F.col("duration").desc()).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = per.withColumn("at_risk", F.sum("_all").over(rev).cast("long")).where(F.col("events") > 0)
    fwd = Window.partitionBy(*by).orderBy("duration").rowsBetween(Window.unboundedPreceding, 0)
    ratio = F.col("events") / F.col("at_risk")
    full = F.col("events") == F.col("at_risk")
    return (at_risk
            .withColumn("_zero", F.max(full.cast("int")).over(fwd))
            .withColumn("_log", F.sum(F.when(full, 0.0).otherwise(F.log1p(-ratio))).over(fwd))
            .withColumn("cumulative_hazard", F.sum(ratio).over(fwd))
            .select(*by, "duration", "at_risk", "events",
                    F.when(F.col("_zero") == 1, 0.0).otherwise(F.exp("_log")).alias("survival"),
                    "cumulative_hazard"))


def survival_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return survival_table(time_to_first_purchase(t.signups, t.shop_orders))


# ---------------------------------------------------------------- calibration / holdout

def calibration_table(lines: DataFrame, cutoff=dt.date(2024, 10, 1), end=dt.date(2025, 1, 1)) -> DataFrame:
    """Purchase-day history before ``cutoff`` and purchase days in ``[cutoff, end)``."""
    days = lines.select("customer_id", F.to_date("placed_at").alias("day")).distinct()
    before = F.col("day") < F.lit(cutoff)
    agg = days.groupBy("customer_id").agg(
        F.count_if(before).alias("_nb"),
        F.min(F.when(before, F.col("day"))).alias("_first"),
        F.max(F.when(before, F.col("day"))).alias("_last"),
        F.count_if((F.col("day") >= F.lit(cutoff)) & (F.col("day") < F.lit(end))).alias("frequency_holdout"))
    return agg.where(F.col("_nb") > 0).select(
        "customer_id", (F.col("_nb") - 1).cast("long").alias("frequency_cal"),
        F.datediff("_last", "_first").alias("recency_cal"),
        F.datediff(F.lit(cutoff), "_first").alias("t_cal"),
        F.col("frequency_holdout").cast("long"),
        F.datediff(F.lit(end), F.lit(cutoff)).alias("duration_holdout"))


def calibration_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calibration_table(sales_lines(spark, tables_dir))



# ---------------------------------------------------------------- subscriptions

def subscription_segments(subs: DataFrame, length: str = "tenure_months", billing: str = "monthly_billing",
                          key: str = "customer_id") -> DataFrame:
    """Quartile scores 1..4 of subscription length and billing (quartiles over all
    subscribers, exact), and four segments by whether each score is 3 or more."""
    q = column_quantiles(subs, [length, billing], [0.25, 0.5, 0.75])
    ls, bs = quartile_score(length, q[length]), quartile_score(billing, q[billing])
    scored = subs.select(key, length, billing, ls.alias("length_score"), bs.alias("billing_score"))
    long_, high = F.col("length_score") >= 3, F.col("billing_score") >= 3
    seg = (F.when(long_ & high, "loyal high value").when(long_, "loyal low value")
           .when(high, "new high value").otherwise("new low value"))
    return scored.withColumn("segment", F.when(F.col(length).isNull() | F.col(billing).isNull(), None).otherwise(seg))
