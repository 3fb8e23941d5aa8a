"""Order ingestion: nested orders to order lines, valid-sale filtering, the change
log of order lines, patches, schema evolution, exports and the sales star schema."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import calendar_parts, date_key, month_key
from marketlens.operators.relational import latest_per_key, one_row_per_key
from marketlens.session import fresh_dir, job_dir, path_tag
from marketlens.sources.files import read_written, write_table
from marketlens.sources.tables import Tables

SALES_START = dt.datetime(2024, 1, 1)
SALES_END = dt.datetime(2025, 1, 1)

ORDER_LINE_COLUMNS = [
    "order_item_id", "order_id", "line_no", "customer_id", "placed_at", "order_day", "auth_norm",
    "channel", "is_returned", "is_cancelled", "has_voucher", "is_test", "product_line_id",
    "seller_id", "seller_type", "quantity", "unit_price", "sales", "status_norm",
]


# Columns that decide whether a line is a valid sale, and those every sales report groups by.
SALE_COLUMNS = ["order_id", "customer_id", "placed_at", "auth_norm", "is_returned", "is_cancelled",
                "has_voucher", "is_test", "sales", "status_norm"]

# Stored field behind each order-line column that has no field of its own name.
STORED_FIELDS = {"order_item_id": "line_no", "order_day": "placed_at", "auth_norm": "auth_status",
                 "status_norm": "status"}


def distinct_orders(orders: DataFrame, fields: Collection[str] | None = None,
                    item_fields: Collection[str] = ()) -> DataFrame:
    """One row per order_id: identical double loads collapse; if versions differ, the most
    recently loaded one wins, and at equal load time the one with the greatest fields.

    The aggregate that picks the winner needs every column it is given, so columns are
    pruned before it: with ``fields``, only order_id, loaded_at, these order fields and
    the ``item_fields`` of ``items`` reach the scan.
    """
    if fields is not None:
        items = [F.col(f"items.{f}") for f in _item_names(orders) if f in item_fields]
        orders = orders.select(*[c for c in orders.columns if c in {"order_id", "loaded_at", *fields}],
                               *([F.arrays_zip(*items).alias("items")] if items else []))
    latest_first = ["loaded_at", *[c for c in orders.columns if c != "loaded_at"]]
    return one_row_per_key(orders.select(*latest_first), ["order_id"]).select(*orders.columns)


def _item_names(orders: DataFrame) -> list[str]:
    return orders.schema["items"].dataType.elementType.names


def explode_order_lines(orders: DataFrame, columns: Sequence[str] = tuple(ORDER_LINE_COLUMNS)) -> DataFrame:
    """One row per element of ``items`` (empty or NULL arrays give no rows)."""
    computed = {
        "order_item_id": F.col("order_id") * 100 + F.col("line_no"),
        "order_day": F.to_date("placed_at"),
        "auth_norm": F.lower(F.trim("auth_status")),
        "status_norm": F.lower(F.trim("status")),
    }
    lines = orders.select("*", F.inline("items")).drop("items")
    return lines.select(*[computed.get(c, F.col(c)).alias(c) for c in columns])


def order_lines(orders: DataFrame, columns: Sequence[str] = tuple(ORDER_LINE_COLUMNS)) -> DataFrame:
    """Distinct orders flattened to order lines; only the fields behind ``columns`` are read."""
    stored = {STORED_FIELDS.get(c, c) for c in columns}
    item_fields = stored & set(_item_names(orders))
    return explode_order_lines(distinct_orders(orders, stored - item_fields, item_fields or {"line_no"}), columns)


def _not_true(col: str):
    return ~F.coalesce(F.col(col), F.lit(False))


def valid_sale_lines(lines: DataFrame, start=SALES_START, end=SALES_END) -> DataFrame:
    """Real, authorised, shipped sale lines placed in ``[start, end)``; value = sales."""
    return (lines
            .where((F.col("placed_at") >= F.lit(start)) & (F.col("placed_at") < F.lit(end)))
            .where(F.col("auth_norm") == "authorised")
            .where(F.col("status_norm") == "shipped")
            .where(_not_true("is_returned") & _not_true("is_cancelled")
                   & _not_true("has_voucher") & _not_true("is_test"))
            .where(F.col("customer_id").isNotNull() & F.col("sales").isNotNull())
            .withColumn("value", F.col("sales")))


def sales_lines(spark: SparkSession, tables_dir: str, *columns: str, start=SALES_START, end=SALES_END) -> DataFrame:
    """Valid sale lines with ``SALE_COLUMNS``, ``value`` and the further order-line ``columns``."""
    return valid_sale_lines(order_lines(Tables(spark, tables_dir).shop_orders, [*SALE_COLUMNS, *columns]), start, end)


def filter_valid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sale lines of 2024, one row per kept line."""
    return sales_lines(spark, tables_dir, "order_item_id", "product_line_id", "seller_type", "quantity").select(
        "order_item_id", "order_id", "customer_id", "placed_at", "product_line_id",
        "seller_type", "quantity", "value")


def order_lines_path(spark: SparkSession, tables_dir: str) -> str:
    return job_dir(spark, "tables", path_tag(tables_dir), "order_lines")


def write_order_lines(lines: DataFrame, path: str) -> None:
    """Full refresh of the order-lines table, partitioned by order month."""
    write_table(lines.withColumn("order_month", month_key("placed_at")), path,
                mode="overwrite", partition_by=["order_month"])


def load_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten nested orders into the order-lines table, write it, return it as stored."""
    path = order_lines_path(spark, tables_dir)
    write_order_lines(order_lines(Tables(spark, tables_dir).shop_orders), path)
    return read_written(spark, path).select(*ORDER_LINE_COLUMNS)


# ---------------------------------------------------------------- change log

ORDER_ITEM_STATE_COLUMNS = ["order_item_id", "order_id", "product_line_id", "quantity", "status",
                            "return_reason", "updated_at", "insert_time"]


def change_rows(log: DataFrame) -> DataFrame:
    """Flatten change-log rows that carry a row image with a key."""
    return (log.where(F.col("after").isNotNull() & F.col("after.order_item_id").isNotNull())
            .select("after.*", "insert_time", "op"))


def cdc_latest(log: DataFrame) -> DataFrame:
    """Current image per order line: greatest updated_at, then insert_time, then 'u' over 'c'.

    A keyless image or a NULL image (a delete) is ignored, so a delete leaves the
    previous image.  Verbatim replays resolve to the same row.
    """
    rows = change_rows(log)
    order = [F.col("updated_at"), F.col("insert_time"), (F.col("op") == "u").cast("int"),
             F.col("op"), F.col("status"), F.col("return_reason"), F.col("quantity"),
             F.col("product_line_id"), F.col("order_id")]
    return latest_per_key(rows, ["order_item_id"], order).select(*ORDER_ITEM_STATE_COLUMNS)


def cdc_latest_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every order line from its change log, written as a new version."""
    current = cdc_latest(Tables(spark, tables_dir).order_item_log)
    path = job_dir(spark, "tables", path_tag(tables_dir), "order_items_current",
                   dt.datetime.now(dt.timezone.utc).strftime("v%Y%m%dT%H%M%S%f"))
    write_table(current, path, mode="errorifexists")
    return read_written(spark, path).select(*ORDER_ITEM_STATE_COLUMNS)


def line_differences(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Order lines that only one side has, or whose product, quantity or status differ between the sides."""
    names = ["product_line_id", "quantity", "status"]
    status = F.lower(F.trim("status")).alias("status")
    shop = lines.select("order_item_id", F.struct("product_line_id", "quantity", status).alias("shop"))
    log = current.select("order_item_id", F.struct("product_line_id", "quantity", status).alias("log"))
    both = F.col("shop").isNotNull() & F.col("log").isNotNull()
    differs = {n: ~F.col(f"shop.{n}").eqNullSafe(F.col(f"log.{n}")) for n in names}
    joined = shop.join(log, "order_item_id", "full").where(~both | differs["product_line_id"] | differs["quantity"] | differs["status"])
    return joined.select("order_item_id", F.col("shop").isNotNull().alias("in_orders"), F.col("log").isNotNull().alias("in_log"),
                         *(F.when(both, differs[n]).alias(f"{n.removesuffix('_line_id')}_differs") for n in names))


def reconcile_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line on which the shop database and the change log disagree."""
    t = Tables(spark, tables_dir)
    lines = order_lines(t.shop_orders, ["order_item_id", "product_line_id", "quantity", "status_norm"])
    return line_differences(lines.withColumnRenamed("status_norm", "status"), cdc_latest(t.order_item_log))


def item_versions(log: DataFrame) -> DataFrame:
    """Every version of every order line with the period in which it was valid.

    Versions follow ``updated_at``; of the log rows of one version the last inserted counts, then 'u' over 'c'.
    """
    rows = change_rows(log).where(F.col("updated_at").isNotNull())
    versions = latest_per_key(rows, ["order_item_id", "updated_at"],
                              [F.col("insert_time"), (F.col("op") == "u").cast("int"), F.col("status"), F.col("quantity")])
    w = Window.partitionBy("order_item_id").orderBy("updated_at")
    following = F.lead("updated_at").over(w)
    return versions.select("order_item_id", F.row_number().over(w).alias("version_no"), F.col("updated_at").alias("valid_from"),
                           following.alias("valid_to"), following.isNull().alias("is_current"), "quantity",
                           F.lower(F.trim("status")).alias("status_norm"))


def order_item_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history table of the order lines and return it as stored."""
    path = fresh_dir(spark, "tables", path_tag(tables_dir), "order_item_history")
    write_table(item_versions(Tables(spark, tables_dir).order_item_log), path, mode="errorifexists")
    return read_written(spark, path)


# ---------------------------------------------------------------- patches and evolution

def patch_line_status(orders: DataFrame, updates: DataFrame, status_col: str = "status") -> DataFrame:
    """Overwrite ``status`` of listed (order_id, line_no) lines inside the nested items.

    ``updates`` has order_id, line_no and the new status.  Only orders with an update
    are exploded and rebuilt; ``transform`` keeps the stored item order.
    """
    upd = (updates.groupBy("order_id")
           .agg(F.map_from_entries(F.collect_list(F.struct("line_no", status_col))).alias("_patch")))
    joined = orders.join(upd, "order_id", "left")

    def patched(item):
        new = F.element_at(F.col("_patch"), item["line_no"])
        return F.when(F.col("_patch").isNotNull() & new.isNotNull(),
                      item.withField("status", new)).otherwise(item)

    def changed(item):
        new = F.element_at(F.col("_patch"), item["line_no"])
        return F.when(F.col("_patch").isNotNull() & new.isNotNull(), 1).otherwise(0)

    return joined.select(
        *[c for c in orders.columns if c != "items"],
        F.transform(F.coalesce("items", F.array()), patched).alias("_items"),
        F.aggregate(F.transform(F.coalesce("items", F.array()), changed), F.lit(0),
                    lambda a, b: a + b).alias("n_patched"),
        F.col("items").isNull().alias("_no_items"),
    ).withColumn("items", F.when(F.col("_no_items"), F.lit(None)).otherwise(F.col("_items"))) \
     .drop("_items", "_no_items")


def patch_order_status(spark: SparkSession, tables_dir: str, updates: DataFrame,
                       version: str | None = None) -> DataFrame:
    """Write the orders with patched line statuses as a new table version and return it."""
    orders = distinct_orders(Tables(spark, tables_dir).shop_orders)
    out = patch_line_status(orders, updates)
    version = version or dt.datetime.now(dt.timezone.utc).strftime("v%Y%m%dT%H%M%S%f")
    path = job_dir(spark, "tables", path_tag(tables_dir), "shop_orders_patched", version)
    write_table(out, path, mode="errorifexists")
    return read_written(spark, path).select("order_id", "customer_id", "placed_at", "items", "n_patched")


def evolve_orders_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add and drop columns of the stored order-lines table.

    The current table keeps its files; the next load appends rows with a new column
    ``margin_band`` and without ``unit_price``.  Reading with schema merging makes old
    rows read NULL in the new column; the dropped column is removed from the view.
    """
    base = job_dir(spark, "tables", path_tag(tables_dir), "order_lines_evolving")
    lines = order_lines(Tables(spark, tables_dir).shop_orders).withColumn(
        "order_month", month_key("placed_at"))
    old = lines.where(F.col("line_no") % 2 == 1)
    new = (lines.where(F.col("line_no") % 2 == 0)
           .withColumn("margin_band", F.when(F.col("unit_price") >= 100, "high").otherwise("low"))
           .drop("unit_price"))
    write_table(old, base, mode="overwrite", partition_by=["order_month"])
    write_table(new, base, mode="append", partition_by=["order_month"])
    merged = spark.read.option("mergeSchema", "true").parquet(base)
    return merged.drop("unit_price").select(
        "order_item_id", "order_id", "order_month", "quantity", "sales", "status_norm", "margin_band")


def export_order_lines(spark: SparkSession, tables_dir: str, max_rows_per_file: int = 500_000) -> DataFrame:
    """Export order lines as month-partitioned Parquet files of bounded size and read them back."""
    path = job_dir(spark, "exports", path_tag(tables_dir), "order_lines")
    lines = order_lines(Tables(spark, tables_dir).shop_orders).withColumn(
        "order_month", month_key("placed_at"))
    write_table(lines, path, mode="overwrite", partition_by=["order_month"],
                max_records_per_file=max_rows_per_file)
    back = spark.read.parquet(path)
    return back.select("order_item_id", "order_id", "order_month", "quantity", "sales", "status_norm")


# ---------------------------------------------------------------- star schema

def calendar_dimension(bounds: DataFrame) -> DataFrame:
    """One row per day between ``first_day`` and ``last_day`` of each bounds row."""
    days = bounds.select(F.explode(F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return days.select("day", *calendar_parts("day"))


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per calendar day from the first to the last order day, with calendar parts."""
    orders = Tables(spark, tables_dir).shop_orders
    bounds = orders.agg(F.to_date(F.min("placed_at")).alias("first_day"),
                        F.to_date(F.max("placed_at")).alias("last_day"))
    return calendar_dimension(bounds)


def sales_star(orders: DataFrame, products: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """Fact of order lines keyed to product, customer and date dimensions.

    Unknown natural keys give a NULL surrogate; the dimension keys are the natural
    keys themselves, so no row counter (and no single-task numbering) is needed.
    """
    lines = order_lines(orders, ["order_item_id", "order_id", "customer_id", "placed_at", "product_line_id",
                                 "seller_id", "quantity", "sales"])
    product_dim = products.dropDuplicates(["product_line_id"])
    customer_dim = users.dropDuplicates(["user_id"])
    pk = product_dim.select(F.col("product_line_id").alias("_pk"))
    ck = customer_dim.select(F.col("user_id").alias("_ck"))
    fact = (lines
            .join(pk, lines.product_line_id == pk._pk, "left")
            .join(ck, lines.customer_id == ck._ck, "left")
            .select("order_item_id", "order_id", date_key("placed_at").alias("date_key"),
                    F.col("_pk").alias("product_key"), F.col("_ck").alias("customer_key"),
                    "seller_id", "quantity", "sales"))
    year_bounds = orders.sparkSession.range(1).select(
        F.lit(dt.date(2024, 1, 1)).alias("first_day"), F.lit(dt.date(2024, 12, 31)).alias("last_day"))
    return {"fact": fact, "product": product_dim, "customer": customer_dim,
            "date": calendar_dimension(year_bounds)}


def build_sales_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write product, customer, date and fact tables and the count of fact rows with
    unknown keys (``unknown_keys``); return the fact as stored."""
    t = Tables(spark, tables_dir)
    star = sales_star(t.shop_orders, t.product_lines, t.signups)
    base = job_dir(spark, "tables", path_tag(tables_dir), "sales_star")
    for name in ("product", "customer", "date"):
        write_table(star[name], f"{base}/dim_{name}", mode="overwrite")
    write_table(star["fact"], f"{base}/fact_sales", mode="overwrite")
    fact = read_written(spark, f"{base}/fact_sales")
    write_table(unknown_key_report(fact), f"{base}/unknown_keys", mode="overwrite")
    return fact


def unknown_key_report(fact: DataFrame) -> DataFrame:
    """Fact rows whose product or customer key did not resolve."""
    return fact.agg(F.count_if(F.col("product_key").isNull()).alias("unknown_products"),
                    F.count_if(F.col("customer_key").isNull()).alias("unknown_customers"),
                    F.count(F.lit(1)).alias("rows"))


def order_status_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders by sales channel and normalised authorisation status, with row shares."""
    from marketlens.operators.reshape import crosstab

    o = distinct_orders(Tables(spark, tables_dir).shop_orders, ["channel", "auth_status"]).select(
        "channel", F.lower(F.trim("auth_status")).alias("auth_status"))
    return crosstab(o, "channel", "auth_status")


def complete_order_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which orders were placed on every calendar day."""
    from marketlens.operators.reshape import complete_periods

    return complete_periods(Tables(spark, tables_dir).shop_orders, "placed_at")
