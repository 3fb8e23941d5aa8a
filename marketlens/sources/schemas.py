"""Declared schemas of the marketplace tables.

Files are read with these schemas instead of inference: a column that drifts in
type fails loudly at the scan, and timestamps (stored without a zone) are read as
UTC instants.
"""

from pyspark.sql import types as T

TS = T.TimestampType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
S = T.StringType()
B = T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_ITEM = _struct(
    ("line_no", I), ("product_line_id", L), ("seller_id", L), ("seller_type", S),
    ("quantity", I), ("unit_price", D), ("sales", D), ("status", S),
)

OFFER = _struct(
    ("product_line_id", L), ("seller_id", L), ("purchase_price", D),
    ("in_stock", B), ("market_place_listing", B),
)

SCHEMAS = {
    "product_lines": _struct(
        ("product_line_id", L), ("item_id", L), ("title", S), ("brand", S), ("division", S),
        ("department", S), ("level1", S), ("cost_price", D), ("list_price", D), ("is_active", B),
    ),
    "fx_rates": _struct(("currency", S), ("reference_at", TS), ("average_price_per_usd", D)),
    "lookups": _struct(("lookup_type", S), ("lookup_enum", I), ("lookup_name", S)),
    "fleet": _struct(
        ("vehicle_id", S), ("depot", S), ("vehicle_type", S), ("max_weight_kg", D),
        ("max_stops", I), ("active", B),
    ),
    "signups": _struct(
        ("user_id", L), ("signup_at", TS), ("email_verified_at", TS), ("phone_verified_at", TS),
        ("identity_verified_at", TS), ("country", S), ("channel", S), ("birth_year", I),
        ("referred_by", L),
    ),
    "shop_orders": _struct(
        ("order_id", L), ("customer_id", L), ("placed_at", TS), ("authed_at", TS),
        ("auth_status", S), ("channel", S), ("is_returned", B), ("is_cancelled", B),
        ("has_voucher", B), ("is_test", B), ("items", T.ArrayType(ORDER_ITEM, True)),
        ("loaded_at", TS),
    ),
    "order_item_log": _struct(
        ("insert_time", TS), ("op", S),
        ("after", _struct(
            ("order_item_id", L), ("order_id", L), ("product_line_id", L), ("quantity", I),
            ("status", S), ("return_reason", S), ("updated_at", TS),
        )),
    ),
    "page_impressions": _struct(
        ("event_id", S), ("log_time", TS), ("user_id", L), ("session_id", S), ("event_name", S),
        ("app", S), ("device", S), ("user_agent", S), ("url", S), ("search_term", S),
        ("payload", _struct(
            ("context", S), ("event_timestamp", L),
            ("data", _struct(("product", OFFER), ("products", T.ArrayType(OFFER, True)))),
        )),
        ("event_params", T.MapType(S, S, True)),
    ),
    "payments": _struct(
        ("payment_id", L), ("user_id", L), ("principal_e8", L), ("created_ms", L), ("type", I),
        ("currency", S), ("bank_account", I), ("payment_type", I), ("payment_rail", I),
        ("status", I), ("status_reason", I),
    ),
    "stock_snapshots": _struct(
        ("snapshot_date", T.DateType()), ("site", S), ("storage_area", S),
        ("product_line_id", L), ("qty_on_hand", I), ("unit_cost", D),
    ),
    "delivery_stops": _struct(
        ("stop_id", L), ("plan_id", S), ("depot", S), ("delivery_date", T.DateType()),
        ("customer_id", L), ("address", S), ("latitude", D), ("longitude", D),
        ("weight_kg", D), ("customer_type", S),
    ),
    "documents": _struct(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
    "embeddings": _struct(("vec_id", L), ("embedding", T.ArrayType(T.FloatType(), True)), ("label", I)),
    "pages": _struct(("page_id", L), ("url", S), ("html", S)),
    "benchmark": _struct(("item_id", L), ("text", S)),
    "labels": _struct(("doc_id", L), ("quality", I), ("toxic", I)),
    "conversations": _struct(("conv_id", L), ("turn", L), ("role", S), ("text", S)),
    "lineitem": _struct(
        ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I),
        ("l_quantity", D), ("l_extendedprice", D), ("l_discount", D), ("l_tax", D),
        ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", TS),
    ),
    "orders": _struct(
        ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
        ("o_orderdate", TS), ("o_orderpriority", S),
    ),
}

MARKETPLACE_TABLES = [
    "product_lines", "fx_rates", "lookups", "fleet", "signups", "shop_orders",
    "order_item_log", "page_impressions", "payments", "stock_snapshots", "delivery_stops",
]
