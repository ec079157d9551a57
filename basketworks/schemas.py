"""Declared schemas of the feeds and layers. Nothing is inferred after the raw export."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, DT = T.StringType(), T.LongType(), T.DoubleType(), T.DateType()
MONEY = T.DecimalType(18, 2)

# Transaction feed and bronze transactions, in feed (CSV) order.
TRANSACTION_FEED = T.StructType(
    [
        T.StructField("manufacturer", S),
        T.StructField("customer", S),
        T.StructField("customer_email", S),
        T.StructField("date", DT),
        T.StructField("traffic_source", S),
        T.StructField("branch", S),
        T.StructField("product_category", S),
        T.StructField("province", S),
        T.StructField("order_id", L),
        T.StructField("product_name", S),
        T.StructField("district", S),
        T.StructField("version", S),
        T.StructField("order_status", S),
        T.StructField("payment_method", S),
        T.StructField("revenue", L),
        T.StructField("discount_amount", D),
        T.StructField("total_invoice", D),
        T.StructField("amount_received", D),
        T.StructField("quantity", L),
        T.StructField("shipping_fee", L),
    ]
)

GIFT_FEED = T.StructType([T.StructField("order_id", L), T.StructField("gift_name", S)])
SHIPPING_FEED = T.StructType([T.StructField("order_id", L), T.StructField("shipping_fee", L)])
TAXONOMY = T.StructType(
    [T.StructField("product_name", S), T.StructField("category", S), T.StructField("sub_category", S)]
)

FEED_SCHEMAS = {"transactions": TRANSACTION_FEED, "gifts": GIFT_FEED, "shipping": SHIPPING_FEED}

# The twelve text columns of a transaction line, trimmed in silver.
TEXT_COLUMNS = [
    "manufacturer",
    "customer",
    "customer_email",
    "traffic_source",
    "branch",
    "product_category",
    "province",
    "product_name",
    "district",
    "version",
    "order_status",
    "payment_method",
]

SILVER_TRANSACTION_COLUMNS = [
    "manufacturer",
    "customer",
    "customer_email",
    "date",
    "order_year",
    "order_month",
    "order_quarter",
    "traffic_source",
    "branch",
    "product_category",
    "province",
    "order_id",
    "product_name",
    "district",
    "version",
    "order_status",
    "payment_method",
    "revenue",
    "discount_amount",
    "total_invoice",
    "amount_received",
    "quantity",
    "shipping_fee",
]

# The raw export's 36 columns in export order, with their Spark types.
EXPORT_COLUMNS = [
    ("manufacturer", S),
    ("customer", S),
    ("customer_email", S),
    ("year", T.TimestampNTZType()),
    ("month", T.TimestampNTZType()),
    ("date", T.TimestampNTZType()),
    ("traffic_source", S),
    ("parameter", S),
    ("referral", S),
    ("utm_campaign", S),
    ("utm_content", S),
    ("utm_medium", S),
    ("utm_source", S),
    ("utm_term", S),
    ("branch", S),
    ("created_by", S),
    ("product_category", S),
    ("province", S),
    ("page", S),
    ("sale_channel", S),
    ("order_id", L),
    ("product_name", S),
    ("sku", S),
    ("district", S),
    ("version", S),
    ("payment_status", S),
    ("order_status", S),
    ("payment_method", S),
    ("order_count", L),
    ("revenue", L),
    ("discount_amount", D),
    ("net_revenue", D),
    ("total_invoice", D),
    ("amount_received", D),
    ("quantity", L),
    ("shipping_fee", L),
]
EXPORT = T.StructType([T.StructField(n, t) for n, t in EXPORT_COLUMNS])

GOLD_TABLES = [
    "dim_region",
    "dim_province",
    "dim_district",
    "dim_customer",
    "dim_manufacturer",
    "dim_category",
    "dim_date",
    "dim_product",
    "dim_order",
    "dim_gift",
    "fact_order_line",
    "fact_gift",
]
