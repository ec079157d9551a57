"""Bronze and silver quality checks of a data folder, one function per check.

Bronze is a typed copy of the feeds, so the bronze checks read the feed tables
as they are; the silver checks run on the cleaned tables built from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks import schemas
from basketworks.operators import quality as q
from basketworks.plans import layers

C = F.col

BRONZE_TABLE_LABELS = {"transactions": "Transaction_Data", "gifts": "Gift_Data", "shipping": "Shipping_Data"}
PROFILE_COLUMNS = [
    "order_id",
    "product_name",
    "customer_email",
    "product_category",
    "manufacturer",
    "order_status",
    "traffic_source",
    "payment_method",
    "province",
    "district",
    "version",
]
PADDED_COLUMNS = [
    "product_name",
    "manufacturer",
    "customer",
    "customer_email",
    "product_category",
    "order_status",
    "traffic_source",
    "branch",
    "district",
    "province",
    "version",
]
CONFLICT_COLUMNS = [
    "version",
    "order_status",
    "revenue",
    "quantity",
    "discount_amount",
    "total_invoice",
    "payment_method",
    "traffic_source",
]
LINE_KEY = ["order_id", "product_name"]


def _bronze(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return layers.bronze(spark, folder)


def bronze_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    b = _bronze(spark, folder)
    return q.row_counts({BRONZE_TABLE_LABELS[k]: v for k, v in b.items()})


def bronze_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    tx = _bronze(spark, folder)["transactions"]
    return q.missing_counts(
        tx,
        ["order_id", "date", "revenue", "quantity"],
        ["product_name", "customer_email", "product_category", "order_status", "manufacturer", "district", "province"],
    )


def bronze_padding_counts(spark: SparkSession, folder: str) -> DataFrame:
    return q.padding_counts(_bronze(spark, folder)["transactions"], PADDED_COLUMNS)


def bronze_duplicate_metrics(spark: SparkSession, folder: str) -> DataFrame:
    tx = _bronze(spark, folder)["transactions"]
    return q.duplicate_metrics(tx, LINE_KEY, schemas.TRANSACTION_FEED.fieldNames())


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return q.duplicate_conflicts(_bronze(spark, folder)["transactions"], LINE_KEY, CONFLICT_COLUMNS)


def bronze_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    b = _bronze(spark, folder)
    tx_rules = {
        "revenue < 0": C("revenue") < 0,
        "revenue = 0": C("revenue") == 0,
        "quantity <= 0": C("quantity") <= 0,
        "quantity IS NULL": C("quantity").isNull(),
        "discount_amount > 0 (unexpected)": C("discount_amount") > 0,
        "total_invoice < 0": C("total_invoice") < 0,
        "amount_received < 0": C("amount_received") < 0,
    }
    ship_rules = {"shipping_fee < 0 (bronze)": C("shipping_fee") < 0}
    return q.rule_violations([(b["transactions"], tx_rules), (b["shipping"], ship_rules)])


def bronze_date_profile(spark: SparkSession, folder: str) -> DataFrame:
    return q.date_profile(_bronze(spark, folder)["transactions"], "date", with_nulls=True)


def bronze_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    return q.cardinalities(_bronze(spark, folder)["transactions"], PROFILE_COLUMNS)


def approx_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    return q.approx_cardinalities(_bronze(spark, folder)["transactions"], PROFILE_COLUMNS)


def bronze_value_distribution(spark: SparkSession, folder: str) -> DataFrame:
    tx = _bronze(spark, folder)["transactions"]
    return q.distribution(tx, ["product_category", "order_status", "traffic_source"])


def maker_placeholder_profile(spark: SparkSession, folder: str) -> DataFrame:
    return q.placeholder_profile(_bronze(spark, folder)["transactions"], "manufacturer")


def orphan_counts(spark: SparkSession, folder: str) -> DataFrame:
    b = _bronze(spark, folder)
    return q.orphan_counts(
        {"Gift_Data orphan order_id": b["gifts"], "Shipping_Data orphan order_id": b["shipping"]}, b["transactions"]
    )


def invoice_formula_check(spark: SparkSession, folder: str) -> DataFrame:
    return q.formula_check(_bronze(spark, folder)["transactions"])


def bronze_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze check as (check, item, value) rows for the daily review."""
    makers = maker_placeholder_profile(spark, folder)
    maker_values = makers.select(F.concat("kind", F.lit(" distinct_values")).alias("kind"), "distinct_values")
    parts = [
        q.as_report("bronze_row_counts", bronze_row_counts(spark, folder), "table", "row_count"),
        q.as_report("bronze_missing_counts", bronze_missing_counts(spark, folder), "column_name", "null_count"),
        q.as_report("bronze_padding_counts", bronze_padding_counts(spark, folder), "column_name", "dirty_count"),
        q.as_report("bronze_duplicate_metrics", bronze_duplicate_metrics(spark, folder), "metric", "metric_value"),
        q.as_report("duplicate_conflicts", duplicate_conflicts(spark, folder)),
        q.as_report("bronze_rule_violations", bronze_rule_violations(spark, folder), "issue", "invalid_count"),
        q.as_report("bronze_date_profile", bronze_date_profile(spark, folder)),
        q.as_report("bronze_cardinalities", bronze_cardinalities(spark, folder), "column_name", "distinct_values"),
        q.distribution_report("bronze_value_distribution", bronze_value_distribution(spark, folder)),
        q.as_report("maker_placeholder_profile", makers, "kind", "row_count"),
        q.as_report("maker_placeholder_profile", maker_values, "kind", "distinct_values"),
        q.as_report("orphan_counts", orphan_counts(spark, folder), "issue", "orphan_count"),
        q.as_report("invoice_formula_check", invoice_formula_check(spark, folder)),
    ]
    return q.union_all(parts)


def _silver(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return layers.silver(spark, folder)


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder)["transactions"]


def silver_gifts(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder)["gifts"]


def silver_shipping(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder)["shipping"]


def silver_reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    b = _bronze(spark, folder)
    s = layers.silver_from_bronze(b)
    return q.reconcile_counts({BRONZE_TABLE_LABELS[k]: (b[k], s[k]) for k in b})


def silver_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    tx = _silver(spark, folder)["transactions"]
    return q.missing_counts(
        tx, ["order_id", "date"], ["product_name", "customer_email", "product_category", "order_status", "traffic_source"]
    )


def silver_duplicate_metrics(spark: SparkSession, folder: str) -> DataFrame:
    tx = _silver(spark, folder)["transactions"]
    return q.duplicate_metrics(tx, LINE_KEY, schemas.SILVER_TRANSACTION_COLUMNS)


def silver_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    tx_rules = {
        "revenue < 0": C("revenue") < 0,
        "quantity <= 0": C("quantity") <= 0,
        "total_invoice < 0": C("total_invoice") < 0,
    }
    return q.rule_violations([(s["transactions"], tx_rules), (s["shipping"], {"shipping_fee < 0 (silver)": C("shipping_fee") < 0})])


def derived_date_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    tx = _silver(spark, folder)["transactions"]
    return q.derived_mismatches(
        tx,
        {
            "order_year mismatch": ("order_year", F.year("date")),
            "order_month mismatch": ("order_month", F.month("date")),
            "order_quarter mismatch": ("order_quarter", F.quarter("date")),
        },
    )


def silver_orphan_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return q.orphan_counts(
        {"Gift_Data orphan order_id": s["gifts"], "Shipping_Data orphan order_id": s["shipping"]}, s["transactions"]
    )


def silver_value_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return q.distribution(_silver(spark, folder)["transactions"], ["product_category", "traffic_source", "order_status"])


def silver_date_profile(spark: SparkSession, folder: str) -> DataFrame:
    return q.date_profile(_silver(spark, folder)["transactions"], "date", with_nulls=False)


def nonpositive_quantity_status(spark: SparkSession, folder: str) -> DataFrame:
    tx = _silver(spark, folder)["transactions"].filter(C("quantity") <= 0)
    return q.distribution(tx, ["order_status"]).select(C("value").alias("order_status"), "row_count", "pct")


def gift_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return q.name_matches(s["gifts"], "gift_name", s["transactions"], "product_name")


def gift_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    return q.match_summary(gift_name_matches(spark, folder))


def silver_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver check as (check, item, value) rows for the daily review."""
    dist = nonpositive_quantity_status(spark, folder).select(
        F.lit("order_status").alias("column_name"), C("order_status").alias("value"), "row_count"
    )
    parts = [
        q.as_report("silver_reconcile_counts", silver_reconcile_counts(spark, folder), "table", "rows_filtered_out"),
        q.as_report("silver_missing_counts", silver_missing_counts(spark, folder), "column_name", "null_count"),
        q.as_report("silver_duplicate_metrics", silver_duplicate_metrics(spark, folder), "metric", "metric_value"),
        q.as_report("silver_rule_violations", silver_rule_violations(spark, folder), "issue", "invalid_count"),
        q.as_report("derived_date_mismatches", derived_date_mismatches(spark, folder), "issue", "mismatch_count"),
        q.as_report("silver_orphan_counts", silver_orphan_counts(spark, folder), "issue", "orphan_count"),
        q.distribution_report("silver_value_distribution", silver_value_distribution(spark, folder)),
        q.as_report("silver_date_profile", silver_date_profile(spark, folder)),
        q.distribution_report("nonpositive_quantity_status", dist),
        q.as_report("gift_match_summary", gift_match_summary(spark, folder)),
    ]
    return q.union_all(parts)
