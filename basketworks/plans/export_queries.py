"""Reports on the raw order export and the feeds prepared from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.operators import prepare, quality
from basketworks.sources import tables, workbooks

C = F.col


def _export(spark: SparkSession, folder: str) -> DataFrame:
    return tables.order_export(spark, folder)


def export_transaction_feed(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.transaction_feed(_export(spark, folder), tables.taxonomy(spark, folder))


def workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction feed prepared straight from spreadsheet exports."""
    files = tables.read_table(spark, folder, "export_workbooks").filter(C("file_name").endswith(".xlsx"))
    lines = workbooks.workbook_rows(files.select(C("file_name").alias("path"), "content"), prepare.EXPORT_SHEET)
    export = lines.transform(prepare.rename_headers).transform(prepare.drop_unused)
    return prepare.transaction_feed(export, tables.taxonomy(spark, folder))


def export_gift_feed(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.gift_rows(_export(spark, folder))


def export_shipping_feed(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.shipping_rows(_export(spark, folder))


def referral_origins(spark: SparkSession, folder: str) -> DataFrame:
    export = _export(spark, folder).filter(C("referral").isNotNull())
    return export.groupBy("referral").agg(F.count(F.lit(1)).alias("rows")).select(
        "referral", prepare.referral_origin("referral").alias("origin"), "rows"
    )


def referral_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per origin of every export line, the null origin included, with its channel."""
    origins = _export(spark, folder).select(prepare.referral_origin("referral").alias("origin"))
    return origins.groupBy("origin").agg(F.count(F.lit(1)).alias("rows")).select(
        "origin", prepare.classify_channel("origin").alias("channel"), "rows"
    )


def traffic_source_attribution(spark: SparkSession, folder: str) -> DataFrame:
    lines = prepare.product_rows(_export(spark, folder)).transform(prepare.attribute_traffic)
    return lines.groupBy("traffic_source", "channel").agg(
        F.first("final_source").alias("final_source"), F.count(F.lit(1)).alias("rows")
    )


def test_account_emails(spark: SparkSession, folder: str) -> DataFrame:
    lines = prepare.product_rows(_export(spark, folder)).filter(prepare.is_test_account())
    return lines.groupBy("customer_email").agg(F.count(F.lit(1)).alias("rows"))


def product_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Category of every name sold, names that only test accounts bought included."""
    names = prepare.product_rows(_export(spark, folder)).select("product_name").distinct()
    return prepare.apply_taxonomy(
        names.withColumn("product_category", F.lit(None).cast("string")), tables.taxonomy(spark, folder)
    ).select("product_name", C("product_category").alias("category"), "sub_category")


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_summary(_export(spark, folder))


def distinct_product_sample(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    lines = prepare.product_rows(_export(spark, folder))
    return quality.distinct_sample(lines, ["product_name", "product_category"], n)
