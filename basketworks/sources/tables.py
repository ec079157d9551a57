"""Reading the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketworks import schemas


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def transaction_feed(spark: SparkSession, folder: str, name: str = "txn_feed") -> DataFrame:
    """A transaction feed, columns in feed order."""
    return read_table(spark, folder, name).select(*schemas.TRANSACTION_FEED.fieldNames())


def gift_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gift_feed").select("order_id", "gift_name")


def shipping_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ship_feed").select("order_id", "shipping_fee")


def taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxonomy").select("product_name", "category", "sub_category")


def order_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_export").select(*schemas.EXPORT.fieldNames())
