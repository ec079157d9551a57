"""Silver cleansing: trimmed text, filled and typed amounts, one line per order and product.

The bronze feeds are typed copies of the CSVs. Silver keeps the same rows minus
unusable ones, with every text column trimmed of spaces, money as decimal(18,2),
and the transaction feed reduced to its best line per (order, product name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketworks import schemas
from basketworks.functions.text import ci_key, is_active_status, is_blank, trim_spaces

MONEY = "decimal(18,2)"


def trim_text(df: DataFrame, cols: list[str] = schemas.TEXT_COLUMNS) -> DataFrame:
    """Trim U+0020 spaces from the given text columns; blanks stay blank, nulls stay null."""
    return df.withColumns({c: trim_spaces(c) for c in cols})


def add_date_parts(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.withColumns(
        {
            "order_year": F.year(date_col),
            "order_month": F.month(date_col),
            "order_quarter": F.quarter(date_col),
        }
    )


def normalize_amounts(df: DataFrame) -> DataFrame:
    """Null amounts become 0, money becomes decimal(18,2) and the discount is made positive."""
    return df.withColumns(
        {
            "revenue": F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY),
            "discount_amount": F.abs(F.coalesce(F.col("discount_amount"), F.lit(0.0))).cast(MONEY),
            "total_invoice": F.coalesce(F.col("total_invoice"), F.lit(0.0)).cast(MONEY),
            "shipping_fee": F.coalesce(F.col("shipping_fee"), F.lit(0)).cast(MONEY),
            "quantity": F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint"),
        }
    )


def derive_amount_received(df: DataFrame, status_col: str = "order_status") -> DataFrame:
    """Received = revenue - discount for an active order, else 0; the source value is discarded."""
    received = F.when(is_active_status(status_col), F.col("revenue") - F.col("discount_amount")).otherwise(
        F.lit(0)
    )
    return df.withColumn("amount_received", received.cast(MONEY))


def keep_best_lines(feed: DataFrame) -> DataFrame:
    """Drop null order ids, then keep the highest-revenue line per (order_id, product name).

    The product name is compared trimmed and ignoring case, and null names form one
    group. Revenue counts null as 0. Ties go to the line that is smallest in its other
    columns in feed order (nulls first), so the winner never depends on partitioning.
    Spark keeps the first line per key of every map task before the shuffle, so a key
    repeated across a large share of the feed never reaches one task whole.
    """
    others = [F.col(c).asc_nulls_first() for c in feed.columns if c != "revenue"]
    key = Window.partitionBy("order_id", "_line_key").orderBy(
        F.coalesce(F.col("revenue"), F.lit(0)).desc(), *others, F.col("revenue").asc_nulls_first()
    )
    return (
        feed.filter(F.col("order_id").isNotNull())
        .withColumn("_line_key", ci_key(trim_spaces("product_name")))
        .withColumn("_rank", F.row_number().over(key))
        .filter("_rank = 1")
        .drop("_line_key", "_rank")
    )


def silver_transactions(bronze: DataFrame) -> DataFrame:
    """Bronze transactions to silver: best line per key, trimmed text, typed and derived amounts."""
    return clean_lines(keep_best_lines(bronze.select(*schemas.TRANSACTION_FEED.fieldNames())))


def clean_lines(best: DataFrame) -> DataFrame:
    """The silver columns of lines already reduced to one per (order, product name)."""
    return (
        best.transform(trim_text)
        .transform(add_date_parts)
        .transform(normalize_amounts)
        .transform(derive_amount_received)
        .select(*schemas.SILVER_TRANSACTION_COLUMNS)
    )


def silver_gifts(bronze_gifts: DataFrame) -> DataFrame:
    """Trim gift names and drop null ids and blank names; repeated gifts stay."""
    return bronze_gifts.filter(F.col("order_id").isNotNull() & ~F.coalesce(is_blank("gift_name"), F.lit(True))).select(
        "order_id", trim_spaces("gift_name").alias("gift_name")
    )


def silver_shipping(bronze_shipping: DataFrame) -> DataFrame:
    """Drop null ids and null or negative fees; fees become money. Repeats stay."""
    return bronze_shipping.filter(F.col("order_id").isNotNull() & (F.col("shipping_fee") >= 0)).select(
        "order_id", F.col("shipping_fee").cast(MONEY).alias("shipping_fee")
    )
