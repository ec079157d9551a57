"""Building the bronze, silver and gold layers in memory from a data folder.

Bronze is the feeds as read. Silver transactions are stored once when several
tables will read them, so the deduplicating window runs once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketworks.operators import basket, cleanse, model
from basketworks.session import stored
from basketworks.sources import tables


def bronze(spark: SparkSession, folder: str, transactions: str = "txn_feed") -> dict[str, DataFrame]:
    return {
        "transactions": tables.transaction_feed(spark, folder, transactions),
        "gifts": tables.gift_feed(spark, folder),
        "shipping": tables.shipping_feed(spark, folder),
    }


def silver_from_bronze(layer: dict[str, DataFrame], materialize: bool = False) -> dict[str, DataFrame]:
    out = {
        "transactions": cleanse.silver_transactions(layer["transactions"]),
        "gifts": cleanse.silver_gifts(layer["gifts"]),
        "shipping": cleanse.silver_shipping(layer["shipping"]),
    }
    if materialize:
        out["transactions"] = stored(out["transactions"], "silver")
    return out


def silver(spark: SparkSession, folder: str, materialize: bool = False) -> dict[str, DataFrame]:
    return silver_from_bronze(bronze(spark, folder), materialize)


def gold_from_silver(
    layer: dict[str, DataFrame], previous: dict[str, DataFrame] | None = None, materialize: bool = False
) -> model.GoldModel:
    return model.build_gold(layer["transactions"], layer["gifts"], previous, materialize)


def gold(spark: SparkSession, folder: str, materialize: bool = False) -> model.GoldModel:
    """The gold model of a first load. ``materialize`` stores the tables built
    without surrogate keys, for reports that read a table more than once."""
    return gold_from_silver(silver(spark, folder, materialize=True), materialize=materialize)


def baskets_of(g: dict[str, DataFrame]) -> DataFrame:
    """Distinct (order_id, item_key, label) of a gold model's active orders, stored for reuse."""
    return stored(basket.basket_lines(g["fact_order_line"], g["dim_product"], g["dim_order"]), "baskets")


BASKET_COLUMNS = [
    "order_id", "product_name", "version", "order_status", "product_category", "manufacturer", "quantity", "revenue",
]


def baskets(spark: SparkSession, folder: str) -> DataFrame:
    """The same of a first load, built from silver without assigning ids."""
    lines = silver(spark, folder)["transactions"].select(*BASKET_COLUMNS)
    return stored(basket.silver_basket_lines(stored(lines, "silver")), "baskets")


def counts_of(gold: dict[str, DataFrame]) -> DataFrame:
    """(table, row_count) for each gold table."""
    from functools import reduce

    from pyspark.sql import functions as F

    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table"), "row_count") for name, df in gold.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
