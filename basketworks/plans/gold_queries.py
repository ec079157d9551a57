"""Gold tables and basket reports of a first load, one function per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.operators import basket, constraints, model, reports
from basketworks.plans import layers


def _gold_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return layers.gold(spark, folder)[name]


def dim_region(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_table(spark, folder, "dim_region")


def dim_province(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_table(spark, folder, "dim_province")


def dim_district(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_table(spark, folder, "dim_district")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_table(spark, folder, "dim_customer")


def dim_manufacturer(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_table(spark, folder, "dim_manufacturer")


def dim_category(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_table(spark, folder, "dim_category")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_table(spark, folder, "dim_date")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_table(spark, folder, "dim_product")


def dim_order(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_table(spark, folder, "dim_order")


def dim_gift(spark: SparkSession, folder: str) -> DataFrame:
    return model.dim_gift(layers.silver(spark, folder)["gifts"])


def fact_order_line(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_table(spark, folder, "fact_order_line")


def fact_gift(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_table(spark, folder, "fact_gift")


def basket_item_labels(spark: SparkSession, folder: str) -> DataFrame:
    return basket.item_labels(_gold_table(spark, folder, "dim_product"))


def basket_items(spark: SparkSession, folder: str) -> DataFrame:
    return basket.basket_items(layers.baskets(spark, folder))


def item_counts(spark: SparkSession, folder: str) -> DataFrame:
    return basket.item_counts(layers.baskets(spark, folder))


def pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return basket.pair_counts(layers.baskets(spark, folder))


def product_pair_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which products are bought together, with support, confidence and lift."""
    return basket.pair_rules(layers.baskets(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str, min_orders: int = 20) -> DataFrame:
    return basket.frequent_itemsets(layers.baskets(spark, folder), min_orders)


def association_rules(spark: SparkSession, folder: str, min_orders: int = 20) -> DataFrame:
    """What customers who bought several items together also bought."""
    return basket.association_rules(layers.baskets(spark, folder), min_orders)


def basket_recommendations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The items each active order's customer is most likely to want next."""
    return basket.recommendations(layers.baskets(spark, folder), k)


def order_products(spark: SparkSession, folder: str) -> DataFrame:
    g = layers.gold(spark, folder)
    orders = model.order_heads(g.silver, date_id=model.date_id("date"), order_status=F.col("order_status"))
    return reports.order_products(
        g["fact_order_line"], g["dim_product"], g["dim_category"], g["dim_manufacturer"], orders, g["dim_date"]
    )


def average_price(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_price(layers.gold(spark, folder))


def flat_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.flat_sales(layers.gold(spark, folder))


def revenue_by_month_source(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue of active orders per traffic source, over lines of known products."""
    silver = layers.silver(spark, folder, materialize=True)["transactions"]
    orders = model.order_heads(
        silver, date_id=model.date_id("date"), traffic_source=F.col("traffic_source"), order_status=F.col("order_status")
    )
    products = model.known_products(silver)
    lines = model.with_product_key(silver).join(products, model.PRODUCT_KEY, "left_semi").select(
        "order_id", "quantity", "revenue", "discount_amount", "amount_received"
    )
    return reports.revenue_by_month_source(lines, orders)


def regional_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of active orders by selling region, province and district, with subtotals."""
    return reports.regional_sales(layers.silver(spark, folder)["transactions"])


def shipping_fee_coverage(spark: SparkSession, folder: str) -> DataFrame:
    s = layers.silver(spark, folder, materialize=True)
    return reports.shipping_fee_coverage(layers.gold_from_silver(s), s["shipping"])


def gold_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Constraint violations of the gold tables a first load would write."""
    return constraints.constraint_violations(layers.gold(spark, folder, materialize=True).tables())
