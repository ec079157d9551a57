"""Reporting views over the gold model: flat sales lines and their roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketworks.functions.numbers import rounded_percent
from basketworks.functions.text import ci_key, is_active_status
from basketworks.operators.model import region_of

C = F.col


def flat_sales(g) -> DataFrame:
    """Order lines joined out along every dimension key; customer and district are optional."""
    order = g["dim_order"].select("order_id", "date_id", "customer_id", "district_id", "traffic_source", "order_status", "payment_method")
    date = g["dim_date"].select("date_id", "date", "year", "quarter_name", "month_name")
    customer = g["dim_customer"].select("customer_id", "customer_email")
    place = (
        g["dim_district"].select("district_id", "district_name", "province_id")
        .join(g["dim_province"].select("province_id", "province_name", "region_id"), "province_id", "left")
        .join(g["dim_region"].select("region_id", "region_name"), "region_id", "left")
        .select("district_id", "district_name", "province_name", "region_name")
    )
    product = (
        g["dim_product"].select("product_id", "product_name", "version", "category_id", "manufacturer_id")
        .join(g["dim_category"], "category_id", "left")
        .join(g["dim_manufacturer"], "manufacturer_id", "left")
        .select("product_id", "product_name", "version", "category_name", "manufacturer_name")
    )
    return (
        g["fact_order_line"]
        .join(order, "order_id", "left")
        .join(date, "date_id", "left")
        .join(customer, "customer_id", "left")
        .join(place, "district_id", "left")
        .join(product, "product_id", "left")
        .select(
            "order_id", "product_id", "quantity", "revenue", "discount_amount", "amount_received",
            "date", "year", "quarter_name", "month_name", "traffic_source", "order_status", "payment_method",
            "customer_email", "district_name", "province_name", "region_name",
            "product_name", "version", "category_name", "manufacturer_name",
        )
    )


def order_products(fact: DataFrame, product: DataFrame, category: DataFrame, manufacturer: DataFrame,
                   order: DataFrame, date: DataFrame) -> DataFrame:
    """Product lines of active orders with product, category, maker and order date."""
    products = product.join(category, "category_id", "left").join(manufacturer, "manufacturer_id", "left")
    active = order.filter(is_active_status("order_status")).select("order_id", "date_id")
    return (
        fact.select("order_id", "product_id")
        .join(active, "order_id")
        .join(date.select("date_id", "date", "year", "month_name"), "date_id", "left")
        .join(products, "product_id", "left")
        .select("order_id", "product_name", "version", "category_name", "manufacturer_name", "date", "year", "month_name")
    )


def revenue_by_month_source(lines: DataFrame, order: DataFrame) -> DataFrame:
    """Monthly sales of active orders per traffic source, from order lines and their
    orders' (date_id, traffic_source, order_status)."""
    active = order.filter(is_active_status("order_status")).select(
        "order_id",
        F.floor(C("date_id") / 10000).cast("int").alias("year"),
        F.floor(C("date_id") / 100 % 100).cast("int").alias("month"),
        "traffic_source",
    )
    return lines.join(active, "order_id").groupBy("year", "month", "traffic_source").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").alias("revenue"),
        F.sum("discount_amount").alias("discount_amount"),
        F.sum("amount_received").alias("amount_received"),
    )


PLACES = ["region_name", "province_name", "district_name"]


def regional_sales(silver: DataFrame) -> DataFrame:
    """Active sales per region, province and district, with subtotals and a grand total.

    ``level`` names what a row sums ('district', 'province', 'region' or 'total'), which
    tells a subtotal from a place whose name is missing. Names compare ignoring case.
    Lines are summed per order and place first, so the four levels expand those sums.
    """
    keys = [f"_{c}" for c in PLACES]
    measures = ["lines", "quantity", "revenue", "discount_amount", "amount_received"]
    placed = silver.filter(is_active_status("order_status")).select(
        "order_id", "quantity", "revenue", "discount_amount", "amount_received", F.lit(1).alias("lines"),
        region_of("branch").alias("region_name"), C("province").alias("province_name"), C("district").alias("district_name"),
    )
    per_order = placed.groupBy("order_id", *[ci_key(c).alias(k) for c, k in zip(PLACES, keys)]).agg(
        *[F.min(c).alias(c) for c in PLACES], *[F.sum(m).alias(m) for m in measures]
    )
    # Bits of the grouping id, from the region's down, are set where a row sums over that place.
    summed = per_order.rollup(*keys).agg(
        F.grouping_id().alias("_over"),
        F.count_distinct("order_id").alias("orders"),
        *[F.sum(m).alias(m) for m in measures],
        *[F.min(c).alias(c) for c in PLACES],
    )
    shown = {
        c: F.when(C("_over").bitwiseAND(4 >> i) == 0, F.min(c).over(Window.partitionBy(k, C("_over").bitwiseAND(4 >> i))))
        for i, (c, k) in enumerate(zip(PLACES, keys))
    }
    level = F.element_at(F.create_map(*[F.lit(x) for x in (0, "district", 1, "province", 3, "region", 7, "total")]), C("_over").cast("int"))
    return summed.select(
        level.alias("level"),
        *[name.alias(c) for c, name in shown.items()],
        "orders",
        C("lines").cast("bigint").alias("lines"),
        C("quantity").cast("bigint").alias("quantity"),
        *[C(m).cast("decimal(28,2)").alias(m) for m in measures[2:]],
    )


def average_price(g) -> DataFrame:
    """Mean of revenue / quantity per product; lines with quantity 0 give no value."""
    unit = F.try_divide(C("revenue").cast("double"), F.when(C("quantity") != 0, C("quantity")))
    return g["fact_order_line"].groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.avg(unit).alias("average_price")
    )


def shipping_fee_coverage(g, shipping: DataFrame) -> DataFrame:
    orders = g["dim_order"].select("order_id")
    with_fee = orders.join(shipping.select("order_id"), "order_id", "left_semi")
    n = orders.agg(F.count(F.lit(1))).scalar()
    k = with_fee.agg(F.count(F.lit(1))).scalar()
    return orders.sparkSession.range(1).select(
        n.alias("orders"), k.alias("orders_with_fee"), rounded_percent(k, n, 1).alias("pct")
    )
