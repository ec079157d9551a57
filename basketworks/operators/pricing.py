"""Unit prices over time: changes, discount periods and quantiles.

A product may hold a large share of all order lines, so its lines are first reduced to one row per
day. What follows (windows over a product's days, summaries of a period) works on days, whose
number the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketworks.functions.numbers import rounded_ratio
from basketworks.functions.text import ci_key, is_active_status

C = F.col
#: Size of a price summary; its rank error is then about 0.2%.
SUMMARY_K = 2_000
PERIODS = ("month", "quarter", "year")


def unit_price() -> Column:
    """revenue / quantity to 2 decimals, halves away from zero; null unless the quantity is above 0."""
    cents = rounded_ratio(F.abs("revenue") * 100, C("quantity") * 100, 2)
    return F.when(C("quantity") > 0, F.when(C("revenue") < 0, -cents).otherwise(cents)).cast("decimal(18,2)")


def price_changes(silver: DataFrame) -> DataFrame:
    """Every named line's unit price beside the product's at its last sale on an earlier day.

    A product is a name and version. Its sales of one day are reduced to the one with the highest
    order id. A window over the product's days then finds the last day before with a sale.
    """
    product = ["_name", "_version"]
    lines = silver.where(C("product_name").isNotNull()).select(
        "order_id", "product_name", "version", "date", unit_price().alias("unit_price"),
        ci_key("product_name").alias("_name"), ci_key(F.coalesce("version", F.lit(""))).alias("_version"),
    )
    sale = F.when(C("unit_price") > 0, F.struct("date", "order_id", "unit_price"))
    days = lines.where(C("date").isNotNull()).groupBy(*product, "date").agg(F.max(sale).alias("_sale"))
    before = Window.partitionBy(*product).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    previous = days.select(*product, "date", F.last("_sale", ignorenulls=True).over(before).alias("_previous"))
    return lines.join(previous, [*product, "date"], "left").select(
        "order_id",
        "product_name",
        "version",
        "date",
        "unit_price",
        C("_previous.order_id").alias("previous_order_id"),
        C("_previous.date").alias("previous_date"),
        C("_previous.unit_price").alias("previous_price"),
        (C("unit_price") - C("_previous.unit_price")).cast("decimal(18,2)").alias("price_change"),
    )


def discount_periods(lines: DataFrame) -> DataFrame:
    """(product_name, period_start, period_end, orders_with_product) of each run of discounted sale days.

    ``lines`` has one row per order and product name, as silver does, so a day's rows are its orders.
    """
    days = lines.where(C("product_name").isNotNull()).groupBy(ci_key("product_name").alias("_name"), "date").agg(
        F.min("product_name").alias("product_name"), F.bool_and(C("discount_amount") > 0).alias("_discounted"), F.count(F.lit(1)).alias("_orders")
    )
    product = Window.partitionBy("_name")
    runs = days.withColumns({
        "product_name": F.min("product_name").over(product),
        "_run": F.count_if(~C("_discounted")).over(product.orderBy("date")),
    })
    return runs.where("_discounted").groupBy("_name", "product_name", "_run").agg(
        F.min("date").alias("period_start"), F.max("date").alias("period_end"), F.sum("_orders").alias("orders_with_product")
    ).drop("_name", "_run")


def orders_between(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` with orders_placed: the distinct orders with a line from period_start to period_end.

    Both ends must be dates of ``lines``. Orders per day are summed up along the calendar, so a
    period takes two look-ups, however long it is. That counts an order once per date, so the steps
    of orders from one date to the next that lie within the period are taken off again; periods
    meet them month by month.
    """
    by_order = Window.partitionBy("order_id").orderBy("date")
    dates = lines.select("order_id", "date").distinct().withColumn("_from", F.lag("date").over(by_order))
    # One row per day, so that a single task may order them.
    so_far = dates.groupBy("date").agg(F.count(F.lit(1)).alias("_n")).withColumn("_up_to", F.sum("_n").over(Window.orderBy("date")))
    steps = dates.where(C("_from").isNotNull()).groupBy("_from", C("date").alias("_to")).agg(F.count(F.lit(1)).alias("_steps"))
    months = F.sequence(F.trunc("period_start", "month"), F.trunc("period_end", "month"), F.expr("INTERVAL 1 MONTH"))
    spans = periods.select("period_start", "period_end").distinct()
    inside = (
        spans.withColumn("_month", F.explode(months))
        .join(steps.withColumn("_month", F.trunc("_to", "month")), "_month")
        .where((C("_from") >= C("period_start")) & (C("_to") <= C("period_end")))
        .groupBy("period_start", "period_end")
        .agg(F.sum("_steps").alias("_repeats"))
    )
    counted = (
        spans.join(so_far.select(C("date").alias("period_start"), (C("_up_to") - C("_n")).alias("_before")), "period_start")
        .join(so_far.select(C("date").alias("period_end"), "_up_to"), "period_end")
        .join(inside, ["period_start", "period_end"], "left")
    )
    placed = (C("_up_to") - C("_before") - F.coalesce("_repeats", F.lit(0))).alias("orders_placed")
    return periods.join(counted.select("period_start", "period_end", placed), ["period_start", "period_end"])


def discount_period_uptake(silver: DataFrame) -> DataFrame:
    """For every discount period of a product, the share of the shop's active orders that took it."""
    lines = silver.where(C("date").isNotNull() & is_active_status("order_status")).select("order_id", "date", "product_name", "discount_amount")
    return orders_between(lines, discount_periods(lines)).select(
        "product_name",
        "period_start",
        "period_end",
        "orders_placed",
        "orders_with_product",
        rounded_ratio(C("orders_with_product"), C("orders_placed"), 6).alias("uptake"),
    )


def daily_price_summaries(silver: DataFrame) -> DataFrame:
    """(date, category_key, product_category, lines, prices): a mergeable quantile sketch per day and category."""
    sold = silver.where(C("date").isNotNull() & (C("quantity") > 0) & (C("revenue") > 0))
    price = C("revenue").cast("double") / C("quantity")
    return sold.groupBy("date", ci_key("product_category").alias("category_key")).agg(
        F.min("product_category").alias("product_category"),
        F.count(F.lit(1)).alias("lines"),
        F.kll_sketch_agg_double(price, F.lit(SUMMARY_K)).alias("prices"),
    )


def price_quantiles(daily: DataFrame) -> DataFrame:
    """Low, middle and high prices per category and calendar period, from daily summaries alone."""
    starts = [F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("period_start")) for p in PERIODS]
    starts.append(F.struct(F.lit("all").alias("period"), F.lit(None).cast("date").alias("period_start")))
    names = daily.groupBy(C("category_key").alias("_key")).agg(F.min("product_category").alias("product_category"))
    merged = (
        daily.select("category_key", "lines", "prices", F.explode(F.array(*starts)).alias("_in"))
        .groupBy("category_key", "_in.period", "_in.period_start")
        .agg(F.sum("lines").alias("lines"), F.kll_merge_agg_double("prices", F.lit(SUMMARY_K)).alias("prices"))
    )
    quantiles = [F.kll_sketch_get_quantile_double("prices", F.lit(q / 100)).alias(f"p{q}") for q in (10, 50, 90)]
    return merged.join(names, C("category_key").eqNullSafe(C("_key"))).select("product_category", "period", "period_start", "lines", *quantiles)
