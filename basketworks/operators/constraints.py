"""Gold constraints: keys, uniqueness, required columns, text lengths and references.

Parquet enforces none of these, so every gold load counts violations before it
publishes anything. Counts come from grouped aggregates and anti joins on the
non-null keys, so no table is compared with itself row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.functions.text import ci_key
from basketworks.operators import model

C = F.col

PRIMARY_KEYS = {
    "dim_region": ["region_id"],
    "dim_province": ["province_id"],
    "dim_district": ["district_id"],
    "dim_customer": ["customer_id"],
    "dim_manufacturer": ["manufacturer_id"],
    "dim_category": ["category_id"],
    "dim_date": ["date_id"],
    "dim_product": ["product_id"],
    "dim_order": ["order_id"],
    "dim_gift": ["gift_id"],
    "fact_order_line": ["order_id", "product_id"],
    "fact_gift": ["fact_gift_id"],
}
NATURAL_KEYS = {
    "dim_region": ["region_name"],
    "dim_province": ["province_name", "region_id"],
    "dim_district": ["district_name", "province_id"],
    "dim_customer": ["customer_email"],
    "dim_manufacturer": ["manufacturer_name"],
    "dim_category": ["category_name"],
    "dim_date": ["date"],
    "dim_product": ["product_name", "version"],
    "dim_gift": ["gift_name"],
}
NULLABLE = {
    "dim_customer": {"customer_name"},
    "dim_order": {"customer_id", "district_id", "traffic_source", "order_status", "payment_method"},
}
LONG_TEXT = {"customer_email", "customer_name", "product_name", "manufacturer_name", "gift_name"}
SHORT_TEXT = {"quarter_name": 5, "month_name": 20, "week_day_name": 20}
DEFAULT_LENGTH = 100
FOREIGN_KEYS = {
    "dim_province": {"region_id": ("dim_region", "region_id")},
    "dim_district": {"province_id": ("dim_province", "province_id")},
    "dim_product": {
        "category_id": ("dim_category", "category_id"),
        "manufacturer_id": ("dim_manufacturer", "manufacturer_id"),
    },
    "dim_order": {
        "date_id": ("dim_date", "date_id"),
        "customer_id": ("dim_customer", "customer_id"),
        "district_id": ("dim_district", "district_id"),
    },
    "fact_order_line": {"order_id": ("dim_order", "order_id"), "product_id": ("dim_product", "product_id")},
    "fact_gift": {"order_id": ("dim_order", "order_id"), "gift_id": ("dim_gift", "gift_id")},
}
# Rules named in a failed load, for the violations a bad feed line causes.
RULE_NAMES = {
    ("dim_order", "not_null"): "an order without a date",
    ("dim_product", "not_null"): "a product without a name",
}


def max_length(column: str) -> int:
    if column in LONG_TEXT:
        return 255
    return SHORT_TEXT.get(column, DEFAULT_LENGTH)


def _row(table: str, check: str, count) -> DataFrame:
    return count.select(F.lit(table).alias("table"), F.lit(check).alias("check"), F.coalesce(C("n"), F.lit(0)).cast("bigint").alias("violations"))


def _repeats(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c")).agg(F.sum(C("c") - 1).alias("n"))


def constraint_violations(gold: dict[str, DataFrame]) -> DataFrame:
    """(table, check, violations) for every check that applies to each gold table."""
    rows = []
    for table, df in gold.items():
        pk = PRIMARY_KEYS[table]
        # Rows beyond the first per id, plus every row whose id is (partly) null.
        any_null_pk = reduce(lambda a, b: a | b, [C(k).isNull() for k in pk])
        per_id = df.groupBy(*pk).agg(F.count(F.lit(1)).alias("c"))
        rows.append(_row(table, "primary_key", per_id.agg(F.sum(F.when(any_null_pk, C("c")).otherwise(C("c") - 1)).alias("n"))))
        if table in NATURAL_KEYS:
            text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
            keys = [ci_key(k) if k in text else C(k) for k in NATURAL_KEYS[table]]
            rows.append(_row(table, "unique", _repeats(df, keys)))
        required = [c for c in df.columns if c not in NULLABLE.get(table, set())]
        plain = {"not_null": reduce(lambda a, b: a | b, [C(c).isNull() for c in required])}
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if text_cols:
            plain["length"] = reduce(lambda a, b: a | b, [F.coalesce(F.length(C(c)) > max_length(c), F.lit(False)) for c in text_cols])
        counts = df.agg(*[F.count_if(broken).alias(check) for check, broken in plain.items()])
        rows.append(counts.unpivot([], list(plain), "check", "violations").select(F.lit(table).alias("table"), "check", "violations"))
        if table in FOREIGN_KEYS:
            probe = df
            dangling = F.lit(0)
            for i, (col, (target, target_col)) in enumerate(FOREIGN_KEYS[table].items()):
                marker = f"_hit{i}"
                refs = gold[target].select(C(target_col).alias(col)).distinct().withColumn(marker, F.lit(True))
                probe = probe.join(refs, col, "left")
                dangling = dangling + (C(col).isNotNull() & C(marker).isNull()).cast("int")
            rows.append(_row(table, "foreign_key", probe.agg(F.sum(dangling).alias("n"))))
    return reduce(lambda a, b: a.unionByName(b), rows)


def faulty_orders(silver: DataFrame) -> DataFrame:
    """(order_id, reasons): orders whose lines would break a gold rule, with every reason that applies."""
    undated = model.order_heads(silver, date=C("date")).filter(C("date").isNull())
    nameless = silver.filter(model.proves_product() & C("product_name").isNull())
    faults = undated.select("order_id", F.lit("no order date").alias("reason")).unionByName(
        nameless.select("order_id", F.lit("no product name").alias("reason"))
    )
    return faults.groupBy("order_id").agg(F.sort_array(F.collect_set("reason")).alias("reasons"))


class GoldConstraintError(RuntimeError):
    """A gold load found constraint violations and published nothing."""

    def __init__(self, violations: list[tuple[str, str, int]]):
        self.violations = violations
        parts = []
        for table, check, n in violations:
            rule = RULE_NAMES.get((table, check))
            parts.append(f"{table} {check}: {n} rows" + (f" ({rule})" if rule else ""))
        super().__init__("gold load rejected: " + "; ".join(parts))
