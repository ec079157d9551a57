"""Data-quality checks and profiles. Each returns a small DataFrame.

Checks over many columns are computed in one aggregate and then unpivoted, so a
table is scanned once per check rather than once per column. Text compares
ignoring case (the lower-cased value is the group key) unless a check says
otherwise, and a group is shown by its smallest spelling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketworks.functions.numbers import rounded_percent
from basketworks.functions.text import ci_key, is_blank

C = F.col


def _text_cols(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}


def _ci(df: DataFrame, c: str) -> Column:
    """Case-insensitive comparison value of a column (text lower-cased, others as they are)."""
    return ci_key(c) if c in _text_cols(df) else C(c)


def unpivot_counts(row: DataFrame, label: str, value: str) -> DataFrame:
    """Turn a one-row aggregate into (label, value) rows, one per column."""
    cols = row.columns
    return row.unpivot([], cols, label, value).select(C(label), C(value).cast("bigint"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, row_count), every row counted."""
    return union_all(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table"), "row_count") for n, df in tables.items()]
    )


def reconcile_counts(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """(table, bronze_rows, silver_rows, rows_filtered_out) for each (before, after) pair."""
    frames = []
    for name, (before, after) in pairs.items():
        b = before.agg(F.count(F.lit(1))).scalar()
        a = after.agg(F.count(F.lit(1))).scalar()
        frames.append(
            before.sparkSession.range(1).select(
                F.lit(name).alias("table"),
                b.alias("bronze_rows"),
                a.alias("silver_rows"),
                (b - a).alias("rows_filtered_out"),
            )
        )
    return union_all(frames)


def missing_counts(df: DataFrame, null_only: list[str], null_or_blank: list[str]) -> DataFrame:
    """(column_name, null_count); for text columns a blank (spaces only) counts as missing."""
    aggs = [F.count_if(C(c).isNull()).alias(c) for c in null_only]
    aggs += [F.count_if(C(c).isNull() | is_blank(c)).alias(c) for c in null_or_blank]
    return unpivot_counts(df.agg(*aggs), "column_name", "null_count")


def padding_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, dirty_count): non-null values with leading or trailing U+0020 spaces."""
    return unpivot_counts(df.agg(*[F.count_if(C(c) != F.trim(C(c))).alias(c) for c in cols]), "column_name", "dirty_count")


def duplicate_metrics(df: DataFrame, keys: list[str], record_cols: list[str]) -> DataFrame:
    """Repeated keys, surplus rows per key, and surplus whole-record copies.

    Key groups leave out null order ids; whole records include them. Nulls group
    together; text compares ignoring case.
    """
    keyed = (
        df.filter(C("order_id").isNotNull())
        .groupBy(*[_ci(df, k).alias(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(C("n") > 1)
        .agg(F.count(F.lit(1)).alias("groups"), F.sum(C("n") - 1).alias("extra"))
    )
    records = (
        df.groupBy(*[_ci(df, c).alias(c) for c in record_cols])
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(C("n") > 1)
        .agg(F.sum(C("n") - 1).alias("extra"))
    )
    g = keyed.select(
        F.lit("duplicate_pairs (order_id + product_name)").alias("metric"),
        F.coalesce(C("groups"), F.lit(0)).cast("bigint").alias("metric_value"),
    )
    e = keyed.select(
        F.lit("duplicate_extra_rows (order_id + product_name)").alias("metric"),
        F.coalesce(C("extra"), F.lit(0)).cast("bigint").alias("metric_value"),
    )
    r = records.select(
        F.lit("exact_duplicate_extra_rows (full record)").alias("metric"),
        F.coalesce(C("extra"), F.lit(0)).cast("bigint").alias("metric_value"),
    )
    return union_all([g, e, r])


def duplicate_conflicts(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """For repeated keys (order id not null), how many disagree on each column.

    Two values disagree when their smallest and largest non-null values differ;
    nulls are not a value. All counts are null when no key repeats.
    """
    per_key = (
        df.filter(C("order_id").isNotNull())
        .groupBy(*[_ci(df, k).alias(f"_k_{k}") for k in keys])
        .agg(
            F.count(F.lit(1)).alias("_n"),
            *[(F.min(_ci(df, c)) != F.max(_ci(df, c))).alias(c) for c in cols],
        )
        .filter(C("_n") > 1)
    )
    return per_key.agg(
        *[F.sum(F.when(C(c), 1).otherwise(0)).cast("bigint").alias(f"count_diff_{c}") for c in cols]
    )


def rule_violations(checks: list[tuple[DataFrame, dict[str, Column]]]) -> DataFrame:
    """(issue, invalid_count): rows meeting each labelled condition, one aggregate per table."""
    frames = [unpivot_counts(df.agg(*[F.count_if(cond).alias(lbl) for lbl, cond in rules.items()]), "issue", "invalid_count") for df, rules in checks]
    return union_all(frames)


def date_profile(df: DataFrame, col: str = "date", with_nulls: bool = True) -> DataFrame:
    aggs = [
        F.min(col).alias("earliest_date"),
        F.max(col).alias("latest_date"),
        F.count_distinct(col).alias("distinct_dates"),
    ]
    if with_nulls:
        aggs.append(F.count_if(C(col).isNull()).alias("null_dates"))
    out = df.agg(*aggs).withColumn("date_span_days", F.datediff("latest_date", "earliest_date"))
    return out


def cardinalities(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, distinct_values): exact distinct non-null values, text ignoring case."""
    row = df.agg(*[F.count_distinct(_ci(df, c)).alias(c) for c in cols])
    return unpivot_counts(row, "column_name", "distinct_values")


def approx_cardinalities(df: DataFrame, cols: list[str], lg_config_k: int = 14) -> DataFrame:
    """(column_name, estimated_distinct) from mergeable HLL sketches, text ignoring case.

    A sketch with 2^14 buckets has about 0.8% relative standard error, and small
    counts are kept as exact coupon lists, so estimates of up to a few hundred
    values are exact. Repeated rows never change a sketch.
    """
    # The sketch skips empty strings, so every value is prefixed to keep a blank a value.
    value = {c: F.concat(F.lit("v"), _ci(df, c).cast("string")) for c in cols}
    row = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(value[c], lg_config_k)).alias(c) for c in cols])
    return row.unpivot([], cols, "column_name", "estimated_distinct").select(
        "column_name", C("estimated_distinct").cast("double")
    )


def distribution(df: DataFrame, cols: list[str], places: int = 2) -> DataFrame:
    """(column_name, value, row_count, pct) per distinct value, largest first within a column.

    Null is a value of its own; pct is the share of all rows of ``df``.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    frames = []
    for c in cols:
        frames.append(
            df.groupBy(_ci(df, c).alias("_key"))
            .agg(F.min(c).alias("value"), F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(c).alias("column_name"),
                "value",
                "row_count",
                rounded_percent(C("row_count"), total, places).alias("pct"),
            )
        )
    return union_all(frames).orderBy("column_name", F.desc("row_count"))


def placeholder_profile(df: DataFrame, col: str = "manufacturer", placeholder: str = "--") -> DataFrame:
    """Rows and distinct values per kind of maker: null, blank, placeholder and valid."""
    c = C(col)
    kinds = {
        "null": c.isNull(),
        "blank": c.isNotNull() & is_blank(c),
        placeholder: c == placeholder,
        "valid": c.isNotNull() & ~is_blank(c) & (c != placeholder),
    }
    aggs = []
    for i, cond in enumerate(kinds.values()):
        aggs.append(F.count_if(cond).alias(f"r{i}"))
        aggs.append(F.count_distinct(F.when(cond, ci_key(c))).alias(f"d{i}"))
    row = df.agg(*aggs)
    frames = [
        row.select(F.lit(k).alias("kind"), C(f"r{i}").alias("row_count"), C(f"d{i}").alias("distinct_values"))
        for i, k in enumerate(kinds)
    ]
    return union_all(frames)


def orphan_counts(children: dict[str, DataFrame], parent: DataFrame, key: str = "order_id") -> DataFrame:
    """(issue, orphan_count): child rows whose key matches no parent row."""
    keys = parent.select(key).filter(C(key).isNotNull())
    frames = [
        child.join(keys, key, "left_anti").agg(F.count(F.lit(1)).alias("orphan_count")).select(F.lit(label).alias("issue"), "orphan_count")
        for label, child in children.items()
    ]
    return union_all(frames)


def formula_check(df: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Invoice against revenue plus the signed discount, within ``tolerance``."""
    rows = df.filter(C("revenue").isNotNull() & C("total_invoice").isNotNull())
    diff = F.abs(C("total_invoice") - (C("revenue") + C("discount_amount")))
    return rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(diff < tolerance).alias("formula_match"),
        F.count_if(diff >= tolerance).alias("formula_mismatch"),
        F.max(diff).alias("max_diff"),
    )


def derived_mismatches(df: DataFrame, checks: dict[str, tuple[str, Column]]) -> DataFrame:
    """(issue, mismatch_count) of stored values against expressions; nulls never mismatch."""
    row = df.agg(*[F.count_if(C(stored) != expr).alias(label) for label, (stored, expr) in checks.items()])
    return unpivot_counts(row, "issue", "mismatch_count")


def name_matches(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Each distinct left name as MATCHED or NO MATCH against right names, ignoring case."""
    names = left.groupBy(ci_key(left_col).alias("_key")).agg(F.min(left_col).alias(left_col))
    targets = right.select(ci_key(right_col).alias("_key")).filter(C("_key").isNotNull()).distinct()
    return (
        names.join(targets.withColumn("_hit", F.lit(True)), "_key", "left")
        .select(left_col, F.when(C("_hit"), "MATCHED").otherwise("NO MATCH").alias("status"), "_key")
        .orderBy("status", "_key", left_col)
        .drop("_key")
    )


MERGE_ADVICE = "GỘP vào Dim_Product"  # merge gifts into the product dimension
KEEP_ADVICE = "GIỮ Dim_Gift RIÊNG"  # keep a separate gift dimension


def match_summary(matches: DataFrame, threshold: float = 80.0) -> DataFrame:
    row = matches.agg(
        F.count(F.lit(1)).alias("total_distinct_gifts"),
        F.count_if(C("status") == "MATCHED").alias("matched"),
        F.count_if(C("status") == "NO MATCH").alias("no_match"),
    )
    share_ok = (C("total_distinct_gifts") > 0) & (C("matched") * 100 >= C("total_distinct_gifts") * F.lit(threshold))
    return row.select(
        "total_distinct_gifts",
        "matched",
        "no_match",
        rounded_percent(C("matched"), C("total_distinct_gifts"), 1).alias("match_pct"),
        F.when(share_ok, MERGE_ADVICE).otherwise(KEEP_ADVICE).alias("recommendation"),
    )


def column_summary(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type, non_null_count) for every column of ``df``."""
    spark: SparkSession = df.sparkSession
    row = df.agg(*[F.count(C(c)).alias(c) for c in df.columns])
    counts = row.unpivot([], df.columns, "column_name", "non_null_count")
    types = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string",
    )
    return types.join(counts, "column_name").select("position", "column_name", "data_type", C("non_null_count").cast("bigint"))


def distinct_sample(df: DataFrame, cols: list[str], n: int = 10) -> DataFrame:
    """The ``n`` smallest distinct combinations of ``cols`` (binary order, nulls first)."""
    return df.select(*cols).distinct().orderBy(*[C(c).asc_nulls_first() for c in cols]).limit(n)


def as_report(check: str, df: DataFrame, label: str | None = None, value: str | None = None) -> DataFrame:
    """One check as (check, item, value) text rows for the long quality report.

    With ``label`` and ``value`` each row gives one item; without them the check
    is a single row and every column becomes an item named after it.
    """
    if label is not None:
        return df.select(F.lit(check).alias("check"), C(label).cast("string").alias("item"), C(value).cast("string").alias("value"))
    return df.unpivot([], [F.col(c).cast("string").alias(c) for c in df.columns], "item", "value").select(
        F.lit(check).alias("check"), "item", "value"
    )


def distribution_report(check: str, df: DataFrame) -> DataFrame:
    """A distribution as (check, item, value); item is column=value, null shown as nothing and '' as two quotes."""
    shown = F.when(C("value") == "", F.lit('""')).otherwise(F.coalesce(C("value"), F.lit("")))
    item = F.concat(C("column_name"), F.lit("="), shown)
    return df.select(F.lit(check).alias("check"), item.alias("item"), C("row_count").cast("string").alias("value"))
