"""Plan shape: no Python evaluation, no cartesian products, pruned and filtered scans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from basketworks.operators import model
from basketworks.plans import export_queries, layers, quality_queries
from basketworks.session import stored
from tests.fixtures import golden_bronze


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def test_export_feed_plan(spark, small):
    text = plan_text(export_queries.export_transaction_feed(spark, small))
    for op in FORBIDDEN:
        assert op not in text, op


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_text(quality_queries.bronze_date_profile(spark, small))
    assert "ReadSchema: struct<date:date>" in text


def test_filters_reach_the_scan(spark, small):
    text = plan_text(quality_queries.silver_gifts(spark, small))
    assert "PushedFilters: [IsNotNull(order_id)" in text


def test_silver_dedup_limits_each_key_before_the_shuffle(spark, small):
    text = plan_text(quality_queries.silver_transactions(spark, small))
    assert text.count("WindowGroupLimit") >= 2 and "Partial" in text


def test_a_first_load_merges_with_nothing(spark):
    silver = {name: spark.createDataFrame([], schema) for name, schema in (("t", "branch string"),)}
    text = plan_text(silver["t"].join(model.empty(spark, "dim_region"), silver["t"]["branch"] == F.col("region_name"), "left_anti"))
    assert "Join" not in text


@pytest.fixture(scope="module")
def silver(spark):
    return stored(layers.silver_from_bronze(golden_bronze(spark))["transactions"], "silver")


def scan_stage(df) -> str:
    """The part of a plan that reads the lines, up to its first shuffle."""
    tree = plan_text(df).split("\n\n")[0]
    return tree[tree.rindex("Exchange"):]


def test_names_are_made_distinct_before_rows_are_sorted(silver):
    for names in (
        model._distinct_names(silver, F.col("manufacturer"), "manufacturer_name"),
        model._distinct_names(model.distinct_rows(silver.select("branch")), model.region_of("branch"), "region_name"),
    ):
        assert "HashAggregate" in scan_stage(names) and "Sort" not in scan_stage(names)


def test_products_are_counted_before_they_are_looked_up(spark, silver):
    # Made-up dimension rows: the plan does not depend on them.
    category = spark.sql("SELECT 1L AS category_id, 'Makeup' AS category_name")
    maker = spark.sql("SELECT 1L AS manufacturer_id, 'Maker' AS manufacturer_name")
    tree = plan_text(model.product_candidates(silver, category, maker)).split("\n\n")[0]
    lookups = [at for at in range(len(tree)) if tree.startswith("Join", at)]
    assert lookups and tree.index("HashAggregate") > lookups[-1]
