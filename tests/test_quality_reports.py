"""The long quality reports hold every number of the single checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketworks.plans import quality_queries as checks
from basketworks.sources import tables


@pytest.fixture(scope="module")
def feeds(spark, data_root, tmp_path_factory) -> str:
    """The small feeds with some sources made null and others empty."""
    source, folder = os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("feeds"))
    some = F.col("order_id") % 9
    changed = F.when(some == 0, F.lit("")).when(some == 1, F.lit(None)).otherwise(F.col("traffic_source"))
    tables.transaction_feed(spark, source).withColumn("traffic_source", changed).coalesce(1).write.parquet(tables.table_path(folder, "txn_feed"))
    for name in ("gift_feed", "ship_feed"):
        tables.read_table(spark, source, name).coalesce(1).write.parquet(tables.table_path(folder, name))
    return folder


def report(df) -> dict[tuple[str, str], str | None]:
    rows = df.collect()
    found = {(r["check"], r["item"]): r["value"] for r in rows}
    assert len(found) == len(rows)
    return found


def test_bronze_report(spark, feeds):
    found = report(checks.bronze_quality_report(spark, feeds))
    makers = [r for r in checks.maker_placeholder_profile(spark, feeds).collect()]
    for r in makers:
        assert found["maker_placeholder_profile", r["kind"]] == str(r["row_count"])
        assert found["maker_placeholder_profile", f"{r['kind']} distinct_values"] == str(r["distinct_values"])
    shares = checks.bronze_value_distribution(spark, feeds).collect()
    shown = {None: "", "": '""'}
    for r in shares:
        assert found["bronze_value_distribution", f"{r['column_name']}={shown.get(r['value'], r['value'])}"] == str(r["row_count"])
    assert {("bronze_value_distribution", "traffic_source="), ("bronze_value_distribution", 'traffic_source=""')} <= found.keys()
    for r in checks.bronze_missing_counts(spark, feeds).collect():
        assert found["bronze_missing_counts", r["column_name"]] == str(r["null_count"])
    profile = checks.bronze_date_profile(spark, feeds).first()
    assert found["bronze_date_profile", "earliest_date"] == str(profile["earliest_date"])


def test_silver_report(spark, feeds):
    found = report(checks.silver_quality_report(spark, feeds))
    for r in checks.silver_reconcile_counts(spark, feeds).collect():
        assert found["silver_reconcile_counts", r["table"]] == str(r["rows_filtered_out"])
    assert {("silver_value_distribution", "traffic_source="), ("silver_value_distribution", 'traffic_source=""')} <= found.keys()
