"""Loads through bronze, silver and gold on the hand-written feed."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from basketworks.operators import model
from basketworks.plans import loads
from basketworks.session import run_folder
from tests.fixtures import golden_bronze, line
from basketworks import schemas


def write_feeds(spark, bronze, where):
    loads.write_feeds(bronze, where)
    return where


def test_daily_load_and_rerun_keep_ids(spark, monkeypatch):
    work = run_folder(spark, "test-load")
    feeds = write_feeds(spark, golden_bronze(spark), os.path.join(work, "feeds"))
    warehouse = os.path.join(work, "warehouse")
    counts = {r.table: r.row_count for r in loads.daily_load(spark, feeds, warehouse, previous_version=None).collect()}
    assert counts["fact_order_line"] == 10 and counts["dim_order"] == 6
    first = loads.current_version(spark, loads.gold_root(warehouse))
    write = loads._write_parquet

    def stops_at_customers(df, path):
        if path.endswith("dim_customer"):
            raise RuntimeError("stopped")
        return write(df, path)

    with monkeypatch.context() as patched, pytest.raises(loads.StageFailed):
        patched.setattr(loads, "_write_parquet", stops_at_customers)
        loads.daily_load(spark, feeds, warehouse, previous_version=first)
    assert loads.current_version(spark, loads.gold_root(warehouse)) == first
    loads.daily_load(spark, feeds, warehouse, previous_version=first).collect()
    second = loads.current_version(spark, loads.gold_root(warehouse))
    assert second != first
    a, b = loads.read_gold(spark, first), loads.read_gold(spark, second)
    for table in schemas.GOLD_TABLES:
        if table == "fact_gift":
            continue
        assert a[table].exceptAll(b[table]).count() == 0 and b[table].exceptAll(a[table]).count() == 0, table


def test_undated_first_line_rejects_the_load(spark):
    work = run_folder(spark, "test-reject")
    bronze = golden_bronze(spark)
    bad = spark.createDataFrame([line(7, "A first line", 10, date=None)], schemas.TRANSACTION_FEED)
    feeds = write_feeds(spark, {**bronze, "transactions": bronze["transactions"].unionByName(bad)}, os.path.join(work, "feeds"))
    warehouse = os.path.join(work, "warehouse")
    with pytest.raises(loads.StageFailed, match="an order without a date"):
        loads.daily_load(spark, feeds, warehouse, previous_version=None).collect()
    assert loads.current_version(spark, loads.gold_root(warehouse)) is None


def test_missing_feed_fails_before_replacing(spark):
    work = run_folder(spark, "test-missing")
    with pytest.raises(Exception):
        loads.load_bronze(spark, os.path.join(work, "nothing"), os.path.join(work, "warehouse"))


def test_second_load_accumulates(spark):
    work = run_folder(spark, "test-second")
    warehouse = os.path.join(work, "warehouse")
    bronze = golden_bronze(spark)
    loads.daily_load(spark, write_feeds(spark, bronze, os.path.join(work, "f1")), warehouse, previous_version=None).collect()
    run1 = loads.current_version(spark, loads.gold_root(warehouse))
    # Second feed: order 2 is cancelled and a new customer appears; orders 3 to 6 are gone.
    tx2 = bronze["transactions"].filter(F.col("order_id").isin(1, 2)).withColumn(
        "order_status", F.when(F.col("order_id") == 2, F.lit("Hủy")).otherwise(F.col("order_status"))
    ).withColumn("customer_email", F.when(F.col("order_id") == 2, F.lit("zed@example.com")).otherwise(F.col("customer_email")))
    loads.daily_load(spark, write_feeds(spark, {**bronze, "transactions": tx2}, os.path.join(work, "f2")), warehouse, previous_version=run1).collect()
    g1 = loads.read_gold(spark, run1)
    g2 = loads.read_gold(spark, loads.current_version(spark, loads.gold_root(warehouse)))
    assert g2["dim_order"].count() == 6
    assert g2["dim_order"].filter("order_id = 2").first().order_status == "Hủy"
    customers = {r.customer_email: r.customer_id for r in g2["dim_customer"].collect()}
    assert customers == {"an@example.com": 1, "zed@example.com": 2}
    assert g1["dim_product"].exceptAll(g2["dim_product"]).count() == 0
    assert g2["fact_order_line"].count() == 6


def transactions(spark, lines):
    return {**golden_bronze(spark), "transactions": spark.createDataFrame(lines, schemas.TRANSACTION_FEED)}


def test_malformed_feed_keeps_all_old_tables(spark):
    work = run_folder(spark, "test-malformed")
    warehouse = os.path.join(work, "warehouse")
    bronze = golden_bronze(spark)
    loads.load_bronze(spark, write_feeds(spark, bronze, os.path.join(work, "good")), warehouse)
    loads.load_silver(spark, warehouse)
    before = {(layer, t): df.collect() for layer in ("bronze", "silver") for t, df in loads.read_layer(spark, warehouse, layer).items()}
    malformed = bronze["gifts"].select(F.lit("no number").alias("order_id"), "gift_name")
    feeds = write_feeds(spark, {**bronze, "gifts": malformed}, os.path.join(work, "bad"))
    with pytest.raises(loads.StageFailed, match="bronze"):
        loads.daily_load(spark, feeds, warehouse)
    after = {(layer, t): df.collect() for layer in ("bronze", "silver") for t, df in loads.read_layer(spark, warehouse, layer).items()}
    assert after == before


def test_faulty_orders_are_set_aside(spark):
    lines = [
        line(1, "Hair Oil", 70),
        line(2, "Hair Oil", 70, date=None),
        line(2, "Soap", 5),
        line(3, None, 70, date=None),
        line(4, "Hair Oil", 70),
        line(4, "Soap", 5, date=None),
        line(5, None, 0),
    ]
    work = run_folder(spark, "test-quarantine")
    warehouse = os.path.join(work, "warehouse")
    feeds = write_feeds(spark, transactions(spark, lines), os.path.join(work, "f1"))
    counts = {r.table: r.row_count for r in loads.daily_load(spark, feeds, warehouse, quarantine=True).collect()}
    # Order 4's undated line is not its first; order 5's nameless line is no sale.
    assert (counts["dim_order"], counts["quarantined_orders"], counts["quarantined_lines"]) == (3, 2, 3)
    aside = spark.read.parquet(os.path.join(loads.current_version(spark, os.path.join(warehouse, "quarantine")), "lines"))
    assert {r.order_id: r.reasons for r in aside.collect()} == {2: ["no order date"], 3: ["no order date", "no product name"]}
    feeds = write_feeds(spark, transactions(spark, lines[:1]), os.path.join(work, "f2"))
    counts = {r.table: r.row_count for r in loads.daily_load(spark, feeds, warehouse, quarantine=True).collect()}
    assert (counts["dim_order"], counts["quarantined_orders"], counts["quarantined_lines"]) == (3, 0, 0)
