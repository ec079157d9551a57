"""Load jobs over a data folder: what they write is what their reports say."""

from __future__ import annotations

import os

from basketworks import schemas
from basketworks.plans import export_queries, gold_queries, layers, load_queries, loads
from basketworks.session import run_folder
from basketworks.sources import csv_feeds, tables
from tests import oracle


def counts(df) -> dict[str, int]:
    return {r[0]: r[1] for r in df.collect()}


def test_prepared_feeds_read_back_and_are_replaced(spark, small):
    out = run_folder(spark, "test-feeds")
    export, taxonomy = tables.order_export(spark, small), tables.taxonomy(spark, small)
    loads.prepare_feeds(export, taxonomy, out)
    reported = counts(loads.prepare_feeds(export, taxonomy, out))
    for name, feed in loads.export_feeds(export, taxonomy).items():
        back = csv_feeds.read_csv(spark, os.path.join(out, name), schemas.FEED_SCHEMAS[name])
        rows = oracle.spark_rows(back)
        assert rows == oracle.spark_rows(feed) and len(rows) == reported[name]
    assert reported == {k: v for k, v in counts(load_queries.prepare_feeds(spark, small)).items()}


def test_silver_and_gold_loads_count_their_tables(spark, small):
    silver = layers.silver(spark, small)
    assert counts(load_queries.load_silver(spark, small)) == {name: df.count() for name, df in silver.items()}
    gold = counts(load_queries.load_gold(spark, small))
    assert list(gold) == schemas.GOLD_TABLES
    assert gold["dim_product"] == gold_queries.dim_product(spark, small).count()
    assert gold["fact_order_line"] == gold_queries.fact_order_line(spark, small).count()


def test_column_summary_counts_present_values(spark, small):
    export = tables.order_export(spark, small)
    got = export_queries.column_summary(spark, small).collect()
    assert len(got) == len(export.columns)
    assert export.filter("customer_email IS NOT NULL").count() in tuple(next(r for r in got if "customer_email" in tuple(r)))
