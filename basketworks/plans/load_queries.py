"""Load jobs over a data folder: each writes under a fresh run folder and reports row counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketworks import schemas
from basketworks.operators import basket, model
from basketworks.plans import layers, loads
from basketworks.session import run_folder
from basketworks.sources import csv_feeds, tables


def prepare_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export to three CSV feeds; (feed, row_count)."""
    out = os.path.join(run_folder(spark, "feeds"), "feeds")
    return loads.prepare_feeds(tables.order_export(spark, folder), tables.taxonomy(spark, folder), out)


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction feed written as CSV and read back by position into its schema."""
    path = os.path.join(run_folder(spark, "csv"), "transactions")
    csv_feeds.write_csv(tables.transaction_feed(spark, folder), path)
    return csv_feeds.read_csv(spark, path, schemas.TRANSACTION_FEED)


def load_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver tables rebuilt from the folder's feeds taken as bronze; (table, row_count)."""
    return loads.write_silver(spark, layers.bronze(spark, folder), run_folder(spark, "warehouse"))


def load_gold(spark: SparkSession, folder: str) -> DataFrame:
    """A first gold load from the folder's silver rows; (table, row_count) per gold table."""
    silver = layers.silver(spark, folder, materialize=True)
    return loads.write_gold(spark, silver, loads.gold_root(run_folder(spark, "warehouse")))


def export_to_pair_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export to CSV feeds, through bronze, silver and gold, to the product pair report."""
    work = run_folder(spark, "export-pairs")
    feeds_dir = os.path.join(work, "feeds")
    warehouse = os.path.join(work, "warehouse")
    loads.prepare_feeds(tables.order_export(spark, folder), tables.taxonomy(spark, folder), feeds_dir)
    loads.daily_load(spark, feeds_dir, warehouse, previous_version=None)
    gold = loads.read_gold(spark, loads.current_version(spark, loads.gold_root(warehouse)))
    return basket.pair_rules(layers.baskets_of(gold))
