"""Laws the reports must obey, checked against brute force on the test tables."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import pytest

from basketworks import schemas
from basketworks.operators import quality
from basketworks.plans import layers
from basketworks.plans import quality_queries
from basketworks.session import run_folder
from basketworks.sources import csv_feeds


@pytest.fixture(scope="module")
def baskets(spark, small):
    return layers.baskets(spark, small)


def brute_force_itemsets(rows, min_orders):
    """Count every k-item combination of every basket, for k = 1, 2, ... until none is frequent."""
    by_order = {}
    for order_id, key in rows:
        by_order.setdefault(order_id, set()).add(key)
    found, k = {}, 1
    while True:
        counts = Counter(c for items in by_order.values() for c in itertools.combinations(sorted(items), k))
        level = {c: n for c, n in counts.items() if n >= min_orders}
        if not level:
            return found
        found.update(level)
        k += 1


def test_approx_cardinalities_within_bounds(spark, data_root):
    for folder in ["sf0.01", "odd"]:
        path = os.path.join(data_root, folder)
        exact = {r.column_name: r.distinct_values for r in quality_queries.bronze_cardinalities(spark, path).collect()}
        approx = {r.column_name: r.estimated_distinct for r in quality_queries.approx_cardinalities(spark, path).collect()}
        for col, n in exact.items():
            if n <= 100:
                assert approx[col] == n, col
            else:
                assert abs(approx[col] - n) <= 0.05 * n, col


def test_repeated_rows_do_not_change_estimates(spark, small):
    tx = layers.bronze(spark, small)["transactions"]
    once = {r.column_name: r.estimated_distinct for r in quality.approx_cardinalities(tx, ["order_id", "product_name"]).collect()}
    twice = {r.column_name: r.estimated_distinct for r in quality.approx_cardinalities(tx.unionByName(tx), ["order_id", "product_name"]).collect()}
    assert once == twice


def test_csv_round_trip_of_awkward_text(spark):
    # Made-up values for the test: quotes, commas, padding, line breaks, empty text and nulls.
    awkward = [' "quoted", name ', "", None, "tab\tand\nnewline\r\n", "Hà nọi", "comma,only", '""', " nbsp"]
    rows = [tuple([v] + [None] * 7 + [i] + [None] * 11) for i, v in enumerate(awkward)]
    df = spark.createDataFrame(rows, schemas.TRANSACTION_FEED)
    path = os.path.join(run_folder(spark, "csv-test"), "feed")
    assert csv_feeds.write_csv(df, path) == len(awkward)
    back = csv_feeds.read_csv(spark, path, schemas.TRANSACTION_FEED)
    assert sorted((r.order_id, r.manufacturer) for r in back.collect()) == list(enumerate(awkward))


def test_results_do_not_depend_on_partitioning(spark, small):
    bronze = layers.bronze(spark, small)
    a = layers.silver_from_bronze(bronze)["transactions"]
    b = layers.silver_from_bronze({**bronze, "transactions": bronze["transactions"].repartition(11)})["transactions"]
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
