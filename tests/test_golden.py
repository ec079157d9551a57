"""The hand-written feed end to end: silver, gold, gift matching and the pair report."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketworks.operators import quality
from basketworks.plans import layers
from tests.fixtures import golden_bronze


@pytest.fixture(scope="module")
def golden(spark):
    silver = layers.silver_from_bronze(golden_bronze(spark), materialize=True)
    return silver, layers.gold_from_silver(silver)


def test_silver_counts(golden):
    silver, _ = golden
    assert {k: v.count() for k, v in silver.items()} == {"transactions": 12, "gifts": 4, "shipping": 2}


def test_best_line_wins_and_received_is_recomputed(golden):
    silver, _ = golden
    row = silver["transactions"].filter((F.col("order_id") == 1) & (F.col("product_name") == "Red Lip Tint 5ml")).collect()
    assert len(row) == 1
    assert row[0].revenue == Decimal("100.00") and row[0].version == "v1"
    assert row[0].discount_amount == Decimal("10.00") and row[0].amount_received == Decimal("90.00")


def test_dimension_sizes(golden):
    _, gold = golden
    sizes = {t: gold[t].count() for t in [
        "dim_region", "dim_province", "dim_district", "dim_customer", "dim_manufacturer", "dim_category",
        "dim_date", "dim_product", "dim_order", "dim_gift", "fact_order_line", "fact_gift"]}
    assert sizes == {
        "dim_region": 2, "dim_province": 2, "dim_district": 2, "dim_customer": 1, "dim_manufacturer": 1,
        "dim_category": 2, "dim_date": 4, "dim_product": 4, "dim_order": 6, "dim_gift": 2,
        "fact_order_line": 10, "fact_gift": 3,
    }


def test_hair_oil_category_and_lowest_district(golden):
    _, gold = golden
    hair = gold["dim_product"].filter(F.col("product_name") == "Hair Oil").join(gold["dim_category"], "category_id")
    assert [r.category_name for r in hair.collect()] == ["Hair Care"]
    districts = {r.district_id for r in gold["dim_order"].collect()}
    assert districts == {1}


def test_received_total(golden):
    _, gold = golden
    assert gold["fact_order_line"].agg(F.sum("amount_received")).first()[0] == Decimal("630.00")


def test_gift_match_summary(golden):
    silver, _ = golden
    matches = quality.name_matches(silver["gifts"], "gift_name", silver["transactions"], "product_name")
    row = quality.match_summary(matches).first()
    assert (row.total_distinct_gifts, row.matched, row.match_pct) == (2, 1, Decimal("50.0"))
    assert row.recommendation == quality.KEEP_ADVICE
