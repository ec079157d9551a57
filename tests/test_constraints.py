"""Each kind of constraint counts the faults seeded into an otherwise valid gold model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketworks.operators import constraints
from basketworks.plans import layers
from basketworks.session import stored
from tests.fixtures import golden_bronze


@pytest.fixture(scope="module")
def gold(spark):
    model = layers.gold_from_silver(layers.silver_from_bronze(golden_bronze(spark)))
    return {name: stored(model[name], name) for name in ("dim_gift", "dim_category", "dim_manufacturer", "dim_product")}


def violations(gold, **changed):
    """Violations of the changed tables and those they refer to."""
    needed = set(changed) | {target for t in changed for target, _ in constraints.FOREIGN_KEYS.get(t, {}).values()}
    found = constraints.constraint_violations({t: changed.get(t, gold[t]) for t in needed}).filter("violations > 0").collect()
    return {(r.table, r.check): r.violations for r in found}


def test_repeated_row_breaks_key_and_uniqueness(gold):
    gifts = gold["dim_gift"]
    assert violations(gold, dim_gift=gifts) == {}
    assert violations(gold, dim_gift=gifts.unionByName(gifts.filter("gift_id = 1"))) == {
        ("dim_gift", "primary_key"): 1, ("dim_gift", "unique"): 1
    }


def test_null_and_overlong_text(gold):
    gifts = gold["dim_gift"]
    name = F.when(F.col("gift_id") == 1, F.lit(None).cast("string")).otherwise(F.repeat(F.lit("x"), F.lit(256)))
    assert violations(gold, dim_gift=gifts.withColumn("gift_name", name)) == {("dim_gift", "not_null"): 1, ("dim_gift", "length"): 1}


def test_every_broken_reference_counts(gold):
    astray = gold["dim_product"].withColumns(
        {c: F.when(F.col("product_id") == 1, F.lit(99)).otherwise(F.col(c)).cast("bigint") for c in ("category_id", "manufacturer_id")}
    )
    assert violations(gold, dim_product=astray) == {("dim_product", "foreign_key"): 2}
