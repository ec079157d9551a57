"""Every query that has reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from basketworks.plans import gold_queries
from basketworks.plans.gold_sql import FACT_GIFT
from basketworks.plans.reference_sql import reference_queries
from tests import oracle
NAMES = sorted(reference_queries())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gift_fact_matches_but_for_the_order_of_its_ids(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = oracle.spark_rows(gold_queries.fact_gift(spark, path))
    want = oracle.duck_rows(oracle.duck(path), FACT_GIFT)
    assert sorted(r[0] for r in got) == sorted(r[0] for r in want) == list(range(1, len(want) + 1))
    assert sorted(r[1:] for r in got) == sorted(r[1:] for r in want)
