"""Baskets from silver or stored gold, and the rules and recommendations drawn from them."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

from pyspark.sql import functions as F

from basketworks.functions.numbers import rounded_ratio

SCHEMA = "order_id bigint, item_key string, label string"


def rounded(numerator: int, denominator: int) -> Decimal:
    return (Decimal(numerator) / denominator).quantize(Decimal("0.000001"), ROUND_HALF_UP)


def test_ratios_are_exact_whatever_their_size(spark):
    pairs = [(1, 2_000_000), (10**12 - 1, 7), (10**12, 7), (10**12 + 1, 10**18 - 1), (5, 10**18), (1, 3), (0, 9)]
    ratio = rounded_ratio(F.col("n"), F.col("d"), 6).alias("ratio")
    got = spark.createDataFrame(pairs, "n bigint, d bigint").select("n", "d", ratio).collect()
    assert all(r.ratio == rounded(r.n, r.d) for r in got)
