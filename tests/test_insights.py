"""Reports on prices, customers and items against plain or exact versions."""

from __future__ import annotations

import datetime
import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from basketworks import schemas
from basketworks.operators import centrality, pricing, similar_names
from basketworks.streaming import customer_lapses

DAY = datetime.date(2024, 1, 1)


def day(n: int) -> datetime.date:
    return DAY + datetime.timedelta(n)


def test_similar_names_equal_brute_force(spark):
    rng = random.Random(1)
    base = ["".join(rng.choice("abcd ") for _ in range(rng.randint(0, 30))) for _ in range(60)]
    changed = [n[: (k := rng.randint(0, len(n)))] + rng.choice(["", "x", "É"]) + n[k:] for n in base] + ["ab", "", None]

    def grams(name: str) -> set[str]:
        return {name[i : i + 3] for i in range(len(name) - 2)}

    want = {}
    for a, b in itertools.product(set(base), {c for c in changed if c is not None}):
        x, y = grams(a), grams(b.lower())
        if x | y and 5 * len(x & y) >= 4 * len(x | y):
            want[a, b] = len(x & y) / len(x | y)
    frames = [spark.createDataFrame([(n,) for n in names], f"{c} string") for names, c in ((base, "a"), (changed, "b"))]
    got = {(r["a"], r["b"]): float(r["similarity"]) for r in similar_names.similar_names(frames[0], "a", frames[1], "b").collect()}
    assert len(want) > 20 and got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 5e-7 for k in want)


def test_orders_with_lines_on_several_days_count_once(spark):
    rng = random.Random(2)
    lines = [(o, day(rng.randrange(120)), f"p{rng.randrange(6)}", rng.choice([0, 5])) for o in range(60) for _ in range(rng.randint(1, 4))]
    lines = list({(o, p): (o, d, p, off) for o, d, p, off in lines}.values())
    df = spark.createDataFrame(lines, "order_id bigint, date date, product_name string, discount_amount int").withColumn("order_status", F.lit("Không hủy"))
    got = pricing.discount_period_uptake(df).collect()
    assert len(got) > 10
    for r in got:
        inside = [(o, p) for o, d, p, _ in lines if r["period_start"] <= d <= r["period_end"]]
        assert r["orders_placed"] == len({o for o, _ in inside})
        assert r["orders_with_product"] == len({o for o, p in inside if p == r["product_name"]})


def test_scores_solve_the_page_rank_equations(spark):
    rng = random.Random(3)
    orders = [rng.sample("abcdefgh", rng.randint(1, 4)) for _ in range(30)] + [["x", "y"], ["x", "z"], ["x", "z"], ["alone"], ["lone"]]
    rows = [(i, item, item) for i, items in enumerate(orders) for item in items]
    baskets = spark.createDataFrame(rows, "order_id bigint, item_key string, label string")
    weight = Counter(pair for items in orders for pair in itertools.permutations(items, 2))
    names = sorted({item for items in orders for item in items})
    w = np.array([[weight[a, b] for b in names] for a in names], float)
    strength = w.sum(axis=0)
    m = len(names)
    spread = np.where(strength > 0, w / np.maximum(strength, 1), 1 / m)
    want = np.linalg.solve(np.eye(m) - 0.85 * spread, np.full(m, 0.15 / m))
    got = {r["item"]: r for r in centrality.central_items(baskets).collect()}
    assert [got[n]["partners"] for n in names] == [(row > 0).sum() for row in w]
    assert np.allclose([got[n]["score"] for n in names], want, rtol=1e-7, atol=0)
    assert centrality.central_items(baskets.limit(0)).count() == 0


def test_lapses_survive_restarts_and_late_lines(spark, tmp_path):
    """The feed below is made up: lines arrive unordered in three files, with a restart after each."""
    rng = random.Random(8)
    lines = [(o, day(rng.randrange(1_200)), f" C{rng.randrange(12)}@x.vn", rng.choice(["Không hủy", "Không hủy", "Hủy"])) for o in range(150)]
    lines += [(None, day(5), "c1@x.vn", "Không hủy"), (900, None, "c1@x.vn", "Không hủy"), (901, day(1), "--", "Không hủy"), (902, day(2), None, "Không hủy")]
    feed = spark.createDataFrame(lines, "order_id bigint, date date, customer_email string, order_status string")
    feed = feed.select(*[F.col(f.name) if f.name in feed.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.TRANSACTION_FEED])
    landing, gaps, checkpoint = (str(tmp_path / d) for d in ("landing", "gaps", "checkpoint"))
    for part in range(3):
        feed.where(F.coalesce("order_id", F.lit(0)) % 3 == part).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schemas.TRANSACTION_FEED).parquet(landing)
        customer_lapses.start_lapse_stream(stream, gaps, checkpoint).awaitTermination()
        seen = [r for r in lines if (r[0] or 0) % 3 <= part]
        days = defaultdict(set)
        for order_id, date, email, status in seen:
            if order_id is not None and date and email not in (None, "--") and len(status) > 3:
                days[email.strip().lower()].add(date)
        latest = max(max(d) for d in days.values())
        want = set()
        for email, dates in days.items():
            for a, b in itertools.zip_longest(sorted(dates), sorted(dates)[1:]):
                if ((b or latest) - a).days > 180:
                    want.add((email, a, b))
        got = [tuple(r) for r in customer_lapses.lapses(spark, gaps).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_lapse_stream_starts_no_python_per_customer(spark, tmp_path, capsys):
    landing, gaps, checkpoint = (str(tmp_path / d) for d in ("landing", "gaps", "checkpoint"))
    spark.createDataFrame([], schemas.TRANSACTION_FEED).write.parquet(landing)
    stream = spark.readStream.schema(schemas.TRANSACTION_FEED).parquet(landing)
    query = customer_lapses.start_lapse_stream(stream, gaps, checkpoint)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan
    assert customer_lapses.lapses(spark, gaps).count() == 0
