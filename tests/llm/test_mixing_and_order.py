"""Source targets, the mix, the keyed permutation and shards."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketworks.llm.permutation import permute
from basketworks.llm.sharding import shuffle_into_shards
from basketworks.llm.source_mix import mix_sources, source_targets


def plain_targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2) -> dict:
    """Give every source its weight's part, stop the full ones, and share again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget, open_, out = share * sum(sizes.values()), set(order), {}
    while open_:
        level = (budget - sum(out.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= most * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: most * sizes[s] for s in full}
        open_ -= full
    return out


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 30, "d": 500, None: 7}, {"x": 5}, {"a": 0, "b": 0}, {"é": 9, "z": 90, "Z": 900, None: 9000}])
def test_targets_equal_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r["source"]: r["target"] for r in source_targets(table, (3, 1, 2), 1.5, 2).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_mix_meets_targets(docs, rows):
    got = mix_sources(docs).collect()
    assert {r["doc_id"]: r["size"] for r in got} == {r[0]: len((r[1] or "").encode().split()) for r in rows}
    sizes, taken, longest = Counter(), Counter(), defaultdict(int)
    for r in got:
        assert 0 <= r["copies"] <= 2
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        longest[r["source"]] = max(longest[r["source"]], r["size"])
    targets = plain_targets(dict(sizes))
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(targets[r["source"]])
    for source, target in targets.items():
        assert target - longest[source] <= taken[source] <= target + 1e-6
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))


def test_mix_of_many_short_documents_is_exact_within_a_document(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 9).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"))
    sums = mix_sources(docs).groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    assert len(sums) == 6 and all(abs(r["taken"] - r["target"]) <= 9 for r in sums)


def test_long_documents_at_the_cut_leave_no_gap(spark):
    """Each source has one document a quarter of its size, and thousands that can fill its place."""
    docs = spark.range(120_012).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 12).alias("source"),
        F.repeat(F.lit("w "), F.when(F.col("id") < 12, 10_000).otherwise(3)).alias("text"))
    mix = mix_sources(docs, weights=(1,), share=0.5)
    sums = mix.groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    assert len(sums) == 12 and all(0 <= r["target"] - r["taken"] < 12 for r in sums)


def test_documents_are_taken_as_often_as_their_odds_say(spark):
    """Documents of 3, 15 and 63 words: expected copies grow with length and stop at two."""
    docs = spark.range(3_000).select(
        F.col("id").alias("doc_id"), F.lit("s").alias("source"),
        F.repeat(F.lit("w "), F.element_at(F.array(F.lit(3), F.lit(15), F.lit(63)), (F.col("id") % 3 + 1).cast("int"))).alias("text"))
    for share, power in ((0.5, 0.25), (1.5, 0.5), (0.9, 0.0)):
        sizes = [63, 15, 3]
        level = max((share * 81 - 2 * sum(sizes[:i])) / sum(n * (n + 1) ** power for n in sizes[i:]) for i in range(3))
        expected = {n: min(2, level * (n + 1) ** power) for n in sizes}
        taken, seeds = Counter(), 6
        for seed in range(seeds):
            for r in mix_sources(docs, share=share, seed=seed, length_power=power).groupBy("size").agg(F.sum("copies").alias("n"), F.max("copies").alias("most")).collect():
                taken[r["size"]] += r["n"] / 1_000 / seeds
                assert r["most"] <= 2
        assert taken == pytest.approx(expected, abs=0.03)


@pytest.mark.parametrize("n", [1, 2, 3, 64, 1000, 70_001])
def test_permutation_is_one_to_one_and_keyed(n):
    places = permute(np.arange(n), n, 5)
    assert sorted(places) == list(range(n))
    if n >= 64:
        assert not np.array_equal(places, permute(np.arange(n), n, 6))
        assert abs(np.corrcoef(np.arange(n), places)[0, 1]) < 0.4


def test_shards_are_even_and_gapless(docs, rows):
    got = shuffle_into_shards(docs, 8).collect()
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in got} == {d: (len(t) + 1, zlib.crc32(t)) for d, t in texts.items()}
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted(map(str, got)) == sorted(map(str, shuffle_into_shards(docs.repartition(2), 8).collect()))


def test_odd_tables(odd_docs, no_docs):
    assert mix_sources(odd_docs).count() == 5 and mix_sources(no_docs).count() == 0
    assert shuffle_into_shards(odd_docs, 8).count() == 5 and shuffle_into_shards(no_docs, 8).count() == 0
