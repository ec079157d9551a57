"""Codebooks and codes against a plain version in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from basketworks.llm import queries, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def vectors(n: int, seed: int = 1, width: int = 32) -> list[tuple]:
    """Random vectors with copies, rows that repeat parts, and unusable ones."""
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(0, 0.02 if i % 3 else 0.3) for _ in range(width)], rng.choice([None, 1, 2])) for i in range(n)]
    rows += [(n + i, rows[3][1], 2) for i in range(20)]
    rows += [(-1, None, 1), (-2, [None] + [0.0] * (width - 1), 1), (-3, [math.nan] * width, 1), (-4, [math.inf] * width, None)]
    return rows


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> dict[int, tuple]:
    usable = sorted((i, v, g) for i, v, g in rows if v and all(x is not None and math.isfinite(x) for x in v))
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in usable}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i, *_ in usable[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = defaultdict(list)
            for v in cut.values():
                held[nearest(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(x) // len(held[k]) for x in zip(*held[k])) if k in held else e for k, e in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found = {i: [nearest(part, book) for part, book in zip(v, books)] for i, v in cut.items()}
    error = {i: sum(d for d, _ in f) for i, f in found.items()}
    by_label = defaultdict(int)
    for i, _, label in usable:
        by_label[label] += error[i]
    return {i: ("".join(f"{k:02x}" for _, k in found[i]), error[i], by_label[label], digest) for i, _, label in usable}


@pytest.mark.parametrize("n, entries", [(300, 16), (9, 64)])
def test_equals_plain_version(spark, monkeypatch, n, entries):
    monkeypatch.setattr(vector_codes, "SLICE", 50)
    rows = vectors(n)
    got = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=8, entries=entries).collect()
    assert {r["vec_id"]: (r["code"].hex(), r["error"], r["label_error"], r["codebooks_sha256"]) for r in got} == plain_codes(rows, 8, entries, 2)


def test_nearest_shares_prefixes_across_slices():
    rng = np.random.default_rng(2)
    parts, _ = vector_codes.leaves(rng.integers(-3, 4, (5_000, 4)))
    book = rng.integers(-3, 4, (20, 4))
    entry, error = vector_codes.nearest(parts, book)
    full = ((parts[:, None] - book) ** 2).sum(axis=2)
    assert (entry == full.argmin(axis=1)).all() and (error == full.min(axis=1)).all()


def test_odd_tables(spark, tmp_path):
    unusable = spark.createDataFrame(vectors(4)[-4:], SCHEMA)
    assert vector_codes.compress_vectors(unusable).count() == 0
    rows = [(1, [0.5] * 16, None), (1, [0.5] * 16, None), (None, [0.25] * 16, 3), (2, [1.0] * 8, 3), (3, [], 3), (4, [3e38] * 16, 4)]
    rows += [(5, [-3e38] * 16, 4)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'clash' AS code", "1 AS error")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    result = queries.vector_codes(spark, str(tmp_path))
    assert result.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted((r[0] or 0, r[2]) for r in result.collect()) == [(0, 0), (1, 0), (1, 0), (4, 0), (5, 0)]
