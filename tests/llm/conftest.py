"""Small document tables for the text jobs, odd rows included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ren sta vor et un pli dro as em".split()


def prose(rng: random.Random, words: int) -> str:
    """Made-up prose of two-syllable words."""
    return " ".join(rng.choice(SYLLABLES) + rng.choice(SYLLABLES) for _ in range(words))


def make_rows(seed: int = 3, n: int = 60) -> list[tuple]:
    """(doc_id, text, lang, source): prose, copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    passage = prose(rng, 45)
    rows = [(i, prose(rng, rng.randint(5, 260)), "en", f"s{i % 4}") for i in range(n)]
    for i in range(0, n, 7):
        rows[i] = (i, f"{prose(rng, 12)}\n{passage} {prose(rng, 9)}", "en", "s0")
    for i in range(3, n, 10):
        rows[i] = (i, rows[2][1], "de", "s1")
    for i in range(4, n, 15):
        words = rows[5][1].split()
        words[i % len(words)] = "changed"
        rows[i] = (i, " ".join(words), "en", "s2")
    rows += [
        (n, None, None, None),
        (n + 1, "", "en", "s1"),
        (n + 2, " \t\n ", "en", None),
        (n + 3, "one", "en", "s9"),
        (n + 4, "É x 日本 😀 \x0b end", "ja", "s0"),
        (n + 5, "the same " * 400, "en", "s3"),
        (n + 6, prose(rng, 9_000), "en", "s3"),
    ]
    return rows


SCHEMA = "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return make_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Repeated rows, a repeated key, null keys, and extra columns named like results."""
    rows = [(1, "a b c d e", "en", "s"), (1, "a b c d e", "en", "s"), (1, "other words here", None, None), (None, "a b c d e", "en", "s"), (None, None, None, None)]
    extra = {c: F.lit("clash") for c in ("score", "size", "copies", "n_words", "kept_text", "row", "node", "component_id", "fingerprint", "token_ids")}
    return spark.createDataFrame(rows, SCHEMA).withColumns(extra)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
