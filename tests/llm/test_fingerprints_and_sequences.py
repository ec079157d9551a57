"""Spot signatures and token sequences in training order."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketworks.llm.queries import tokenizer_model, training_sequences
from basketworks.llm.sentencepiece_codec import SentencePieceCodec
from basketworks.llm.spot_signatures import compare, fingerprint, likeness, similar_fingerprints, spots, to_text
from basketworks.llm.training_order import END, in_training_order, read_from, texts_of, write_shards

from tests.llm.conftest import prose


def test_likeness_falls_with_edits():
    rng = random.Random(1)
    text = " the ".join(prose(rng, 3) for _ in range(80))
    words = text.split()
    assert likeness(spots(text), spots(" ".join(words))) == 1
    one_changed = words[:50] + ["changed"] + words[51:]
    third_replaced = words[: len(words) * 2 // 3] + prose(rng, len(words) // 3).split()
    others = [likeness(spots(text), spots(" ".join(w))) for w in (one_changed, third_replaced, prose(rng, 300).split())]
    assert others[0] > 0.95 > others[1] > 0.4 > 0.05 > others[2]


def test_likeness_is_jaccard_of_the_sets():
    rng = np.random.default_rng(1)
    for _ in range(30):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(1, 50)).astype(np.uint32)) for _ in range(2))
        expected = len({*a} & {*b}) / len({*a} | {*b})
        assert likeness(a, b) == expected and likeness(a, b, 0.5) in ((expected,) if expected >= 0.5 else (0, expected))


def test_fingerprint_columns(docs, odd_docs, no_docs, rows):
    compared = docs.select("doc_id", fingerprint(F.col("text")).alias("f"), compare(F.col("text"), F.upper("text"), F.col("source")).alias("c"))
    got = {r["doc_id"]: r for r in compared.collect()}
    for doc_id, text, _, source in rows:
        row = got[doc_id]
        assert row["f"] == row["c"]["fingerprint"] == to_text(spots(text)) and bool(row["f"]) == bool((text or "").split())
        assert row["f"] == row["c"]["edited_fingerprint"] and row["c"]["near_edited"] == 1
        assert row["c"]["near_other"] == likeness(spots(text), spots(source))
    assert odd_docs.withColumn("fingerprint", fingerprint(F.col("text"))).count() == 5
    assert no_docs.select(fingerprint(F.col("text"))).count() == 0


def test_similar_fingerprints_equal_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(5)
    texts = [None, "", "one", "one", " \n"]
    for size in (3, 12, 60, 200):
        words = " the ".join(prose(rng, 3) for _ in range(size)).split()
        for edits in (0, 0, 1, 2, size // 12, size // 6, size // 3):
            changed = words[: len(words) - rng.randrange(0, 1 + size // 3)]
            for at in rng.sample(range(len(changed)), edits):
                changed[at] = prose(rng, 1)
            texts.append(" ".join(changed))
    members, links = similar_fingerprints(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string"))
    kind = {r["doc_id"]: r["kind"] for r in members.collect()}
    got = {frozenset((r["a"], r["b"])): r["likeness"] for r in links.collect()}
    prints = [spots(t) for t in texts]
    expected = {}
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            assert (kind[i] == kind[j]) == (to_text(a) == to_text(b))
            if kind[i] != kind[j] and likeness(a, b) >= 0.8:
                expected[frozenset((kind[i], kind[j]))] = likeness(a, b)
    assert got == expected and len(got) > 10 and links.count() == len(got)
    assert similar_fingerprints(odd_docs)[0].count() == 5
    assert [t.count() for t in similar_fingerprints(no_docs)] == [0, 0]


@pytest.fixture(scope="module")
def model(spark) -> bytes:
    return tokenizer_model(spark)


def test_sequences_give_every_text_back(docs, rows, model):
    got = in_training_order(docs, model, length=64, stride=100, batch_bytes=20_000).collect()
    assert [r["slot"] for r in got] == list(range(len(got)))
    assert all((r["shard"], r["offset"]) == divmod(r["slot"], 100) for r in got)
    assert [r["sequence"] for r in got] != sorted(r["sequence"] for r in got)
    stream = np.concatenate([np.frombuffer(r["tokens"], np.uint16) for r in sorted(got, key=lambda r: r["sequence"])])
    texts = texts_of(stream, model)
    filler = len(texts) - len(rows)
    codec = SentencePieceCodec(model)
    expected = codec.decode(codec.encode([r[1] or "" for r in rows]))
    assert sorted(texts) == sorted(expected + [""] * filler) and stream.max() == END


def test_query_reads_token_ids_from_written_shards(spark, docs, rows, model, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = training_sequences(spark, str(tmp_path))
    assert result.inputFiles() and all("/shard=" in f for f in result.inputFiles())
    ids = np.concatenate([np.frombuffer(r["tokens"], np.uint16) for r in result.collect()])
    assert (ids != END).sum() == sum(map(len, SentencePieceCodec(model).encode([r[1] or "" for r in rows])))


def test_shards_resume_at_a_slot(spark, docs, model, tmp_path):
    ordered = in_training_order(docs, model, length=64, stride=100)
    write_shards(ordered, str(tmp_path / "shards"))
    back = [(r["slot"], bytes(r["tokens"])) for r in read_from(spark.read.parquet(str(tmp_path / "shards")), 250, 100).collect()]
    assert back == sorted((r["slot"], bytes(r["tokens"])) for r in ordered.collect() if r["slot"] >= 250)
    assert all(len(list(d.glob("*.parquet"))) == 1 for d in (tmp_path / "shards").glob("shard=*"))


def test_odd_tables(odd_docs, no_docs, model):
    assert in_training_order(odd_docs, model, length=16).count() >= 1 and in_training_order(no_docs, model).count() == 0


def test_order_does_not_depend_on_the_cluster(docs, model, monkeypatch):
    def order() -> list[tuple]:
        return sorted((r["slot"], bytes(r["tokens"])) for r in in_training_order(docs, model, length=64, stride=100, batch_bytes=20_000).collect())

    first = order()
    monkeypatch.setattr(type(docs.sparkSession.sparkContext), "defaultParallelism", 64)
    assert order() == first
