"""Held-out accuracy of the toxicity score, and parity and round trips of token ids."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from basketworks.llm.sentencepiece_codec import check_parity, decode_ids, encode_documents, read_model
from basketworks.llm.toxicity import fit_toxicity, toxicity, train_toxicity

from tests.llm.conftest import prose

#: Made-up words that stand for insults in this test.
INSULTS = ["grobnik", "flurtzel", "wackelnug", "schmordo", "trufflehead"]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(8)
    rows = []
    for i in range(900):
        words, toxic = prose(rng, rng.randint(20, 200)).split(), int(i % 5 == 0)
        for _ in range(rng.randint(2, 5) * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").cache()


def test_toxicity_on_held_out_rows(labelled):
    held_out = F.col("doc_id") % 4 == 2
    model = fit_toxicity(labelled, labelled.select("doc_id", "toxic"), per_class=400, held_out=held_out)
    got = labelled.where(held_out).select("toxic", toxicity(F.col("text"), model).alias("score")).collect()
    right = sum((r["score"] >= 0.3) == bool(r["toxic"]) for r in got)
    assert right / len(got) > 0.97 and all(0 <= r["score"] <= 1 for r in got)


def test_toxicity_of_odd_tables(labelled, odd_docs, no_docs):
    model = fit_toxicity(labelled, labelled.select("doc_id", "toxic"), per_class=200)
    scored = odd_docs.withColumn("score", toxicity(F.col("text"), model))
    assert scored.where("score BETWEEN 0 AND 0.3").count() == 5
    assert no_docs.withColumn("score", toxicity(F.col("text"), model)).count() == 0
    untrained = fit_toxicity(no_docs, labelled.select("doc_id", "toxic").limit(0))
    assert odd_docs.withColumn("score", toxicity(F.col("text"), untrained)).where("score < 0.3").count() == 5
    assert train_toxicity([], ["some text"], 0.0).scorer().score("any") == 0.0


TEXTS = ["", " ", "a", "  two  spaces ", "x\n\ny\t z", "日本語 😀\0 end", "▁a ▁ b", " lead", "trail  ", "a" * 300, "<s> </s> <0x41>", "é́ ﬁ ½"]


@pytest.fixture(scope="module")
def bpe_model(spark) -> bytes:
    return read_model(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def unigram_model() -> bytes:
    """A tiny hand-written unigram model with byte fallback."""
    proto = model_pb2.ModelProto()
    proto.trainer_spec.model_type = 1
    proto.trainer_spec.byte_fallback = True
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.remove_extra_whitespaces = False
    proto.normalizer_spec.escape_whitespaces = True
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *((f"<0x{b:02X}>", 0, 6) for b in range(256)), ("▁", -3, 1), ("▁ka", -2.5, 1), ("ka", -2.7, 1), ("k", -6, 1), ("a", -5, 1), ("lo", -3.5, 1), ("kalo", -4, 1), ("l", -7, 1), ("o", -7.5, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    return proto.SerializeToString()


def test_same_ids_as_the_original_library(bpe_model, rows):
    assert check_parity(bpe_model, TEXTS + [r[1] for r in rows if r[1]]) == []
    assert check_parity(unigram_model(), ["kalo ka lo", "loka", "", "ka  ka", "kalokalo aok", "é ka"]) == []


def test_tokens_decode_to_the_text(docs, rows, bpe_model):
    got = encode_documents(docs, bpe_model).withColumn("text", decode_ids(F.col("token_ids"), bpe_model)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {r[0]: r[1] for r in rows}
    assert all(r["round_trip"] is (None if r["text"] is None else True) and r["n_tokens"] == len(r["token_ids"] or []) for r in got)


def test_tokens_of_odd_tables(odd_docs, no_docs, bpe_model):
    assert encode_documents(odd_docs, bpe_model).count() == 5 and encode_documents(no_docs, bpe_model).count() == 0
