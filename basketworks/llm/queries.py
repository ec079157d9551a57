"""The text jobs as functions of a session and a data folder, with production parameters.

Each job reads ``documents`` (doc_id, text, lang, source), and ``labels`` (doc_id, quality,
toxic) where it trains a model, and works on every row and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.llm import (
    exact_dedup,
    perplexity_rules,
    sentencepiece_codec,
    sharding,
    simhash,
    source_mix,
    substring_dedup,
    toxicity,
    training_order,
    trusted_text,
)
from basketworks.llm.source_divergence import audit_sources
from basketworks.llm.vector_codes import compress_vectors
from basketworks.sources.tables import read_table

TOXIC_FROM = 0.3
SHARDS = 8
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def held_out() -> Column:
    """The quarter of the documents that no classifier may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(docs, labels, held_out=held_out())


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, and whether it counts as toxic."""
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, its perplexity, and whether the quality rules keep it."""
    return perplexity_rules.judge_quality(read_table(spark, folder, "documents"))


def trusted_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like those labelled good; the held-out quarter trains nothing."""
    good = read_table(spark, folder, "labels").where((F.col("quality") == 1) & ~held_out())
    return trusted_text.classify_quality(read_table(spark, folder, "documents"), good)


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences in training order, read from the shards written for it."""
    ordered = training_order.in_training_order(read_table(spark, folder, "documents"), tokenizer_model(spark))
    return training_order.written_shards(ordered)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    mix = source_mix.mix_sources(read_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, max_repeats=2)
    taken = (F.col("copies") * F.col("size")).cast("bigint").alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = substring_dedup.remove_repeats(docs)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle with equal row counts."""
    dealt = sharding.shuffle_into_shards(read_table(spark, folder, "documents"), SHARDS)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def sentencepiece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document; the model file lies in the folder TOKENIZER_DIR names."""
    return encode(read_table(spark, folder, "documents"))


def tokenizer_model(spark: SparkSession) -> bytes:
    return sentencepiece_codec.read_model(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL))


def encode(docs: DataFrame) -> DataFrame:
    return sentencepiece_codec.encode_documents(docs, tokenizer_model(docs.sparkSession))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, ignoring the case of A-Z, and which copy stays."""
    marked = exact_dedup.mark_copies(read_table(spark, folder, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code for every embedding, and how far it is from the vector."""
    coded = compress_vectors(read_table(spark, folder, "embeddings"), parts=16, entries=64, rounds=2)
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", "codebooks_sha256")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are, and by which words each one stands out."""
    return audit_sources(read_table(spark, folder, "documents"))
