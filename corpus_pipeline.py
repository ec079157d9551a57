"""From raw documents to token ids: the text jobs in the order a training run needs them.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet and
read again as the next stage's documents. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketworks.llm import queries, simhash, source_mix, substring_dedup
from basketworks.llm.toxicity import toxicity
from basketworks.session import run_folder
from basketworks.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on ``labels``, does not reject.

    Every row is judged by its own text; null counts as empty.
    """
    model = queries.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model) < queries.TOXIC_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near duplicates: the one with the smallest doc_id.

    Rows are grouped by a hash of doc_id and text, so it doesn't matter if a doc_id repeats or is
    null; a null comes last. Of rows that repeat both, any one stays. Null texts and texts without
    words are one group.
    """
    key = F.xxhash64("doc_id", "text")
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle=4, radius=4)
    ids = docs.select(key.alias("key"), F.col("doc_id").alias("id")).distinct()
    order = F.struct(F.col("id").isNull(), "id", "key")
    first = groups.join(ids, F.col("doc_id") == F.col("key")).groupBy("component_id").agg(F.min_by("key", order).alias("key"))
    kept = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("key")).join(first, "key", "left_semi")
    turn = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return kept.withColumn("turn", turn).where("turn = 1").select("doc.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; one of which nothing is left goes.

    A document without such passages keeps its text as it is, line breaks included. Null and empty
    texts stay too. Of rows that repeat a text, the first keeps it.
    """
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("doc")
    cleaned = substring_dedup.remove_repeats(docs.select("doc_id", "text", others)).where("n_removed = 0 OR n_removed < n_words")
    changed = {"text": F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("doc.n_chars"))
        changed["n_chars"] = n_chars.cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: every document as often as its source's target asks for.

    A null text has no words and null is a source of its own. Rows that repeat a doc_id and are of
    like length are taken together.
    """
    whole = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("doc"))
    mix = source_mix.mix_sources(whole).where("copies > 0")
    return mix.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every row of the mix, repeated ones included; a null text counts as empty."""
    return queries.encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("source mix", mix_to_targets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Stages write to a new folder under the shared one."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{i}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
