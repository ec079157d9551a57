"""The corpus pipeline stage by stage, with odd rows and empty tables. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from basketworks.sources.tables import table_path
from tests.llm.conftest import prose

STAGES = dict(pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory) -> str:
    """Documents of which every third holds a word that the labels mark as toxic."""
    rng = random.Random(6)
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, prose(rng, 30) + (" zorgblat " if i % 3 == 0 else " ") + prose(rng, 30), "en", f"s{i % 4}") for i in range(600)]
    spark.createDataFrame(rows + [(600, None, None, None), (601, "", "en", "s0")], docs.schema).write.parquet(table_path(path, "documents"))
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(500)], "doc_id bigint, quality int, toxic int").write.parquet(table_path(path, "labels"))
    return path


def test_toxic_documents_go_and_others_stay(spark, folder):
    docs = spark.read.parquet(table_path(folder, "documents"))
    kept = STAGES["toxicity"](spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(602) if i % 3 or i >= 600}


def test_one_document_of_each_group_stays(spark, docs, rows):
    kept = STAGES["near duplicates"](spark, docs, "")
    ids = {r["doc_id"] for r in kept.collect()}
    texts = Counter(" ".join((r[1] or "").lower().split()) for r in rows if r[0] in ids)
    assert kept.columns == docs.columns and max(texts.values()) == 1
    assert texts.keys() >= {" ".join(r[1].lower().split()) for r in rows[:3]}


def test_groups_keep_exactly_one_row_if_ids_repeat_or_are_missing(spark):
    rng = random.Random(8)
    a, b, c = (prose(rng, 40) for _ in range(3))
    rows = [(3, a), (7, a), (7, b), (3, c), (3, c), (None, a), (None, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({n: F.lit("own") for n in ("number", "fingerprint", "component_id")})
    kept = STAGES["near duplicates"](spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted((*r, "own", "own", "own") for r in [(3, a), (7, b), (3, c), (9, "")])


def test_extra_columns_stay_as_they_are(spark, docs):
    names = ("n_words", "n_removed", "kept_text", "size", "source_size", "target", "copies", "doc")
    more = docs.withColumns({n: F.lit(f"own {n}") for n in names})
    for stage in ("near duplicates", "repeated passages", "source mix"):
        kept = STAGES[stage](spark, more, "")
        assert kept.columns == more.columns
        assert kept.select(*names).distinct().collect() == [tuple(f"own {n}" for n in names)]


def test_repeated_passages_are_cut_and_other_texts_stay_as_they_are(spark):
    rng = random.Random(7)
    passage, own = prose(rng, 60), [prose(rng, 30) for _ in range(3)]
    rows = [(1, f"{own[0]}\n{passage}", 7), (2, f"{passage} {own[1]}", 7), (3, passage, 7), (4, f"{own[2]}\n\nend", 7), (5, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, extra int")
    cut = STAGES["repeated passages"](spark, docs, "")
    assert sorted(map(tuple, cut.collect())) == [rows[0], (2, own[1], 7), rows[3], rows[4]]


def test_mix_repeats_documents_twice_at_most(spark, docs, rows):
    mixed = STAGES["source mix"](spark, docs, "")
    assert mixed.columns == docs.columns
    times = Counter(r["doc_id"] for r in mixed.collect())
    assert times.keys() <= {r[0] for r in rows} and max(times.values()) == 2


def test_every_document_is_encoded(spark, docs, rows):
    assert sorted(r["doc_id"] for r in STAGES["token ids"](spark, docs, "").collect()) == [r[0] for r in rows]


def test_empty_tables_pass_through(spark, folder, no_docs):
    for stage in STAGES.values():
        assert stage(spark, no_docs.withColumn("extra", F.lit(1)), folder).count() == 0
