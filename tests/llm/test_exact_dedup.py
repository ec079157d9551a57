"""Exact copies against a plain grouping of the same texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from basketworks.llm import queries
from basketworks.llm.exact_dedup import mark_copies

UPPER = {c: c + 32 for c in range(65, 91)}


def plain_groups(rows: list[tuple]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").translate(UPPER)].append(doc_id)
    return {
        d: (max(ids), len(ids), d == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for d in ids
    }


def marks(df) -> dict[int, tuple]:
    return {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["digest"].hex()) for r in df.collect()}


@pytest.mark.parametrize("table_bytes", [12_000, 1 << 25])
def test_equals_plain_grouping(spark, docs, rows, table_bytes):
    shouted = [(1_000 + r[0], (r[1] or "").upper(), "en", "s") for r in rows if r[0] % 5 == 0]
    copies = [(2_000 + i, "Hot text, ÄÖ", "en", "s") for i in range(150)] + [(3_000, "hot text, äö", "en", "s"), (3_001, "HOT TEXT, ÄÖ", None, None)]
    more = spark.createDataFrame(shouted + copies, docs.schema).repartition(7)
    assert marks(mark_copies(docs.unionByName(more), table_bytes)) == plain_groups(rows + shouted + copies)


def test_other_columns_and_texts_stay(docs, rows):
    got = {r["doc_id"]: (r["text"], r["lang"], r["source"]) for r in mark_copies(docs).collect()}
    assert got == {r[0]: r[1:] for r in rows}


def test_odd_tables(odd_docs, no_docs):
    clash = mark_copies(odd_docs.withColumnsRenamed({"score": "kept", "size": "key"}))
    assert clash.columns.count("kept") == 1 and clash.where("key = 'clash'").count() == 5
    got = sorted((r["text"] or "", r["keep_id"] or 0, r["group_size"], r["kept"]) for r in clash.collect())
    assert got == [("", 0, 1, True), ("a b c d e", 1, 3, False), ("a b c d e", 1, 3, False), ("a b c d e", 1, 3, True), ("other words here", 1, 1, True)]
    assert mark_copies(no_docs).count() == 0


def test_query_returns_a_row_per_document(spark, docs, rows, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.exact_copies(spark, str(tmp_path))
    assert result.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {r[0]: tuple(r[1:]) for r in result.collect()} == plain_groups(rows)
