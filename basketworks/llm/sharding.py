"""Dealing documents into shards in a reproducible random order.

Rows are numbered 0..n-1 in document order, and a keyed permutation sends each number
to its place in the shuffled order. Shard and slot follow from the place by division, so
shard sizes differ by one row at most, slots have no gaps, and a reader can compute which
row stands where. Texts never move: only ids and sizes are sorted to number the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.llm.permutation import permuted
from basketworks.operators.merge import assign_keys

SHUFFLE_KEY = 20_240_601


def shuffle_into_shards(docs: DataFrame, shards: int, key: int = SHUFFLE_KEY) -> DataFrame:
    """One row per input row: doc_id, size, text_crc32, row, shard (0..shards-1) and slot.

    ``size`` is the text's UTF-8 bytes plus one for a separator; a null text counts as
    empty. Null doc_ids are numbered first. Rows that repeat a doc_id are ordered by size
    and checksum, so equal rows are interchangeable and a rerun agrees. Other columns of
    ``docs`` are ignored. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    order = [F.col("doc_id"), F.col("size"), F.col("text_crc32")]
    numbered = assign_keys(rows, order, "row", start=-1)
    n = numbered.count()
    place = numbered.withColumn("place", permuted(F.col("row"), n, key))
    return place.select(
        "doc_id",
        "size",
        "text_crc32",
        "row",
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("bigint").alias("slot"),
    )
