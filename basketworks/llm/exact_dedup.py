"""Exact duplicates by recursive partitioning: every text is compared with its copies in full.

Texts are dealt into partitions by a hash, so that copies meet. A partition that fits in memory is
settled there by an open-addressing hash table (Python's dict) whose keys are the whole texts, so
two texts that merely share a hash stay apart. What doesn't fit is merged as far as it goes,
written out and dealt again by another hash, until everything is settled.

Before the first deal, each task merges the copies in its own part of the input. A text that fills
a third of the corpus thus travels once per 32 MB of input, and each further round merges it
again, so no task ever holds all its copies. Every round is a table in the shared folder: a lost
executor costs a few tasks of one round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketworks.session import stored

TABLE_BYTES = 32 << 20
NO_ID = np.iinfo(np.int64).min
ADDED = ["keep_id", "group_size", "kept", "digest"]
RECORD = ["key", "copies", "top_id", "top_key"]
MERGED = "key bigint, into bigint, copies bigint, top_id bigint, top_key bigint, size bigint, hash bigint, digest binary"


def _tables(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """The rows in tables of at most ``limit`` bytes of text, or of one row that is longer."""
    held: list[pa.RecordBatch] = []
    room = limit
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(int(np.searchsorted(ends, done + room, side="right")), start + (not held))
            if stop > start:
                held.append(batch.slice(start, stop - start))
                room -= int(ends[stop - 1]) - done
                start, done = stop, int(ends[stop - 1])
            if start < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, room = [], limit
    if held:
        yield pa.Table.from_batches(held)


def _merge(table: pa.Table, settled: bool) -> dict[str, pa.Array]:
    """Where each row's text stands first in the table, and on those rows the totals of its copies.

    A settled text gets its digest, any other one the hash by which it is dealt next.
    """
    texts = [(t or b"").lower() for t in table["text"].cast(pa.binary()).to_pylist()]
    place: dict[bytes, int] = {}
    first = np.array([place.setdefault(text, i) for i, text in enumerate(texts)], np.int64)
    key, copies, top_id, top_key = (table[c].to_numpy() for c in ("key", "copies", "top_id", "top_key"))
    total = np.zeros(len(first), np.int64)
    np.add.at(total, first, copies)
    order = np.lexsort((top_key, top_id, first))
    top = np.zeros(len(first), np.int64)
    top[first[order]] = order
    later = first != np.arange(len(first))

    def of_first(make: Callable[[bytes], object], kind: pa.DataType, wanted: bool) -> pa.Array:
        return pa.array([make(t) if wanted and not skip else None for t, skip in zip(texts, later)], kind)

    return {
        "key": pa.array(key),
        "into": pa.array(key[first]),
        "copies": pa.array(total, mask=later),
        "top_id": pa.array(top_id[top], mask=later),
        "top_key": pa.array(top_key[top], mask=later),
        "size": of_first(len, pa.int64(), True),
        "hash": of_first(lambda t: np.int64(np.uint64(xxhash.xxh3_64_intdigest(t))), pa.int64(), not settled),
        "digest": of_first(lambda t: hashlib.sha256(t).digest(), pa.binary(), settled),
    }


def _deal_again(records: DataFrame, turn: int, table_bytes: int) -> DataFrame:
    """One round: ``records`` dealt by hash and merged; partitions of a single table are settled."""
    volume = records.agg(F.sum("size")).first()[0]
    parts = max(2, -(-2 * volume // table_bytes))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables(batches, table_bytes)
        table, alone = next(tables, None), True
        while table is not None:
            following = next(tables, None)
            alone = alone and following is None
            merged = _merge(table, settled=alone)
            text = pc.if_else(merged["hash"].is_valid(), table["text"].combine_chunks(), pa.scalar(None, pa.binary()))
            yield pa.RecordBatch.from_pydict({**merged, "text": text})
            table = following

    dealt = records.select(*RECORD, "hash", "text").repartition(parts, F.xxhash64(F.lit(turn), "hash"))
    return stored(dealt.drop("hash").mapInArrow(settle, f"{MERGED}, text binary"), "copies-dealt")


def mark_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``docs`` with the columns keep_id, group_size, kept and digest.

    Texts are equal if they are identical after lower-casing A-Z; null counts as empty. Of equal
    texts exactly one row is kept, the one with the largest doc_id (keep_id); null is the smallest,
    and among rows that repeat this doc_id any one is kept. ``digest`` is the SHA-256 of the
    lower-cased text in UTF-8. Columns of ``docs`` that have the names of added columns are
    replaced. An empty table stays empty.
    """
    kept = [c for c in docs.columns if c not in ADDED]
    rows = docs.select(
        F.struct(*[c for c in kept if c != "text"]).alias("row"),
        "text",
        F.monotonically_increasing_id().alias("key"),
        F.lit(1).cast("bigint").alias("copies"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(int(NO_ID))).alias("top_id"),
        F.monotonically_increasing_id().alias("top_key"),
    )

    def merge_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _tables(batches, table_bytes):
            merged = _merge(table, settled=False)
            yield from pa.table({"row": table["row"], "text": table["text"], **merged}).combine_chunks().to_batches()

    schema = StructType([*rows.select("row", "text").schema, *StructType.fromDDL(MERGED)])
    own = stored(rows.mapInArrow(merge_own, schema), "copies-merged")
    left = own.where("hash IS NOT NULL").withColumn("text", F.col("text").cast("binary"))
    rounds: list[DataFrame] = []
    while not left.isEmpty():
        rounds.append(_deal_again(left, len(rounds), table_bytes))
        left = rounds[-1].where("hash IS NOT NULL")

    totals = ["copies", "top_id", "top_key", "digest"]
    known = own.select("key", *totals).limit(0)
    for dealt in reversed(rounds):
        groups = dealt.where("digest IS NOT NULL").select(F.col("key").alias("into"), *totals)
        groups = groups.unionByName(known.withColumnRenamed("key", "into"))
        known = dealt.select("key", "into").join(groups, "into").drop("into")
    marked = own.select("row", "text", F.col("key").alias("own_key"), F.col("into").alias("key")).join(known, "key")
    return marked.select(
        *[F.col("text") if c == "text" else F.col(f"row.{c}").alias(c) for c in kept],
        F.nullif("top_id", F.lit(int(NO_ID))).alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("own_key") == F.col("top_key")).alias("kept"),
        "digest",
    )
