"""Removing passages that occur earlier in the corpus.

A window is ``WINDOW`` consecutive words of one document. Every word covered by a window whose
words also start earlier (in a document with a smaller doc_id, or further up in the same one)
goes. To find such windows without hashing them all for the whole corpus:

1. Anchors: eight-word hashes at the positions 0, 1, 3 and 9 modulo 13 only. The differences of
   these four numbers cover every remainder, so two equal windows, wherever they start, hold
   a pair of equal anchors at the same offset. Anchors that occur once end the search there.
2. Extension: only windows around an anchor that recurs are hashed in full, and the document
   where each such hash occurs first is found.

Documents are grouped in batches of bounded size. A batch files each of its hashes once, however
often it holds it, as a row that Spark deals by hash and sorts. So the rows grow with the text, and
a passage that stands in a third of all documents is no heavier than one row for each batch. Texts
are shuffled once, and all three passes read that shuffle.

Hashes have 64 bits. Among 10^12 recurring windows about 10^4 would be confused.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketworks.llm.batches import BATCH_BYTES, batch_count

WINDOW = 20
ANCHOR = 8
PERIOD = 13
COVER = (0, 1, 3, 9)
FACTOR = 0x9E3779B97F4A7C15
LAST = np.iinfo(np.int64).max
#: Longer words, in bytes, are hashed one by one.
LONG = 64
SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
COVERED = np.isin(np.arange(PERIOD), COVER)


def _scrambled(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _word_hashes(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the words that lie between ``start`` and ``end``; ``text`` has eight bytes to spare."""
    eight = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    size = end - start
    hashes = size.astype(np.uint64)
    for done in range(0, min(LONG, int(size.max(initial=0))), 8):
        word = np.flatnonzero(size > done)
        unused = 8 * np.maximum(done + 8 - size[word], 0).astype(np.uint64)
        letters = eight[start[word] + done] << unused
        hashes[word] = _scrambled((hashes[word] ^ letters) * np.uint64(FACTOR))
    for word in np.flatnonzero(size > LONG):
        hashes[word] = xxhash.xxh3_64_intdigest(text[start[word] : end[word]])
    return hashes


class _Words:
    """The words of a batch of documents as one array of hashes, in order of doc_id."""

    def __init__(self, table: pa.Table):
        self.rows = table.take(pa.array(np.lexsort((table["_tie"].to_numpy(), table["_id"].to_numpy()))))
        self.ids = self.rows["_id"].to_numpy()
        texts = self.rows["_text"].cast(pa.large_string()).combine_chunks()
        _, offsets, data = texts.buffers()
        edges = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        letters = np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]]
        self.text, self.edges = np.r_[letters, np.zeros(8, np.uint8)], edges - edges[0]
        inside = np.r_[False, ~SPACE[letters], False]
        border = np.zeros(len(letters) + 1, bool)
        border[self.edges] = True
        self.begin = np.flatnonzero(inside[1:] & (border | ~inside[:-1]))
        self.end = np.flatnonzero(inside[:-1] & (border | ~inside[1:]))
        self.hashes = _word_hashes(self.text, self.begin, self.end)
        self.sizes = np.diff(np.searchsorted(self.begin, self.edges))
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.position = np.arange(len(self.hashes)) - (np.cumsum(self.sizes) - self.sizes)[self.doc]
        self.left = self.sizes[self.doc] - self.position

    def joined(self, stays: np.ndarray) -> pa.Array:
        """Every document's words that are marked in ``stays``, joined by one space."""
        words = np.flatnonzero(stays)
        change = np.zeros(len(self.text), np.int8)
        change[self.begin[words]] += 1
        change[self.end[words]] -= 1
        kept = np.cumsum(change, dtype=np.int8).astype(bool)
        spaces = self.end[words[:-1][self.doc[words[1:]] == self.doc[words[:-1]]]]
        kept[spaces] = True
        text = self.text.copy()
        text[spaces] = ord(" ")
        sizes = np.bincount(self.doc[words], self.end[words] - self.begin[words] + 1, len(self.sizes)).astype(np.int64)
        offsets = np.r_[0, np.cumsum(np.maximum(sizes - 1, 0))]
        joined = pa.LargeStringArray.from_buffers(len(self.sizes), pa.py_buffer(offsets), pa.py_buffer(text[kept]))
        return joined.cast(pa.string())

    def spans(self, length: int) -> np.ndarray:
        """A hash of the ``length`` words from each word on; past a document's end it is meaningless."""
        power, parts, done, total = pow(FACTOR, 1, 1 << 64), self.hashes, 0, None
        width = 1
        while width <= length:
            if length & width:
                piece = np.roll(parts, -done)
                total = piece if total is None else total * np.uint64(power) + piece
                done += width
            parts = parts * np.uint64(power) + np.roll(parts, -width)
            power = pow(power, 2, 1 << 64)
            width *= 2
        return _scrambled(total)

    def recurring_anchors(self, elsewhere: np.ndarray) -> np.ndarray:
        """Marks the anchors that occur twice in this batch or in another batch too."""
        at, hashes = self.anchors()
        _, inverse, count = np.unique(hashes, return_inverse=True, return_counts=True)
        found = np.zeros(len(self.hashes), bool)
        found[at] = (count[inverse] > 1) | _among(hashes, elsewhere)
        return found

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(COVERED[self.position % PERIOD] & (self.left >= ANCHOR))
        return at, self.spans(ANCHOR)[at]


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _received(table: pa.Table) -> np.ndarray:
    return np.sort(table["hash"].to_numpy().view(np.uint64))


def remove_repeats(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``docs`` with the columns n_words, n_removed and kept_text.

    Words are runs without ASCII white space, unchanged. ``kept_text`` holds the words that
    stay, joined by one space. A null text has no words and an empty kept_text. Documents
    shorter than a window keep all words. Rows without doc_id come last; rows that repeat a
    doc_id are taken in the order of their texts. Columns of ``docs`` that have the names of
    added columns are replaced. An empty table stays empty.
    """
    added = ["n_words", "n_removed", "kept_text"]
    kept = [c for c in docs.columns if c not in added]
    batches = batch_count(docs, batch_bytes)
    own = [c for c in kept if c != "text"]
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.struct(*own).alias("_row"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(int(LAST))).alias("_id"),
        F.xxhash64("text").alias("_tie"),
        text.alias("_text"),
        F.col("text").isNull().alias("_null"),
        F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("_batch"),
    )
    by_batch = rows.groupBy("_batch")

    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        hashes = np.unique(_Words(table).anchors()[1])
        return pa.table({"hash": hashes.view(np.int64), "batch": np.full(len(hashes), key[0].as_py())})

    def windows(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("hash", "batch", "doc")})
        words = _Words(table)
        seen = np.r_[0, np.cumsum(words.recurring_anchors(_received(known)))]
        start = np.flatnonzero(words.left >= WINDOW)
        start = start[seen[np.minimum(start + PERIOD, len(seen) - 1)] > seen[start]]
        hashes, first = np.unique(words.spans(WINDOW)[start], return_index=True)
        docs = words.ids[words.doc[start[first]]]
        return pa.table({"hash": hashes.view(np.int64), "batch": np.full(len(hashes), key[0].as_py()), "doc": docs})

    def cut(key: tuple, table: pa.Table, earlier: pa.Table) -> pa.Table:
        if not table.num_rows:
            return result.empty_table()
        words = _Words(table)
        start = np.flatnonzero(words.left >= WINDOW)
        hashes = words.spans(WINDOW)[start]
        again = np.ones(len(start), bool)
        again[np.unique(hashes, return_index=True)[1]] = False
        again |= _among(hashes, _received(earlier))
        edge = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edge, start[again], 1)
        np.add.at(edge, start[again] + WINDOW, -1)
        stays = np.cumsum(edge)[:-1] == 0
        removed = words.sizes - np.bincount(words.doc[stays], minlength=len(words.sizes))
        out = [words.rows[c] for c in ("_row", "_text", "_null")]
        return pa.table([*out, pa.array(words.sizes), pa.array(removed.astype(np.int64)), words.joined(stays)], names)

    names = ["_row", "_text", "_null", *added]
    schema = rows.select("_row", "_text", "_null").schema
    schema = StructType([*schema, *StructType.fromDDL("n_words bigint, n_removed bigint, kept_text string")])
    result = to_arrow_schema(schema)
    by_hash = Window.partitionBy("hash")
    batches_with = by_batch.applyInArrow(anchors, "hash bigint, batch bigint").withColumn("n", F.count(F.lit(1)).over(by_hash))
    shared = batches_with.where("n > 1").select("hash", "batch")
    found = by_batch.cogroup(shared.groupBy("batch")).applyInArrow(windows, "hash bigint, batch bigint, doc bigint")
    turn = F.row_number().over(by_hash.orderBy("doc", "batch"))
    earlier = found.withColumn("turn", turn).where("turn > 1").select("hash", "batch")
    cleaned = by_batch.cogroup(earlier.groupBy("batch")).applyInArrow(cut, schema)
    original = F.when(~F.col("_null"), F.col("_text")).alias("text")
    return cleaned.select(*[original if c == "text" else F.col(f"_row.{c}").alias(c) for c in kept], *added)
