"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Vectors are cut into equal parts, and every part position has a codebook of its own. The parts of
one position, sorted, are the leaves of a trie whose levels are the dimensions. The trie is walked
in that order, a slice of neighbouring leaves at a time. Each node adds one dimension to its
parent's distances to all entries, so parts that begin alike share the sums for what they have in
common, and equal parts are one leaf. A leaf takes its nearest entry and counts as often as its
part occurs.

Every task walks the tries of its own vectors and hands on one sum per codebook entry, so no vector
is shuffled. All arithmetic is on integers: results don't depend on how the rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.session import stored

SCALE = 256
#: Components beyond this, once scaled, are taken as this, so that no sum of squares overflows.
LIMIT = 1 << 26
SLICE = 1_024


def usable(vector: Column, width: int | None = None) -> Column:
    """Whether a vector is there, holds finite numbers only and, if given, has ``width`` of them."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0 if width is None else F.size(vector) == width), F.lit(False))


def scaled(vectors: pa.Array, width: int) -> np.ndarray:
    """(rows, width) whole numbers: components times SCALE, rounded down."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return np.clip(np.floor(values * SCALE), -LIMIT, LIMIT).astype(np.int64)


def leaves(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, and which of them each row is."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.r_[True, (ordered[1:] != ordered[:-1]).any(axis=1)]
    leaf = np.empty(len(parts), np.int64)
    leaf[order] = np.cumsum(new) - 1
    return ordered[new], leaf


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance for each of the distinct, sorted ``parts``; ties go to the lower entry."""
    entry, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for start in range(0, len(parts), SLICE):
        part = parts[start : start + SLICE]
        node, distances = np.zeros(len(part), np.int64), np.zeros((1, len(book)), np.int64)
        new = np.arange(len(part)) == 0
        for dimension in range(part.shape[1]):
            new[1:] |= part[1:, dimension] != part[:-1, dimension]
            at = np.flatnonzero(new)
            distances = distances[node[at]] + (part[at, dimension, None] - book[:, dimension]) ** 2
            node = np.cumsum(new) - 1
        best = distances.argmin(axis=1)
        entry[start : start + len(part)] = best
        error[start : start + len(part)] = distances[np.arange(len(part)), best]
    return entry, error


def train_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray | None:
    """Codebooks of whole numbers, (parts, entries, components); None without a usable vector.

    They start as the vectors with the smallest vec_ids (null last, ties by the vector) and move to
    the mean of their parts, rounded down, in each round. Entries that no part is nearest to stay.
    The first of these vectors sets the length; vectors of other lengths are not usable.
    """
    first = vectors.where(usable(F.col("embedding"))).orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding")
    head = first.head()
    if head is None:
        return None
    width = len(head[0])
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    fit = vectors.where(usable(F.col("embedding"), width))
    start = fit.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()["embedding"]
    books = scaled(start.combine_chunks(), width).reshape(-1, parts, width // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        _move(fit, books)
    return books


def _move(vectors: DataFrame, books: np.ndarray) -> None:
    """Move every entry to the mean of the parts that it is nearest to."""
    parts, entries, length = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            rows = scaled(batch["embedding"], parts * length).reshape(-1, parts, length)
            for p in range(parts if len(rows) else 0):
                distinct, leaf = leaves(rows[:, p])
                times, (entry, _) = np.bincount(leaf), nearest(distinct, books[p])
                np.add.at(count[p], entry, times)
                np.add.at(total[p], entry, distinct * times[:, None])
        part, entry = np.nonzero(count)
        columns = [part, entry, count[part, entry], *total[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names)

    names = ["part", "entry", "n", *(f"s{i}" for i in range(length))]
    sums = vectors.select("embedding").mapInArrow(add_up, ", ".join(f"{n} bigint" for n in names))
    moved = sums.groupBy("part", "entry").agg(*[F.sum(n).alias(n) for n in names[2:]]).toArrow()
    part, entry, count, *total = (moved[n].to_numpy() for n in names)
    books[part, entry] = np.stack(total, axis=1) // count[:, None]


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Usable rows of ``vectors`` with the columns code (one byte per part) and error.

    ``error`` is the squared distance between the vector and what its code stands for. Columns of
    ``vectors`` that have these names are replaced.
    """
    parts, entries, length = books.shape
    if entries > 256:
        raise ValueError("a code holds one byte per part, so codebooks can't have over 256 entries")

    @F.arrow_udf("code binary, error bigint")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = scaled(batch, parts * length).reshape(-1, parts, length)
            code, error = np.zeros((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
            for p in range(parts if len(rows) else 0):
                distinct, leaf = leaves(rows[:, p])
                entry, off = nearest(distinct, books[p])
                code[:, p] = entry[leaf]
                error += off[leaf]
            packed = pa.Array.from_buffers(pa.binary(parts), len(rows), [None, pa.py_buffer(code)]).cast(pa.binary())
            yield pa.StructArray.from_arrays([packed, pa.array(error)], ["code", "error"])

    others = [c for c in vectors.columns if c not in ("code", "error")]
    coded = vectors.where(usable(F.col("embedding"), parts * length)).select(*others, encode("embedding").alias("_coded"))
    return coded.select(*others, "_coded.code", "_coded.error")


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """(vec_id, label, code, error, label_error, codebooks_sha256) of every usable vector.

    ``label_error`` adds up the errors of all vectors with the same label; null is a label of its
    own. The digest is that of all entries' components as decimal numbers, joined by commas. Rows
    that repeat a vec_id each count. A table without usable vectors gives no rows.
    """
    books = train_codebooks(vectors, parts, entries, rounds)
    if books is None:
        books = np.zeros((parts, 1, 1), np.int64)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    coded = stored(encode_vectors(vectors.select("vec_id", "label", "embedding"), books).drop("embedding"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    named = coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    return named.select("vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
