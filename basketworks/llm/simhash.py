"""Near-duplicate documents by SimHash, compared bit by bit in vertical planes.

Every text becomes a 64-bit fingerprint. Equal fingerprints are merged first. Two that
differ in at most ``radius`` bits must agree on at least ``BLOCKS - radius`` of six bit
blocks, so each fingerprint is filed under every choice of that many blocks, and only
fingerprints filed together are compared.

The comparison keeps the fingerprints of 64 rows as bit planes: word b holds bit b of all 64.
One exclusive-or per plane updates 64 distances at once in carry-save counters, and words in
which every distance has passed the radius are abandoned on the way. Large files are cut into
tiles of bounded size. A tile returns its rows with the smallest row they hang together with,
never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.llm.components import connected_components
from basketworks.session import ensure_checkpoint_dir

SEED = 42
BLOCKS = 6
TILE = 4_096
STEP = 8
CHUNK = 1 << 16
ROWS_AT_ONCE = 1 << 17


def fingerprint_of(text: str | None, shingle: int) -> int:
    """SimHash of a text as a signed 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [digest(line, SEED)]
    else:
        hashes = [digest(line[a : b - 1], SEED) for a, b in zip(starts, starts[shingle:])]
    bits = np.zeros(64, np.int64)
    values = np.array(hashes, np.uint64)
    for i in range(0, len(values), 65_536):
        part = values[i : i + 65_536].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(values), bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle: int = 4) -> Column:
    """SimHash over word shingles as a column of 64-bit numbers.

    A-Z are lower-cased, words are runs without ASCII white space, shingles count as often
    as they occur, and a text shorter than a shingle counts as one. A bit is set if it is
    set in more than half of the shingles' hashes. Null and wordless texts give 0.
    """

    @F.pandas_udf("bigint")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint_of(t, shingle) for t in batch], dtype="int64")

    return fingerprints(F.coalesce(text, F.lit("")))


def _planes(values: np.ndarray) -> np.ndarray:
    """(64, words): bit r of word w in plane b is bit b of row 64 w + r."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def _mask(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Words with the bits low..high-1 set (0 <= low <= high <= 64)."""
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    up_to = lambda n: np.where(n >= 64, full, (np.uint64(1) << (n.astype(np.uint64) & np.uint64(63))) - np.uint64(1))
    return up_to(high) & ~up_to(low)


def near_rows(values: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows (i < j < ends[i]) whose values differ in at most ``radius`` bits."""
    planes, rows = _planes(values), np.arange(len(values))
    first, last = (rows + 1) // 64, (ends - 1) // 64
    words = np.where(ends > rows + 1, last - first + 1, 0)
    n_counters = (radius + 1).bit_length()
    cuts = np.searchsorted(np.cumsum(words), np.arange(0, int(words.sum()) + CHUNK, CHUNK), side="left")
    for a, b in zip(cuts, [*cuts[1:], len(values)]):
        n = words[a:b]
        if not n.sum():
            continue
        row = np.repeat(rows[a:b], n)
        word = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + first[row]
        alive = _mask(np.clip(row + 1 - word * 64, 0, 64), np.clip(ends[row] - word * 64, 0, 64))
        counters = [np.zeros(len(row), np.uint64) for _ in range(n_counters)]
        for bit in range(64):
            carry = planes[bit][word] ^ (np.uint64(0) - ((values[row] >> np.uint64(bit)) & np.uint64(1)))
            for k, count in enumerate(counters):
                counters[k], carry = count ^ carry, count & carry
            over = carry
            if bit % STEP == STEP - 1 or bit == 63:
                over = over | _above(counters, radius)
            alive &= ~over
            if bit % STEP == STEP - 1:
                keep = alive != 0
                row, word, alive = row[keep], word[keep], alive[keep]
                counters = [c[keep] for c in counters]
        if len(row):
            found = np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            at, position = np.nonzero(found)
            yield row[at], word[at] * 64 + position


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits whose counter exceeds the radius, compared from the highest counter bit down."""
    above, equal = np.uint64(0), np.uint64(0xFFFFFFFFFFFFFFFF)
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal = equal & counters[k]
        else:
            above = above | (equal & counters[k])
            equal = equal & ~counters[k]
    return above


def _lowest_linked(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each row the smallest row that it hangs together with through the pairs."""
    low = np.arange(n)
    for i, j in pairs:
        while True:
            a, b = low[i], low[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(low, low[low]):
                low = low[low]
    return low


def _whole_tiles(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.Table]:
    """Rows sorted by tile, in tables of about ``rows`` rows that break no tile."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            last = int(np.searchsorted(table["tile"].to_numpy(), table["tile"][-1].as_py()))
            if last:
                yield table.slice(0, last)
            held = table.slice(last).to_batches()
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) between the nodes of near fingerprints, enough to connect each group.

    ``prints`` has one row per distinct ``fingerprint`` with its ``node``.
    """
    width = [64 // BLOCKS + (i < 64 % BLOCKS) for i in range(BLOCKS)]
    starts = list(accumulate(width, initial=0))
    masks = []
    for chosen in combinations(range(BLOCKS), BLOCKS - radius):
        mask = sum(((1 << width[i]) - 1) << starts[i] for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    filed = prints.select(
        "fingerprint", "node", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("file", "part")
    )
    sizes = filed.groupBy("file", "part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    tiled = (
        filed.join(sizes, ["file", "part"])
        .withColumn("tiles", tiles)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("fingerprint", "node", F.xxhash64("file", "part", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_tiles(batches):
            tile, node = table["tile"].to_numpy(), table["node"].to_numpy()
            values = table["fingerprint"].to_numpy().view(np.uint64)
            starts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]])
            ends = np.repeat(np.r_[starts[1:], len(tile)], np.diff(np.r_[starts, len(tile)]))
            low = _lowest_linked(len(tile), near_rows(values, ends, radius))
            linked = np.flatnonzero(low != np.arange(len(tile)))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[low[linked]])], ["a", "b"])

    parts = max(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return tiled.repartition(parts, "tile").sortWithinPartitions("tile").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (64-bit number) and component_id.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    component_id is the smallest doc_id that links reach, the document's own included.
    Wordless and null texts share fingerprint 0 and are linked like any others. A row
    without doc_id joins its fingerprint's group. ``radius`` must be below six.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius must lie between 0 and {BLOCKS - 1}")
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", simhash(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    links = linked_fingerprints(prints.where("node IS NOT NULL"), radius)
    groups = connected_components(links)
    named = prints.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
