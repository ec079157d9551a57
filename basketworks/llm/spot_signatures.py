"""Document fingerprints made of spots: what follows the common words of a text.

A spot begins at a common word (an article, a preposition, ...) and chains the next content words
behind it. The set of all spots is the document's fingerprint. Boilerplate, which has few common
words, leaves few spots, and an edit changes only the spots near it.

Two sets can't be more alike than the ratio of their sizes, so pairs whose sizes fall into
partitions too far apart for the wanted likeness are settled without comparing them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketworks.session import stored

#: Common words of English, German, French and Spanish.
COMMON = (
    "a an and are as at be but by for from had has have he her his in is it its of on or that the their they this to was were which with you "
    "als am auf aus bei das dem den der des die ein eine einem einen einer er es für hat ich im ist mit nicht sich sie sind und von war wie wird zu zum zur "
    "au aux avec ce cette dans de des du elle en est et il ils la le les leur mais ne ou par pas pour qui se son sur un une "
    "al como con del el ella los las lo más no para pero por que sin su sus una y"
).split()
CHAIN = 2
MEMO = 400_000
#: Where this many words pass without a common one, the next word begins a spot.
LONGEST_GAP = 12
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Hashes of words; the lowest bit marks common ones."""

    common = frozenset(COMMON)

    def bounded(self) -> "_WordHashes":
        """Itself, emptied if it has grown large."""
        if len(self) > MEMO:
            self.clear()
        return self

    def __missing__(self, word: str) -> int:
        plain = word.strip(".,;:!?\"'()")
        value = xxhash.xxh3_64_intdigest(plain.encode("utf-8", "surrogatepass")) & ~1 | (plain in self.common)
        self[word] = value
        return value


def spots(text: str | None, known: _WordHashes | None = None) -> np.ndarray:
    """The fingerprint: distinct 32-bit spot hashes in order; empty for a text without words.

    The start of a text begins a spot too, so every text with a word has a fingerprint.
    """
    known = _WordHashes() if known is None else known
    words = (text or "").lower().split()
    if not words:
        return np.zeros(0, np.uint32)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    at = np.arange(len(words))
    common = (hashes & np.uint64(1)).astype(bool)
    since = at - np.maximum.accumulate(np.where(common, at, 0))
    start = np.flatnonzero(common | (since % LONGEST_GAP == 0))
    content = np.r_[hashes[~common], np.zeros(CHAIN, np.uint64)]
    following = np.cumsum(~common)[start]
    spot = hashes[start]
    for step in range(CHAIN):
        spot = (spot ^ (spot >> np.uint64(29))) * FACTOR + content[np.minimum(following + step, len(content) - 1)]
    return np.unique(((spot ^ (spot >> np.uint64(32))) * FACTOR >> np.uint64(32)).astype(np.uint32))


def to_text(fingerprint: np.ndarray) -> str:
    """Eight hexadecimal digits per spot."""
    return fingerprint.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard likeness of two fingerprints; two empty ones are alike.

    0 for a pair whose sizes alone rule out a likeness of ``at_least``.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < at_least * max(len(a), len(b)):
        return 0.0
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as hexadecimal digits; '' for null and for a text without words."""

    @F.arrow_udf("string")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _WordHashes()
        for batch in batches:
            yield pa.array([to_text(spots(t.as_py(), known.bounded())) for t in batch], pa.string())

    return of(F.coalesce(text, F.lit("")))


def compare(text: Column, edited: Column, other: Column) -> Column:
    """Fingerprints a text and an edited version, and rates how like it the version and another text are.

    A struct of fingerprint, edited_fingerprint, near_edited and near_other. Null counts as empty.
    Where ``other`` is the ``text`` of the row that follows, it is fingerprinted only once.
    """

    @F.arrow_udf("fingerprint string, edited_fingerprint string, near_edited double, near_other double")
    def of(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known, last, last_spots = _WordHashes(), "", spots("")
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for row in zip(*batch):
                own, changed, another = (x.as_py() for x in row)
                known.bounded()
                own_spots = last_spots if own == last else spots(own, known)
                changed_spots = spots(changed, known)
                last, last_spots = another, spots(another, known)
                values = to_text(own_spots), to_text(changed_spots), likeness(own_spots, changed_spots), likeness(own_spots, last_spots)
                for column, value in zip(columns, values):
                    column.append(value)
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64(), pa.float64()))],
                ["fingerprint", "edited_fingerprint", "near_edited", "near_other"],
            )

    return of(*[F.coalesce(c, F.lit("")) for c in (text, edited, other)])


def similar_fingerprints(docs: DataFrame, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """Documents whose fingerprints overlap by ``percent`` or more (Jaccard), as two tables.

    The first has doc_id and ``kind`` for every row: documents with equal fingerprints are of one
    kind. The second links kinds that are alike: a, b and likeness, each pair once. Null texts and
    texts without words are one kind without links.

    Fingerprints are filed by their rarest spots, as many as two similar ones can't both miss, and
    by size, so that each only meets those of its own and the next smaller partition. Where the
    place of a common spot leaves too few others to share, the pair is dropped unseen.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")).withColumn("kind", F.md5("fingerprint")), "fingerprints")
    kinds = prints.where("fingerprint != ''").groupBy("kind").agg(F.first("fingerprint").alias("fingerprint"))
    sets = stored(kinds.select("kind", F.regexp_extract_all("fingerprint", F.lit(".{8}"), F.lit(0)).alias("spots")), "spots")
    filed = sets.select("kind", F.size("spots").alias("size"), F.explode("spots").alias("spot"))
    often = filed.groupBy("spot").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.coalesce("often", F.lit(1)), "spot"))
    rarest = F.col("size") - F.ceil(F.col("size") * percent / F.lit(100)) + 1
    part = F.floor(F.log("size") / (math.log(100 / percent) + 1e-9))
    rare = filed.join(often, "spot", "left").withColumn("place", place).where((F.col("place") <= rarest) & F.col("often").isNotNull())
    rare = rare.select("kind", "size", "spot", "place", part.alias("part"))
    smaller = rare.select("spot", "part", *[F.col(c).alias(f"{c}_a") for c in ("kind", "size", "place")])
    larger = rare.select("spot", F.explode(F.array("part", F.col("part") - 1)).alias("part"), *[F.col(c).alias(f"{c}_b") for c in ("kind", "size", "place")])
    in_order = F.struct("size_a", "kind_a") < F.struct("size_b", "kind_b")
    most = F.least("place_a", "place_b") + F.least(F.expr("size_a - place_a"), F.expr("size_b - place_b"))
    enough = most * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent
    met = smaller.join(larger, ["spot", "part"]).where(in_order & enough).select(F.col("kind_a").alias("a"), F.col("kind_b").alias("b")).distinct()
    pairs = met.join(sets.select(F.col("kind").alias("a"), F.col("spots").alias("spots_a")), "a")
    pairs = pairs.join(sets.select(F.col("kind").alias("b"), F.col("spots").alias("spots_b")), "b")
    shared = F.size(F.array_intersect("spots_a", "spots_b"))
    rated = pairs.select("a", "b", shared.alias("shared"), (F.size("spots_a") + F.size("spots_b") - shared).alias("all"))
    links = rated.where(F.col("shared") * 100 >= F.col("all") * percent)
    return prints.select("doc_id", "kind"), links.select("a", "b", (F.col("shared") / F.col("all")).alias("likeness"))
