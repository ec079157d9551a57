"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words, and each of its documents an expected number of copies, higher
for longer documents, so that the copies add up to the target. The whole part of that number is
taken for certain. The rest is the document's inclusion probability in a sample: documents are
ranked by random odds divided by inclusion odds, and the lowest ranks are taken until the words are
used up. Everything is DataFrame code:

1. One pass sums the words per source, order of length and bin of the random number. It is
   aggregated before the shuffle, so these cells are bounded however many documents a source has.
   Documents of one order of length share their inclusion odds, so a cell has a rank too.
2. Each source's cells are gone through in rank order, to the end, and every cell that still
   fits is taken. What is kept of this are the few places where taking starts or stops.
3. A second pass decides every document on its own by these places.

No document text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketworks.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
BINS = 16_384
#: Expected copies grow with this power of a document's length.
LENGTH_POWER = 0.25
BROADCAST_BYTES = 16 << 20


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space); 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code-point order, null last, take the weights in turn. The mix holds
    ``share`` times all words. A target stops at ``max_repeats`` times its source, and the
    excess is shared again by weight among the others: with sources ordered by the level at
    which they fill up, the common level is the highest one that any prefix of full sources
    leaves for the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = F.col("source_size") * float(max_repeats)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    levels = (
        sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("full_at", limit / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * share)
        .withColumn("left", F.col("budget") - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        .withColumn("level", F.max(F.col("left") / F.sum("weight").over(onwards)).over(everything))
    )
    return levels.withColumn("target", F.least(limit, F.col("level") * F.col("weight"))).drop(
        "weight", "full_at", "budget", "left", "level"
    )


def inclusion(lengths: DataFrame, length_power: float, max_repeats: int) -> DataFrame:
    """Add ``whole`` and ``chance`` to one row per source and order of length.

    Rows have _key, _length (the logarithm of the documents' length), words and the source's target.
    Documents are expected in the mix whole + chance times. That number grows with length and stops
    at ``max_repeats``; what longer documents can't take is shared among shorter ones.
    """
    longest_first = Window.partitionBy("_key").orderBy(F.col("_length").desc())
    before = longest_first.rowsBetween(Window.unboundedPreceding, -1)
    onwards = longest_first.rowsBetween(0, Window.unboundedFollowing)
    weight = F.pow(F.lit(2.0), F.col("_length") * float(length_power))
    left = F.col("target") - F.coalesce(F.sum("words").over(before), F.lit(0)) * float(max_repeats)
    level = F.try_divide(left, F.sum(weight * F.col("words")).over(onwards))
    common = F.coalesce(F.max("_level").over(Window.partitionBy("_key")), F.lit(0.0))
    expected = F.round(F.least(F.lit(float(max_repeats)), common * weight), 9)
    return (
        lengths.withColumn("_level", level)
        .withColumn("_expected", expected)
        .withColumn("whole", F.floor("_expected"))
        .withColumn("chance", F.col("_expected") - F.col("whole"))
        .drop("_level", "_expected")
    )


def _rank(part: Column, chance: Column) -> Column:
    """Random odds by inclusion odds, for the middle of a bin; null for documents without a chance."""
    u = (part + 0.5) / float(BINS)
    return F.when(chance > 0, u / (1 - u) * ((1 - chance) / chance))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 17,
    length_power: float = LENGTH_POWER,
) -> DataFrame:
    """``docs`` with the columns size, source_size, target and copies.

    ``copies`` is how often the mix takes the document, from 0 to ``max_repeats``. Within a source
    it is expected to grow with the power ``length_power`` of the document's length (0: equal odds).
    The words taken from a source never exceed its target, and what is missing is less than any cell
    that was left out (one document, or a few of like length in a source of many): what is too long
    for the rest is passed over for all later ones that fit.
    A null text has size 0, null is a source of its own, and rows that repeat a doc_id and
    are of like length are drawn together. Reruns agree. Columns of ``docs`` that have
    the names of added columns are replaced. An empty table stays empty.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    added = ["size", "source_size", "target", "copies"]
    kept = [c for c in docs.columns if c not in added]
    part = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BINS)).cast("int")
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null"))
    drawn = docs.select(*kept).withColumns({"_part": part, "_key": key})
    drawn = drawn.withColumn("size", word_count(F.col("text")))
    drawn = drawn.withColumn("_length", F.floor(F.log2(F.col("size") + 1)).cast("int"))

    cells = drawn.groupBy("_key", "source", "_length", "_part").agg(F.sum("size").alias("words")).checkpoint()
    sources = cells.groupBy("_key", "source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sources, weights, share, max_repeats).drop("source")
    lengths = cells.groupBy("_key", "_length").agg(F.sum("words").alias("words")).join(targets, "_key")
    odds = inclusion(lengths, length_power, max_repeats).checkpoint()

    ranked = cells.join(odds.drop("words"), ["_key", "_length"]).withColumn("_rank", _rank(F.col("_part"), F.col("chance")))
    in_order = F.array_sort(F.collect_list(F.when(F.col("_rank").isNotNull(), F.struct("_rank", "_length", "_part", "words"))))
    certain = odds.groupBy("_key").agg((F.first("target") - F.sum(F.col("whole") * F.col("words"))).alias("_sampled"))
    edges = ranked.groupBy("_key").agg(in_order.alias("_cells")).join(certain, "_key")
    edges = edges.select("_key", _edges(F.col("_cells"), F.col("_sampled")).alias("_edges"))
    cuts = odds.drop("words").join(edges, "_key").checkpoint()
    volume = cuts.agg(F.sum(F.octet_length("_key") + 24 * F.size("_edges") + 64)).first()[0] or 0
    placed = drawn.join(F.broadcast(cuts) if volume <= BROADCAST_BYTES else cuts, ["_key", "_length"])
    own = F.struct(_rank(F.col("_part"), F.col("chance")).alias("_rank"), "_length", "_part")
    sampled = (F.col("chance") > 0) & (F.size(F.filter("_edges", lambda edge: edge <= own)) % 2 == 1)
    return placed.withColumn("copies", (F.col("whole") + sampled.cast("int")).cast("int")).select(*kept, *added)


def _edges(cells: Column, words: Column) -> Column:
    """Where taking starts, stops, starts again and so on, if every cell that still fits is taken.

    Cells without words go with those before them.
    """
    none = F.array().cast("array<struct<_rank: double, _length: int, _part: int>>")
    start = F.struct(words.cast("double").alias("left"), F.lit(False).alias("on"), none.alias("edges"))

    def step(so_far: Column, cell: Column) -> Column:
        left, on, edges = so_far["left"], so_far["on"], so_far["edges"]
        fits = F.when(cell["words"] == 0, on).otherwise(cell["words"] <= left)
        place = F.struct(cell["_rank"].alias("_rank"), cell["_length"].alias("_length"), cell["_part"].alias("_part"))
        return F.struct(
            F.when(fits, left - cell["words"]).otherwise(left).alias("left"),
            fits.alias("on"),
            F.when(fits != on, F.concat(edges, F.array(place))).otherwise(edges).alias("edges"),
        )

    return F.aggregate(cells, start, step, lambda end: end["edges"])
