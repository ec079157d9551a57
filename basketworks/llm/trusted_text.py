"""Quality classifier: how surprising a document is to a model of trusted text.

The model is an interpolated modified Kneser-Ney model of letter n-grams. Its probabilities are
worked out in Spark, order by order: the counts of all n-grams are joined with the totals of their
contexts and with the next shorter order, each join dealt by n-gram. Documents are scored by a join
too: each one's n-grams are counted, and every count meets the n-gram's probability.

A document is rejected if its perplexity lies outside the range that nearly all trusted documents
of its language keep to. A quarter of the trusted documents is kept from the model and gives the
outer quantiles, since a model finds the texts that it has learned from less surprising than
others. Quantiles far out rest on few documents, so the fewer there are, the more the range follows
the language's median and spread instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.llm.ngrams import CLASSES, ORDER, ROWS_AT_ONCE, SPELT, character_probabilities, count_grams, grams_and_characters
from basketworks.llm.perplexity_rules import LEAST_SPREAD, discounts
from basketworks.session import ensure_checkpoint_dir

QUANTILES = (0.0025, 0.9975)
#: How far the range reaches beyond the quantiles, as a share of their distance.
SLACK = 0.1
#: With so many documents, about ten beyond each quantile, these weigh as much as median and spread.
EVEN_AT = 4_000
#: How far from the median a range reaches that follows the spread, in robust deviations.
REACH = 8.0
#: The spread common to all languages counts like so many documents of each.
COMMON_SPREAD_AS = 10
#: Log-probabilities are added up as whole numbers of this size, so that their order doesn't matter.
UNIT = 1e-7


def probabilities(counts: DataFrame) -> DataFrame:
    """(gram, p) for every possible n-gram: P(last letter | letters before), interpolated."""
    spark = counts.sparkSession
    levels = [counts.where(F.col("gram") < CLASSES**ORDER).select("gram", F.col("n").cast("double").alias("n")).checkpoint()]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit(CLASSES**order - 1)).alias("gram")
        levels.insert(0, levels[0].select(shorter).groupBy("gram").agg(F.count(F.lit(1)).cast("double").alias("n")))
    lower = None
    for order, level in enumerate(levels, 1):
        seen = level.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first()
        less = F.element_at(F.array(*[F.lit(float(d)) for d in discounts(list(seen))]), F.least("n", F.lit(3)).cast("int") + 1)
        level = level.withColumn("less", less).withColumn("context", F.shiftright("gram", 5))
        contexts = level.groupBy("context").agg(F.sum("n").alias("total"), F.sum("less").alias("spare"))
        grid = spark.range(CLASSES**order).select(F.col("id").alias("gram"), F.shiftright("id", 5).alias("context"))
        grid = grid.join(level.drop("context"), "gram", "left").join(contexts, "context", "left")
        if lower is None:
            grid = grid.withColumn("p_lower", F.lit(1 / CLASSES))
        else:
            grid = grid.withColumn("suffix", F.col("gram").bitwiseAND(F.lit(CLASSES ** (order - 1) - 1)))
            grid = grid.join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("p_lower")), "suffix")
        own = F.coalesce(F.col("n") - F.col("less"), F.lit(0.0))
        p = F.when(F.col("total").isNull(), F.col("p_lower")).otherwise((own + F.col("spare") * F.col("p_lower")) / F.col("total"))
        lower = grid.select("gram", p.alias("p"))
    return lower


def grams_of_texts(docs: DataFrame) -> DataFrame:
    """(text_key, gram, n): how often each n-gram of :func:`count_grams` occurs in a row's text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(i, ROWS_AT_ONCE)
                codes, ends, characters, text = grams_and_characters(part["text"].to_pylist())
                owner = np.repeat(np.arange(part.num_rows), np.diff(np.r_[0, ends]))
                both = np.r_[owner << 48 | codes, text << 48 | characters]
                distinct, n = np.unique(both, return_counts=True)
                key = part["text_key"].to_numpy()[distinct >> 48]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(distinct & ((1 << 48) - 1)), pa.array(n)], ["text_key", "gram", "n"])

    return docs.select("text_key", "text").mapInArrow(count, "text_key bigint, gram bigint, n bigint")


def surprise(keyed: DataFrame, log_p: DataFrame) -> DataFrame:
    """(text_key, perplexity) of every text with letters, from (gram, log_p) in units of UNIT.

    Rows that repeat doc_id and text may share a key: perplexity is a mean, the same for all of them
    together. The probabilities are far fewer than the documents' n-grams and go to where these are.
    """
    met = grams_of_texts(keyed).join(F.broadcast(log_p), "gram")
    letters = F.sum(F.when(F.col("gram") < SPELT, F.col("n")))
    return met.groupBy("text_key").agg(F.exp(-F.sum(F.col("n") * F.col("log_p")) * UNIT / letters).alias("perplexity"))


def ranges(known: DataFrame, quantiles: tuple[float, float]) -> DataFrame:
    """(_lang, low, high) from trusted documents: lang, perplexity and _sets_range.

    A language whose trusted documents were all learned takes its range from these.
    """
    outer = F.percentile_approx(F.when(F.col("_sets_range"), F.col("perplexity")), list(quantiles), 100_000)
    unseen = F.percentile_approx(F.when(F.col("_sets_range"), F.col("perplexity")), 0.5, 100_000)
    middle = known.groupBy(F.col("lang").alias("_lang")).agg(
        F.coalesce(unseen, F.percentile_approx("perplexity", 0.5, 100_000)).alias("middle"), F.count_if("_sets_range").alias("n"), outer.alias("outer")
    )
    off = known.join(middle, F.col("lang").eqNullSafe(F.col("_lang"))).where("_sets_range OR n = 0").withColumn("off", F.abs(F.col("perplexity") / F.col("middle") - 1))
    deviation = 1.4826 * F.percentile_approx("off", 0.5, 100_000)
    own = off.groupBy("_lang", "middle", "n", "outer").agg(deviation.alias("own"), F.count("off").alias("docs"))
    spread = (F.col("docs") * F.col("own") + COMMON_SPREAD_AS * off.agg(deviation).scalar()) / (F.col("docs") + COMMON_SPREAD_AS)
    reach = REACH * F.greatest(spread, F.lit(LEAST_SPREAD)) * F.col("middle")
    slack = F.coalesce((F.col("outer")[1] - F.col("outer")[0]) * SLACK, F.lit(0.0))
    weight = F.col("n") / (F.col("n") + EVEN_AT)
    low = weight * F.coalesce(F.col("outer")[0] - slack, F.lit(0.0)) + (1 - weight) * (F.col("middle") - reach)
    high = weight * F.coalesce(F.col("outer")[1] + slack, F.lit(0.0)) + (1 - weight) * (F.col("middle") + reach)
    return own.select("_lang", low.alias("low"), high.alias("high"))


def classify_quality(docs: DataFrame, trusted: DataFrame, quantiles: tuple[float, float] = QUANTILES) -> DataFrame:
    """One row per document: doc_id, lang, trusted, perplexity, low, high and kept.

    ``trusted`` lists the doc_ids of trusted documents. Only a language without any is held to a
    range that spans those of all others. A document without letters is not kept. Other columns are
    ignored. Without trusted documents everything that has letters is kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marks = trusted.select("doc_id", (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("_sets_range"))
    marks = marks.where("doc_id IS NOT NULL").distinct()
    learned = marks.where("NOT _sets_range")
    # Always a merge join: the list of trusted documents grows with the corpus.
    learnt_from = docs.select("doc_id", "text").join(learned.hint("merge"), "doc_id", "left_semi")
    counts, occurring = count_grams(learnt_from).checkpoint(), count_grams(docs).checkpoint()
    model = probabilities(counts).join(occurring.select("gram"), "gram").union(character_probabilities(counts, occurring))
    log_p = model.select("gram", F.round(F.log("p") / UNIT).cast("bigint").alias("log_p")).checkpoint()
    keyed = docs.select("doc_id", "lang", "text", F.xxhash64("doc_id", "text").alias("text_key"))
    scored = keyed.drop("text").join(surprise(keyed, log_p), "text_key", "left").select("doc_id", "lang", "perplexity").checkpoint()
    scored = scored.join(marks, "doc_id", "left")
    by_lang = ranges(scored.where("_sets_range IS NOT NULL AND perplexity IS NOT NULL"), quantiles).checkpoint()
    return (
        scored.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .withColumn("trusted", F.col("_sets_range").isNotNull())
        .withColumns({"low": F.coalesce("low", by_lang.agg(F.min("low")).scalar()), "high": F.coalesce("high", by_lang.agg(F.max("high")).scalar())})
        .withColumn("kept", F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity").between(F.col("low"), F.col("high")), F.lit(True)))
        .select("doc_id", "lang", "trusted", "perplexity", "low", "high", "kept")
    )
