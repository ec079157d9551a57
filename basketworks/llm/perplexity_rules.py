"""Quality rules: plain text statistics, and perplexity bands per language.

A modified Kneser-Ney model of letter n-grams is counted over the whole corpus and stored as
sorted arrays: for each order the n-grams that occur with their log-probabilities, and for each
context the weight of the next shorter one. Characters that the letter classes don't name have a
sorted array of their own. A document whose perplexity lies far above its
language's median is no prose, and one far below repeats itself.

The model is built twice. Documents outside a narrow band of the first model are left out of the
second, so that junk, of which there may be a lot, doesn't teach the model that it is normal.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.llm.ngrams import (
    CLASSES,
    ORDER,
    ROWS_AT_ONCE,
    SPELT,
    character_probabilities,
    count_grams,
    grams_and_characters,
    sums_by_text,
)
from basketworks.session import ensure_checkpoint_dir

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
TRAINING_BAND = 4.0
BAND = 8.0
#: A band is never narrower than this share of the median, however alike the documents are.
LEAST_SPREAD = 0.005


def discounts(count_of_counts: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes from n-grams seen 0, 1, 2 and 3 or more times.

    ``count_of_counts`` says how many n-grams occur exactly once, twice, three and four times.
    """
    n1, n2, n3, n4 = (max(n, 1) for n in count_of_counts)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])


@dataclass(frozen=True)
class SortedModel:
    """Per order, longest last: n-grams in order, their log-probabilities, and context weights.

    Then the codes of characters in order, and their log-probabilities within their classes.
    """

    keys: list[np.ndarray]
    log_probabilities: list[np.ndarray]
    back_off: list[np.ndarray]
    characters: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    of_characters: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        """Of the last letter of each n-gram, given those before it."""
        out, open_ = np.zeros(len(codes)), np.arange(len(codes))
        for order in range(len(self.keys), 0, -1):
            gram = codes[open_] & np.uint32(CLASSES**order - 1)
            keys = self.keys[order - 1]
            at = np.minimum(np.searchsorted(keys, gram), max(len(keys) - 1, 0))
            hit = keys[at] == gram if len(keys) else np.zeros(len(gram), bool)
            out[open_[hit]] += self.log_probabilities[order - 1][at[hit]]
            out[open_[~hit]] += self.back_off[order - 1][gram[~hit] >> np.uint32(5)]
            open_ = open_[~hit]
        out[open_] -= np.log(CLASSES)
        return out


def build_model(gram: np.ndarray, count: np.ndarray) -> SortedModel:
    """Interpolated modified Kneser-Ney from the counts of the longest n-grams.

    A shorter n-gram counts once for every letter that occurs before it.
    """
    dense = np.zeros((CLASSES,) * ORDER)
    dense.reshape(-1)[gram] = count
    levels = [dense]
    for _ in range(ORDER - 1):
        levels.insert(0, (levels[0] > 0).sum(axis=0).astype(float))
    keys, logs, weights, lower = [], [], [], np.full((), 1 / CLASSES)
    for counts in levels:
        less = discounts([int((counts == i).sum()) for i in (1, 2, 3, 4)])[np.minimum(counts, 3).astype(int)]
        total = counts.sum(axis=-1, keepdims=True)
        weight = np.where(total > 0, less.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1.0)
        lower = (counts - less) / np.maximum(total, 1) + weight * lower
        seen = np.flatnonzero(counts)
        keys.append(seen.astype(np.uint32))
        logs.append(np.log(lower.reshape(-1)[seen]).astype(np.float32))
        weights.append(np.log(np.maximum(weight.reshape(-1), 1e-12)).astype(np.float32))
    return SortedModel(keys, logs, weights)


def train(docs: DataFrame) -> SortedModel:
    """A model of all texts of ``docs``, which can score these texts."""
    ensure_checkpoint_dir(docs.sparkSession)
    counts = count_grams(docs).checkpoint()
    return model_of(counts, counts)


def model_of(counts: DataFrame, occurring: DataFrame) -> SortedModel:
    """A model learned from ``counts`` for texts with the characters of ``occurring``.

    At most 32**4 counts reach Spark's driver, and one for each pair of neighbouring characters in use.
    """
    sequences = counts.where(F.col("gram") < SPELT).toArrow()
    characters = character_probabilities(counts, occurring).toArrow().sort_by("gram")
    model = build_model(sequences["gram"].to_numpy(), sequences["n"].to_numpy())
    return replace(model, characters=characters["gram"].to_numpy(), of_characters=np.log(characters["p"].to_numpy()))


def log_perplexity(text: Column, model: SortedModel) -> Column:
    """Mean negative log-probability of a text's letters; null for a text without any."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [_score(batch[i : i + ROWS_AT_ONCE].tolist(), model) for i in range(0, len(batch), ROWS_AT_ONCE)]
            yield pd.Series(np.concatenate([*parts, np.zeros(0)]))

    return F.nanvl(score(F.coalesce(text, F.lit(""))), F.lit(None).cast("double"))


def _score(texts: list[str], model: SortedModel) -> np.ndarray:
    codes, ends, characters, text = grams_and_characters(texts)
    letters = np.diff(np.r_[0, ends])
    # Texts repeat their sequences a lot, so each is looked up once.
    seen = np.flatnonzero(np.bincount(codes, minlength=CLASSES**ORDER))
    log_p = np.zeros(CLASSES**ORDER)
    log_p[seen] = model.log_probability(seen.astype(np.uint32))
    distinct, number = np.unique(characters, return_inverse=True)
    own = model.of_characters[np.searchsorted(model.characters, distinct)][number]
    total = sums_by_text(log_p[codes], ends) + np.bincount(text, own, minlength=len(texts))
    return np.where(letters > 0, -total / np.maximum(letters, 1), np.nan)


def statistics_of(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of one text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(triples)) < len(triples):
        count, covered = Counter(triples), -1
        for i, triple in enumerate(triples):
            if count[triple] > 1:
                repeated += i + 2 - max(covered, i - 1)
                covered = i + 2
    chars = len(text) - sum(text.count(c) for c in " \t\n\v\f\r")
    return len(words), chars, sum(text.count(c) for c in SYMBOLS), len(lines) - len(set(lines)), repeated


def bands(scored: DataFrame, width: float) -> DataFrame:
    """(lang, low, high): the median of log_perplexity, give or take ``width`` robust deviations."""
    middle = scored.groupBy(F.col("lang").alias("_lang")).agg(F.percentile_approx("log_perplexity", 0.5).alias("middle"))
    off = scored.join(middle, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "lang", "middle", F.abs(F.col("log_perplexity") - F.col("middle")).alias("off")
    )
    spread = F.greatest(1.4826 * F.percentile_approx("off", 0.5), F.col("middle") * LEAST_SPREAD) * width
    return off.groupBy("lang", "middle").agg(spread.alias("spread")).select(
        "lang", (F.col("middle") - F.col("spread")).alias("low"), (F.col("middle") + F.col("spread")).alias("high")
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document with its statistics, log_perplexity, band, base_failed and kept.

    Too few words or too many repeated ones fail a document outright. Others are kept if their
    perplexity lies within the band of their language; null is a language of its own. Null texts
    have no words. Other columns are ignored, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", "lang", "text")
    counts = count_grams(rows).checkpoint()
    first = model_of(counts, counts)
    scored = rows.select("lang", log_perplexity(F.col("text"), first).alias("log_perplexity")).checkpoint()
    limits = {r["lang"]: (r["low"], r["high"]) for r in bands(scored, TRAINING_BAND).collect() if r["low"] is not None}
    normal = rows.where(_within(F.col("lang"), log_perplexity(F.col("text"), first), limits))
    model = model_of(count_grams(normal).checkpoint(), counts)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(i, ROWS_AT_ONCE)
                texts = part["text"].to_pylist()
                numbers = np.array([statistics_of(t) for t in texts], np.int64).reshape(-1, len(names))
                score = _score(texts, model)
                columns = [part["doc_id"], part["lang"], *map(pa.array, numbers.T.copy()), pa.array(score, mask=np.isnan(score))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", *names, "log_perplexity"])

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = ", ".join(["doc_id bigint, lang string", *(f"{n} bigint" for n in names), "log_perplexity double"])
    typed = rows.select(F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), "text")
    measured = typed.mapInArrow(measure, schema).checkpoint()
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    band = bands(measured, BAND).withColumnRenamed("lang", "_lang")
    inside = F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(False))
    return (
        measured.join(band, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .drop("_lang")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & inside)
    )


def _within(lang: Column, value: Column, limits: dict[str | None, tuple[float, float]]) -> Column:
    inside = F.lit(False)
    for name, (low, high) in limits.items():
        inside = F.when(lang.eqNullSafe(F.lit(name)), value.between(low, high)).otherwise(inside)
    return inside
