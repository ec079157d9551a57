"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on toxic text. A window
that the toxic dictionary compresses to fewer bytes than the ordinary one is evidence, if the
difference reaches a margin. The margin, and the probability that goes with the number of such
windows in a document, are calibrated on the training rows.

A window is one word with a space on either side. A toxic document is mostly ordinary prose,
so a longer window drowns the few bytes that one offensive word saves. For the same reason the
toxic dictionary is trained on those passages of toxic rows that ordinary rows lack: words
which toxic rows use in many different contexts. Counting contexts instead of occurrences
keeps copies of one document from passing off its rare words as toxic.

Only the training sample reaches Spark's driver, and its size is a parameter. Scoring is one
pass over the texts without a shuffle.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDGE = " \t\r\n.,;:!?\"'()[]*$%&#|<>"
#: zstandard looks for no match in the last bytes of a frame, so every window ends in the same filler.
FILLER = b"\n" * 16
LEVEL = 19
#: A toxic passage occurs in this many contexts, and in one for every so many toxic rows.
MIN_CONTEXTS = 5
ROWS_PER_CONTEXT = 150
MIN_RATIO = 10
MARGINS = range(2, 7)
MOST_HITS = 4
MEMO = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries, the margin in bytes, and P(toxic) for 0, 1, 2, ... windows."""

    ordinary: bytes
    toxic: bytes
    margin: int
    chances: tuple[float, ...]

    def scorer(self) -> "_Scorer":
        return _Scorer(self)


class _Scorer:
    """Holds the compressors and remembers each distinct window's difference in bytes."""

    def __init__(self, model: ToxicityModel):
        options = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, write_content_size=0, write_checksum=0, write_dict_id=0
        )
        self.model = model
        self.shrink = [
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), compression_params=options).compress
            for d in (model.ordinary, model.toxic)
            if d
        ]
        self.gains: dict[str, int] = {}

    def gain(self, word: str) -> int:
        """Bytes that the toxic dictionary saves on this window."""
        if word not in self.gains:
            if len(self.gains) >= MEMO:
                self.gains.clear()
            window = f" {word.strip(EDGE)} ".encode("utf-8", "replace") + FILLER
            ordinary, toxic = (len(shrink(window)) for shrink in self.shrink)
            self.gains[word] = ordinary - toxic
        return self.gains[word]

    def hits(self, text: str | None, margin: int) -> int:
        gains, gain = self.gains, self.gain
        return sum((gains[w] if w in gains else gain(w)) >= margin for w in (text or "").lower().split())

    def score(self, text: str | None) -> float:
        """P(toxic) of a text; a text without words gets the chance of one without evidence."""
        if not self.shrink:
            return self.model.chances[0]
        return self.model.chances[min(self.hits(text, self.model.margin), len(self.model.chances) - 1)]


def _contexts(texts: Iterable[str]) -> dict[str, int]:
    """In how many different places, told apart by the words around, each word occurs."""
    seen: dict[str, set[int]] = defaultdict(set)
    for text in texts:
        words = text.lower().split()
        for before, word, after in zip(["", *words], words, [*words[1:], ""]):
            seen[word.strip(EDGE)].add(hash((before, after)))
    return {w: len(places) for w, places in seen.items() if w}


def _dictionary(windows: list[str], size: int, rng: random.Random) -> bytes:
    rng.shuffle(windows)
    samples = [" ".join(f" {w} " for w in windows[i : i + 4]).encode("utf-8", "replace") for i in range(0, len(windows), 4)]
    return zstandard.train_dictionary(size, samples, k=24, d=6).as_bytes()


def train_toxicity(toxic: list[str], ordinary: list[str], base_rate: float) -> ToxicityModel:
    """Fit on texts of both kinds. Without enough of either, every text scores the base rate."""
    unfit = ToxicityModel(b"", b"", 1, (min(base_rate, 0.29),))
    rng = random.Random(5)
    unseen_toxic, unseen_ordinary = toxic[::4], ordinary[::4]
    toxic, ordinary = ([t for i, t in enumerate(texts) if i % 4] for texts in (toxic, ordinary))
    bad, good = _contexts(toxic), _contexts(ordinary)
    scale = sum(good.values()) / max(1, sum(bad.values()))
    least = max(MIN_CONTEXTS, len(toxic) // ROWS_PER_CONTEXT)
    marked = sorted(
        w for w, n in bad.items() if len(w) > 2 and n >= least and n * scale >= MIN_RATIO * (good.get(w, 0) + 0.5)
    )
    common = sorted(w for w, n in good.items() if n >= 3 and w not in set(marked))
    if not marked or not common:
        return unfit
    often = [w for w in common for _ in range(min(good[w], 20))]
    try:
        dictionaries = (
            _dictionary(rng.sample(often, min(len(often), 200_000)), 32_768, rng),
            _dictionary(marked * max(50, 8_000 // len(marked)), max(2_048, 16 * sum(len(w) + 2 for w in marked)), rng),
        )
    except zstandard.ZstdError:
        return unfit
    best: tuple[float, ToxicityModel] | None = None
    scorer = ToxicityModel(*dictionaries, 1, (0.0,)).scorer()
    prior = base_rate * len(unseen_ordinary) / max(1e-9, (1 - base_rate) * len(unseen_toxic))
    for margin in MARGINS:
        counts = [[0.0, 0.0] for _ in range(MOST_HITS + 1)]
        for kind, texts in enumerate((unseen_ordinary, unseen_toxic)):
            for text in texts:
                counts[min(scorer.hits(text, margin), MOST_HITS)][kind] += prior if kind else 1.0
        chances, top = [], 0.0
        for good_n, bad_n in counts:
            top = max(top, (bad_n + 0.5 * base_rate) / (good_n + bad_n + 0.5))
            chances.append(top)
        fit = sum(g * math.log(1 - c) + b * math.log(c) for (g, b), c in zip(counts, chances))
        if best is None or fit > best[0]:
            best = fit, ToxicityModel(*dictionaries, margin, tuple(chances))
    return best[1]


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 3_000, held_out: Column | None = None) -> ToxicityModel:
    """Train on at most ``per_class`` labelled documents of each kind, chosen by a hash of doc_id.

    ``labels`` has doc_id and toxic (0 or 1; null rows are ignored). Rows for which
    ``held_out`` is true are never used.
    """
    usable = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    if held_out is not None:
        usable = usable.where(~held_out)
    totals = dict(usable.groupBy("toxic").count().collect())
    order = F.xxhash64(F.lit(11), "doc_id")
    sample = None
    for kind in (0, 1):
        part = usable.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(per_class)
        sample = part if sample is None else sample.unionByName(part)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where("text IS NOT NULL").orderBy("doc_id", "text").collect()
    texts = [[r["text"] for r in rows if r["toxic"] == kind] for kind in (0, 1)]
    return train_toxicity(texts[1], texts[0], totals.get(1, 0) / max(1, sum(totals.values())))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability, 0 to 1, that a text is toxic. Null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for batch in batches:
            yield pd.Series([scorer.score(t) for t in batch], dtype="float64")

    return score(F.coalesce(text, F.lit("")))
