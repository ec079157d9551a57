"""How the sources of each language differ in their use of words.

Terms are counted where the text lies: a task keeps, for every term, a pointer to its first byte in
the Arrow buffer, and sorts the pointers by what they point to, seven bytes at a time. Only runs
that are still equal and go on are sorted further. Rows are arranged by language and source
before, so that each run of equal terms falls into one piece per source, whose length is the
source's count and whose different rows are the term's documents.

From the counts every source gets a share for each term that its language keeps. Two sources are
as far apart as the chi-square distance of their shares, and the terms that stand out most in a
source are listed for it. Shares are whole numbers (billionths), so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketworks.session import stored

SLICE_BYTES = 8 << 20
STEP = 7
MIN_DOCS = 10
TOP_TERMS = 10
UNIT = 10**9
#: Terms of one language that are compared in one group.
GROUP_TERMS = 20_000
CELLS_AT_ONCE = 1 << 20

#: What each byte of UTF-8 text counts as: letters (all non-ASCII bytes included) in lower case, anything else 0.
LETTER = np.arange(256, dtype=np.uint8)
LETTER[[b for b in range(128) if not chr(b).isalpha()]] = 0
LETTER[ord("A") : ord("Z") + 1] += 32


def term_pointers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' letters with eight bytes of padding, and each term's start, length and row."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    letters = np.zeros(int(bounds[-1] - bounds[0]) + 8, np.uint8)
    if data is not None:
        letters[:-8] = LETTER[np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]]
    bounds = bounds - bounds[0]
    inside = letters != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[bounds[:-1]] = inside[bounds[:-1]]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    start = np.flatnonzero(begins)
    return letters, start, np.flatnonzero(ends) + 1 - start, np.searchsorted(bounds, start, side="right") - 1


def sort_pointers(letters: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the terms, equal ones as they stood, and a mark where a new term begins."""
    words = np.ndarray((len(letters) - 7,), ">u8", letters, 0, (1,))

    def key(at: np.ndarray, depth: int) -> np.ndarray:
        """Seven bytes from ``depth`` on, and in the eighth whether the term goes on."""
        left = length[at] - depth
        unused = (8 - np.minimum(left, STEP)).astype(np.uint64) * np.uint64(8)
        return words[start[at] + depth].astype(np.uint64) >> unused << unused | (left > STEP).astype(np.uint64)

    keys = key(np.arange(len(start)), 0)
    order = np.argsort(keys, kind="stable")
    new = np.r_[True, np.diff(keys[order]) != 0][: len(order)]
    depth = STEP
    longer = np.flatnonzero(length[order] > depth)
    while len(longer):
        run, keys = np.cumsum(new)[longer], key(order[longer], depth)
        again = np.lexsort((keys, run))
        order[longer], keys = order[longer][again], keys[again]
        new[longer] |= np.r_[True, (run[1:] != run[:-1]) | (keys[1:] != keys[:-1])]
        depth += STEP
        longer = longer[length[order[longer]] > depth]
    return order, new


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term, and documents that hold it.

    ``docs`` has lang, source and text. A term is a run of letters and non-ASCII characters, A-Z
    lower-cased. Null counts as empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(size) // SLICE_BYTES, prepend=0)) if len(size) else []
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if b > a:
                    yield _count(pa.table(batch.slice(a, b - a)))

    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    parts = rows.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _count(table: pa.Table) -> pa.RecordBatch:
    table = table.sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
    lang, source = (table[c].combine_chunks().dictionary_encode() for c in ("lang", "source"))
    owner = lang.indices.to_numpy().astype(np.int64) * len(table) + source.indices.to_numpy()
    letters, start, length, row = term_pointers(table["text"].combine_chunks())
    order, new = sort_pointers(letters, start, length)
    row = row[order]
    piece = np.flatnonzero(new | np.r_[True, owner[row[1:]] != owner[row[:-1]]][: len(row)])
    other_doc = new | np.r_[True, row[1:] != row[:-1]][: len(row)]
    n = np.diff(np.r_[piece, len(row)])
    docs = np.add.reduceat(other_doc.astype(np.int64), piece) if len(piece) else n
    start, length = start[order[piece]], length[order[piece]]
    ends = np.r_[0, np.cumsum(length)].astype(np.int64)
    spelled = letters[np.repeat(start - ends[:-1], length) + np.arange(ends[-1])]
    term = pa.LargeStringArray.from_buffers(len(piece), pa.py_buffer(ends), pa.py_buffer(spelled)).cast(pa.string())
    at = pa.array(row[piece])
    columns = [table["lang"].combine_chunks().take(at), table["source"].combine_chunks().take(at), term, pa.array(n), pa.array(docs)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def shares(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 2) / (total + 2 * terms)), three digits at a time, so that nothing overflows."""
    rest, whole, out = count + 2, total + 2 * terms, np.zeros(np.broadcast(count, total).shape, np.int64)
    for _ in range(3):
        rest = rest * 1_000
        out = out * 1_000 + rest // whole
        rest = rest % whole
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(key: tuple, terms: pa.Table, groups: pa.Table) -> pa.Table:
    """One group of a language's terms: distances of its sources over them, and each one's foremost terms."""
    lang = key[0].as_py()
    terms, groups = terms.sort_by("term"), groups.sort_by("source")
    source, total = groups["source"].to_pylist(), groups["total"].to_numpy()
    n_terms, lang_total = groups["terms"][0].as_py(), groups["lang_total"][0].as_py()
    place = {s: i for i, s in enumerate(source)}
    apart = np.zeros((len(source), len(source)), np.int64)
    out: list[tuple[str, str, str, int]] = []
    foremost: list[list[tuple[int, str]]] = [[] for _ in source]
    step = max(1, CELLS_AT_ONCE // len(source))
    for a in range(0, terms.num_rows, step):
        part = terms.slice(a, step)
        uses = part["uses"].combine_chunks()
        row = np.repeat(np.arange(len(part)), pc.list_value_length(uses).to_numpy())
        column = np.array([place[s] for s in uses.flatten().field("source").to_pylist()], np.int64)
        count = np.zeros((len(part), len(source)), np.int64)
        count[row, column] = uses.flatten().field("n").to_numpy()
        p = shares(count, total[None, :], n_terms)
        for i in range(len(source)):
            apart[i] += distance(p[:, i, None], p).sum(axis=0)
        q = shares(part["n"].to_numpy(), np.int64(lang_total), n_terms)[:, None]
        value = np.where((count > 0) & (p > q), distance(p, q), -1)
        names = part["term"].to_pylist()
        for i in range(len(source)):
            best = np.argsort(-value[:, i], kind="stable")[:TOP_TERMS]
            foremost[i] = sorted(foremost[i] + [(-int(value[t, i]), names[t]) for t in best if value[t, i] >= 0])[:TOP_TERMS]
    for i, name in enumerate(source):
        out += [(name, "pair", other, int(apart[i, j])) for j, other in enumerate(source) if j != i]
        out += [(name, "term", term, -value) for value, term in foremost[i]]
    columns = list(zip(*out)) or [()] * 4
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64()]
    return pa.table([pa.array([lang] * len(out), pa.string()), *map(pa.array, columns, kinds)], ["lang", "source", "part", "item", "value"])


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` has the source's distance from each other source of its language, part ``term``
    the terms that it uses more than its language does, the ten most distant ones. Rank 1 is the
    largest value, and equal values are ranked by item. Terms in fewer than ``min_docs`` documents of
    the language are left out. Null lang, source and text count as empty; a language of one source
    has no pairs. Repeated rows each count, and other columns are ignored.
    """
    terms = count_terms(docs).groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses")
    )
    terms = stored(terms.where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    used = terms.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.source").agg(F.sum("use.n").alias("total"))
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = groups.join(used, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    pieces = F.greatest(F.ceil(F.col("terms") / GROUP_TERMS), F.lit(1)).cast("int")
    groups = groups.withColumn("piece", F.explode(F.sequence(F.lit(0), pieces - 1)))
    dealt = terms.join(langs.select("lang", pieces.alias("pieces")), "lang").withColumn("piece", F.pmod(F.xxhash64("term"), "pieces").cast("int"))
    compared = dealt.groupBy("lang", "piece").cogroup(groups.groupBy("lang", "piece")).applyInArrow(
        _compare, "lang string, source string, part string, item string, value bigint"
    )
    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    foremost = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked = summed.withColumn("rank", F.row_number().over(foremost))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
