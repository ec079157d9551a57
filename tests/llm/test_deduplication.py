"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from basketworks.llm import simhash
from basketworks.llm.components import connected_components
from basketworks.llm.substring_dedup import WINDOW, _Words, remove_repeats


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], radius: int) -> dict[int, int]:
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= radius:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_equal_brute_force(docs, rows):
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    assert {d: f for d, (f, _) in got.items()} == prints
    assert {d: c for d, (_, c) in got.items()} == plain_components(prints, 4)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 5])
def test_bit_planes_find_exactly_the_near_pairs(radius):
    rng = random.Random(radius)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(260):
        value = rng.choice(values)
        for bit in rng.sample(range(64), rng.randint(0, 7)):
            value ^= 1 << bit
        values.append(value)
    cuts = [0, 1, 3, 70, 201, len(values)]
    ends = np.concatenate([[b] * (b - a) for a, b in zip(cuts, cuts[1:])])
    found = {(int(i), int(j)) for a, b in simhash.near_rows(np.array(values, np.uint64), ends, radius) for i, j in zip(a, b)}
    expected = {(i, j) for i in range(len(values)) for j in range(i + 1, ends[i]) if (values[i] ^ values[j]).bit_count() <= radius}
    assert found == expected


def test_large_files_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    rng = random.Random(1)
    base = rng.getrandbits(62)
    prints = {i: base ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) for i in range(60)}
    prints = {n: f for f, n in {f: n for n, f in prints.items()}.items()}
    links = simhash.linked_fingerprints(spark.createDataFrame([(f, n) for n, f in prints.items()], "fingerprint bigint, node bigint"), 4)
    groups = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert groups == plain_components(prints, 4)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 199), (199, 200)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 199: 199, 200: 199}


def test_words_are_split_and_joined_as_bytes_are():
    texts = ["ab", "ab c", "", " \t", "c\nab  É日本\x0b", "x" * 64, "x" * 65 + " " + "x" * 66, "\0 \0\0 a\0", "x" * 65, "ab"]
    table = pa.table({"_id": range(len(texts)), "_tie": [0] * len(texts), "_text": texts})
    expected = [t.encode().split() for t in texts]
    for rows, plain in ((table, expected), (table.slice(2, 5), expected[2:7]), (table.slice(2, 2), [[], []]), (table.slice(0, 0), [])):
        words = _Words(rows)
        flat = [w for doc in plain for w in doc]
        assert words.sizes.tolist() == list(map(len, plain)) and len(flat) == len(words.hashes)
        assert len({*zip(flat, words.hashes.tolist())}) == len({*flat}) == len({*words.hashes.tolist()})
        for stays in (np.ones(len(flat), bool), np.arange(len(flat)) % 2 == 1, np.zeros(len(flat), bool)):
            left = iter(stays)
            assert words.joined(stays).to_pylist() == [b" ".join([w for w in doc if next(left)]).decode() for doc in plain]


def plain_removal(rows: list[tuple]) -> dict[int, tuple[int, str]]:
    seen, out = set(), {}
    for doc_id, text in sorted((r[0], r[1]) for r in rows):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i : i + WINDOW])
            if window in seen:
                gone.update(range(i, i + WINDOW))
            seen.add(window)
        out[doc_id] = len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    return out


def test_repeats_equal_brute_force(docs, rows):
    for batch_bytes in (2_000, 1 << 24):
        got = remove_repeats(docs, batch_bytes).collect()
        assert {r["doc_id"]: (r["n_removed"], r["kept_text"]) for r in got} == plain_removal([(a, b or "") for a, b, *_ in rows])
        assert {r["doc_id"]: (r["text"], r["lang"], r["source"]) for r in got} == {r[0]: r[1:] for r in rows}


def test_short_period_repeats(spark):
    rows = [(1, "x y " * 30), (2, "x " * 21), (3, "y x " * 10), (4, " ".join(map(str, range(19)))), (5, " ".join(map(str, range(19))))]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: (r["n_removed"], r["kept_text"]) for r in got} == plain_removal(rows)


def test_odd_tables(odd_docs, no_docs):
    near = simhash.near_duplicates(odd_docs).collect()
    assert len(near) == 5 and {r["component_id"] for r in near if r["fingerprint"]} == {1}
    cleaned = remove_repeats(odd_docs)
    assert cleaned.count() == 5 and cleaned.columns.count("kept_text") == 1
    assert cleaned.where("lang = 'en' AND score = 'clash'").count() == 3
    assert simhash.near_duplicates(no_docs).count() == 0 and remove_repeats(no_docs).count() == 0


@pytest.mark.parametrize("at_once", [1, 5, 1_000])
def test_tiles_are_never_broken(at_once):
    tiles = sorted(random.Random(4).choices(range(-9, 9), k=200))
    table = pa.table({"tile": pa.array(tiles, pa.int64()), "at": range(200)})
    parts = list(simhash._whole_tiles(iter(table.to_batches(max_chunksize=7)), at_once))
    assert pa.concat_tables(parts).equals(table)
    seen = [set(p["tile"].to_pylist()) for p in parts]
    assert sum(map(len, seen)) == len(set(tiles))
