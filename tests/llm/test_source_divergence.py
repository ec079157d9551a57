"""Term counts and source distances against a plain version."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from basketworks.llm import queries, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}
WORDS = "a ab abcdefg abcdefgh abcdefghi abcdefghijklmn abcdefghijklmno Abcdefghijklmnop été Été 日本語の長い言葉 don't x1y naïve".split()


def terms_of(text: str | None) -> list[str]:
    return [t.translate(UPPER) for t in TERM.findall(text or "")]


def made_up_docs(n: int, seed: int = 4) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = rng.choices(WORDS, [rng.random() if i % 3 else 1 for _ in WORDS], k=rng.randint(0, 40))
        rows.append((i, rng.choice([" ", ", ", "\n", "--"]).join(words), rng.choice(["en", "de", None]), rng.choice(["s", "t", "É", None])))
    return rows + [(n, None, "fr", "s"), (n + 1, "", "fr", "t"), (n + 2, "only here", "xx", "s")]


def plain_audit(rows: list[tuple], min_docs: int) -> list[tuple]:
    count, docs, groups = defaultdict(Counter), Counter(), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        count[lang, source].update(terms_of(text))
        docs.update({(lang, t) for t in terms_of(text)})
    out = []
    for lang, sources in groups.items():
        kept = [t for (l, t), n in docs.items() if l == lang and n >= min_docs]

        def share(counts: Counter) -> dict[str, int]:
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: share(count[lang, s]) for s in sources}
        q = share(sum((count[lang, s] for s in sources), Counter()))
        far = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(-sum(far(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-far(p[s][t], q[t]), t.encode(), t) for t in kept if count[lang, s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, s, part, item, -value, i) for i, (value, _, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("group_terms, slice_bytes", [(3, 200), (20_000, 8 << 20)])
def test_equals_plain_version(spark, monkeypatch, group_terms, slice_bytes):
    monkeypatch.setattr(source_divergence, "GROUP_TERMS", group_terms)
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(source_divergence, "CELLS_AT_ONCE", 20)
    rows = made_up_docs(150)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").repartition(3)
    got = source_divergence.audit_sources(docs).select("lang", "source", "part", "item", "value", "rank").collect()
    assert sorted(map(tuple, got)) == plain_audit(rows, 10)


def test_pointers_sort_by_whole_terms():
    rng = random.Random(9)
    texts = ["".join(rng.choice("abé ") for _ in range(rng.randint(0, 60))) for _ in range(80)] + ["a" * n + " " for n in range(1, 40)]
    letters, start, length, row = source_divergence.term_pointers(pa.array(["skipped"] + texts)[1:])
    order, new = source_divergence.sort_pointers(letters, start, length)
    spelled = [bytes(letters[start[i] : start[i] + length[i]]) for i in order]
    assert spelled == sorted(t.encode() for text in texts for t in terms_of(text))
    assert [bool(n) for n in new] == [i == 0 or a != spelled[i - 1] for i, a in enumerate(spelled)]
    assert [texts[r].encode().find(s) >= 0 for r, s in zip(row[order], spelled)].count(False) == 0


def test_shares_of_very_large_counts_are_exact():
    count, total, terms = 3 * 10**14 + 7, 10**15 + 3, 10**6
    assert source_divergence.shares(*[source_divergence.np.array([x]) for x in (count, total)], terms)[0] == 1 + 10**9 * (count + 2) // (total + 2 * terms)


def test_odd_tables(spark, odd_docs, no_docs, tmp_path):
    assert source_divergence.audit_sources(no_docs).count() == 0
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.source_divergence(spark, str(tmp_path))
    assert result.columns == ["lang", "source", "part", "item", "value", "rank"] and result.count() == 0
