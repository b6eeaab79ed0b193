"""Source audits against plain whole-number arithmetic. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from calibra.llm import divergence

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows: list[tuple], min_docs: int, top: int = 50) -> set[tuple]:
    groups: dict[tuple[str, str], Counter] = defaultdict(Counter)
    held: dict[str, Counter] = defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(TERM, (text or "").translate(LOWER))
        groups[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        sources = {s: c for (g, s), c in groups.items() if g == lang}

        def shares(counts: Counter) -> dict[str, int]:
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares(c) for s, c in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        for s, counts in sources.items():
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if counts[t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, x.decode(), -v, i) for i, (v, x) in enumerate(sorted(found), 1)}
    return out


def made_rows(seed: int, n: int) -> list[tuple]:
    pick = random.Random(seed)
    words = [f"{a}{b}" for a in ("river", "née", "Stone", "ß", "z") for b in "abcdefghijklmno"]
    rows = [(None, "en", "s1"), ("", None, None), ("12 34", "en", "silent"), ("once", "xx", "a"), ("twice", "xx", "b"), (None, "yy", "a")]
    for _ in range(n):
        lang, source = pick.choice(["en", "en", "de", None]), pick.choice(["s1", "s1", "s2", "ü", "", None])
        liked = words[len(str(source)) :: 3] if pick.random() < 0.5 else words
        rows.append(("".join(pick.choice(liked) + pick.choice([" ", "1", "_", "\n"]) for _ in range(pick.randrange(60))), lang, source))
    return rows + [("rivera " * 30_000, "en", "s2"), rows[20], rows[20]]


@pytest.mark.parametrize(("min_docs", "top"), [(3, 50), (20, 4), (1000, 5)])
def test_audit_matches_plain_arithmetic(spark, monkeypatch, min_docs, top):
    monkeypatch.setattr(divergence, "CELLS", 64)
    rows = made_rows(min_docs, 300)
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    odd = docs.selectExpr("*", "'x' as term", "1 as count", "2 as docs", "3 as value", "true as keeps")
    got = divergence.audit_sources(odd, min_docs=min_docs, top=top)
    assert set(map(tuple, got.collect())) == plain(rows, min_docs, top)


def test_shares_are_exact_for_large_counts(spark):
    count, total, kept = 7 * 10**12 + 1, 9 * 10**13, 10**7
    row = spark.range(1).selectExpr(f"{count}L as c", f"{total}L as n", f"{kept}L as v")
    got = row.select(divergence.share(*(divergence.F.col(x) for x in "cnv"))).first()[0]
    assert got == 1 + 10**9 * (count + 5) // (total + 5 * kept)


def test_job_over_a_folder(spark, tmp_path):
    rows = made_rows(9, 200)
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = divergence.source_divergence(spark, str(tmp_path))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert set(map(tuple, got.collect())) == plain(rows, 30)
    assert divergence.audit_sources(docs.where("false")).count() == 0
