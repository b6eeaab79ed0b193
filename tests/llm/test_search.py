"""Ranked search against a plain count of words. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from calibra.llm import search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return re.findall(TERM, (text or "").translate(LOWER))


def plain(docs: list[tuple], items: list[tuple], top: int = 10) -> set[tuple]:
    bags = [(key, Counter(terms(text))) for key, text in docs]
    n_docs = sum(bool(b) for _, b in bags)
    n_words = sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    rows = set()
    for item, query in wanted.items():
        scored = []
        for key, bag in bags:
            m = 10 + 90 * bag.total() * n_docs // max(1, n_words)
            parts = [
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                for t in query if bag[t]
            ]
            if sum(parts) > 0:
                scored.append((-sum(parts), math.inf if key is None else key))
        for rank, (score, key) in enumerate(sorted(scored)[:top], 1):
            rows.add((item, rank, None if key == math.inf else key, -score))
    return rows


def made_tables(seed: int, n: int = 300) -> tuple[list[tuple], list[tuple]]:
    pick = random.Random(seed)
    words = [f"{x}{i}" for i in range(12) for x in ("River", "née", "stone", "ß")]
    prose = lambda k: "".join(pick.choice(words) + pick.choice([" ", "-", "_ ", "\n"]) for _ in range(k))
    docs = [(i, prose(min(400, int(pick.expovariate(0.05))))) for i in range(n)]
    # many documents with equal words in another order, repeated rows and odd texts
    docs += [(n + i, " ".join(pick.sample(docs[7][1].split(), len(docs[7][1].split())))) for i in range(30)]
    docs += [docs[3], docs[3], (None, docs[5][1]), (None, "river1"), (9000, None), (9001, "--- ..."), (9002, "x " * 50_000)]
    pick.shuffle(docs)
    items = [(f"q{i}", prose(pick.randrange(1, 9))) for i in range(20)]
    items += [("q0", "River1 extra"), ("none", None), ("blank", " ?"), ("absent", "unheard"), (None, "stone1"), ("same", docs[7][1])]
    return docs, items


def frames(spark, docs, items):
    return (
        spark.createDataFrame(docs, "doc_id bigint, text string").repartition(4),
        spark.createDataFrame(items, "item_id string, text string"),
    )


def test_ranks_match_a_plain_search(spark, monkeypatch):
    docs, items = made_tables(1)
    d, i = frames(spark, docs, items)
    assert set(map(tuple, search.rank_documents(d, i).collect())) == plain(docs, items)
    monkeypatch.setattr(search, "QUERY_BYTES", 200)  # several blocks of queries
    monkeypatch.setattr(search, "CELLS", 1 << 9)
    assert set(map(tuple, search.rank_documents(d, i, top=3).collect())) == plain(docs, items, 3)


def test_equal_scores_rank_by_key(spark):
    docs = [(k, "one two" if k % 2 else "two one") for k in range(50, 0, -1)] + [(0, "other words")]
    got = search.rank_documents(*frames(spark, docs, [("a", "One")])).orderBy("rank").collect()
    assert [r.document for r in got] == list(range(1, 11))


def test_empty_tables_and_clashing_columns(spark):
    d, i = frames(spark, [(1, "word"), (2, "else")], [("a", "word")])
    odd = d.selectExpr("*", "'x' as document", "1 as n", "2 as bag", "3 as m")
    assert search.rank_documents(odd, i).select("item", "document").collect() == [("a", 1)]
    assert search.rank_documents(d.where("false"), i).count() == 0
    assert search.rank_documents(d, i.where("false")).count() == 0


def test_job_over_a_folder(spark, tmp_path):
    docs, items = made_tables(2, 60)
    d, i = frames(spark, docs, items)
    d.write.parquet(f"{tmp_path}/documents.parquet")
    i.write.parquet(f"{tmp_path}/benchmark.parquet")
    got = search.ranked_documents(spark, str(tmp_path))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert set(map(tuple, got.collect())) == plain(docs, items)
