"""Removing passages that earlier documents hold. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from calibra.llm import passages

SPACED = r"[^\x20\x09-\x0D]+"
LAST = float("inf")


def plain(rows: list[tuple[int | None, str | None]], window: int) -> list[tuple]:
    """The same by comparing every window with all others."""
    first: dict[tuple[str, ...], float] = {}
    words = [re.findall(SPACED, text or "") for _, text in rows]
    for (key, _), body in zip(rows, words, strict=True):
        for i in range(len(body) - window + 1):
            run = tuple(body[i : i + window])
            first[run] = min(first.get(run, LAST), LAST if key is None else key)
    out = []
    for (key, _), body in zip(rows, words, strict=True):
        gone = {
            i + k for i in range(len(body) - window + 1) for k in range(window)
            if first[tuple(body[i : i + window])] < (LAST if key is None else key)
        }
        kept = " ".join(x for i, x in enumerate(body) if i not in gone)
        out.append((key, len(body), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def made_rows(seed: int, window: int) -> list[tuple[int | None, str | None]]:
    """Documents that quote, copy and edit each other, with odd rows and repeated keys."""
    pick = random.Random(seed)
    words = ["river", "Stone", "née", "of", "the", "12", "straße", "x-y"]
    prose = lambda n: [pick.choice(words) + str(pick.randrange(40)) for _ in range(n)]
    quotes = [prose(pick.randrange(window - 2, 3 * window)) for _ in range(4)]
    rows: list[tuple[int | None, str | None]] = [(0, None), (1, ""), (2, " \n\t"), (None, None), (3, "one")]
    for key in range(10, 60):
        body = prose(pick.randrange(2 * window))
        for _ in range(pick.randrange(3)):
            body += pick.choice(quotes) + prose(pick.randrange(6))
        if rows[-1][1] and pick.random() < 0.3:
            body = re.findall(SPACED, rows[-1][1])
            if body and pick.random() < 0.6:
                body[pick.randrange(len(body))] = "edited"
        rows.append((key, pick.choice(" \n").join(body)))
    rows += [rows[20], (rows[20][0], rows[30][1]), (None, rows[25][1]), (None, rows[25][1]), (70, "same word " * 4 * window)]
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("period", sorted(passages.COVERS))
def test_covers_hold_every_difference(period):
    cover = passages.COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [3, 10, 50])
def test_removed_words_match_a_plain_search(spark, window):
    rows = made_rows(window, window)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = passages.remove_earlier_passages(docs, window=window, keep=["doc_id"])
    got = [(r.document.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found.collect()]
    assert sorted(got, key=str) == plain(rows, window)
    assert sum(r[2] for r in got) > 0


def test_clashing_columns_and_empty_tables(spark):
    schema = "doc_id bigint, text string, doc string, version int, place int, spans string, kept int"
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, text, "a", 1, 2, "s", 3), (2, text + " end", "b", 1, 2, None, 3)], schema)
    got = {r.document.doc_id: r for r in passages.remove_earlier_passages(docs).collect()}
    assert (got[1].n_removed, got[2].n_removed, got[2].kept, got[2].document.kept) == (0, 60, "end", 3)
    assert [tuple(s) for s in got[2].removed] == [(0, 60)]
    assert passages.remove_earlier_passages(docs.where("false")).count() == 0


def test_job_over_a_folder(spark, tmp_path):
    rows = made_rows(7, 50)
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = passages.earlier_passages(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == plain(rows, 50)
