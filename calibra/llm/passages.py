"""Removing passages that an earlier document already holds.

Only few places of a text are hashed: those whose word number lies in a difference cover of
a period. Any two numbers differ by a difference of two members of the cover, so two equal
passages, wherever they stand, both have a hashed place at the same distance from their
start. A short run of words from there on, the anchor, brings them together. The match is
then extended: anchors whose surroundings are equal as far as a window can reach settle all
windows around them at once, and only where a match ends are windows compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra.llm import words as w
from calibra.session import write_and_read
from calibra.sources.tables import load

#: Perfect difference covers: each number below the period is a difference of two members.
COVERS = {1: (0,), 7: (0, 1, 3), 13: (0, 1, 3, 9), 31: (0, 1, 3, 8, 12, 18)}
NO_KEY = (1 << 63) - 1
SPANS = "array<struct<start: bigint, stop: bigint>>"


def _period(window: int) -> int:
    """The longest period that leaves at least a third of the window to the anchor."""
    return max(p for p in COVERS if p == 1 or 3 * (window - p + 1) >= window)


def _word_hashes(texts: w.Texts) -> tuple[w.Words, np.ndarray]:
    words = w.find_words(texts, w.SPACED)
    return words, w.running_sums(w.span_hash(texts.rolling(), words.start, words.stop))


def _mark(window: int, period: int):
    """The anchors of each text: place, hash, and hash of all words that a window around it can reach."""
    length, reach = window - period + 1, period - 1
    chosen = np.zeros(period, bool)
    chosen[list(COVERS[period])] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in w.blocks(batch.column("text")):
                words, sums = _word_hashes(texts)
                text = words.text
                place = np.arange(len(text)) - words.first[text]
                size = words.counts[text]
                at = np.flatnonzero((size >= window) & chosen[place % period] & (place + length <= size))
                before = np.minimum(place[at], reach)
                after = np.minimum(size[at] - place[at], window)
                around = w.mix(w.span_hash(sums, at - before, at + after) ^ before.astype(np.uint64))
                anchor = w.span_hash(sums, at, at + length)
                owner = pa.array(row + text[at])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(owner), batch.column("version").take(owner), pa.array(place[at].astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64))],
                    ["doc", "version", "place", "anchor", "around"],
                )
                row += len(texts)

    return run


def _open_windows(window: int, period: int):
    """Hashes of the windows around anchors that have rivals and aren't settled by another anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, places = 0, batch.column("places").to_pylist()
            for texts in w.blocks(batch.column("text")):
                words, sums = _word_hashes(texts)
                starts, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for i, (first, n) in enumerate(zip(words.first[:-1].tolist(), words.counts.tolist(), strict=True)):
                    wanted = np.zeros(n - window + 1, bool)
                    for settled in (False, True):
                        for p in places[row + i]:
                            if p["settled"] == settled:
                                wanted[max(0, p["place"] - period + 1) : p["place"] + 1] = not settled
                    found = np.flatnonzero(wanted)
                    starts.append(first + found)
                    owners.append(np.full(len(found), i))
                start, owner = np.concatenate(starts), np.concatenate(owners)
                rows = pa.array(row + owner)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(rows), batch.column("version").take(rows),
                     pa.array((start - words.first[owner]).astype(np.int32)),
                     pa.array(w.span_hash(sums, start, start + window).view(np.int64))],
                    ["doc", "version", "place", "window"],
                )
                row += len(texts)

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the words of the spans out of each text."""
    for batch in batches:
        row, spans = 0, batch.column("spans").to_pylist()
        counts, removed, kept, runs = [], [], [], []
        for texts in w.blocks(batch.column("text")):
            words = w.find_words(texts, w.SPACED)
            data = texts.data.tobytes()
            for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                gone = np.zeros(b - a + 1, np.int64)
                for s in spans[row + i] or ():
                    gone[max(0, s["start"])] += 1
                    gone[min(b - a, s["stop"])] -= 1
                out = np.cumsum(gone[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], out, [False]]).astype(np.int8))).tolist()
                stay = a + np.flatnonzero(~out)
                pairs = zip(words.start[stay].tolist(), words.stop[stay].tolist(), strict=True)
                counts.append(b - a)
                removed.append(int(out.sum()))
                runs.append([{"start": x, "stop": y} for x, y in zip(edges[::2], edges[1::2], strict=True)])
                kept.append(b" ".join([data[x:y] for x, y in pairs]))
            row += len(texts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("document"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
             pa.array(kept, pa.binary()).cast(pa.string()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
            ["document", "n_words", "n_removed", "removed", "kept", "kept_sha256"],
        )


def remove_earlier_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50, keep: list[str] | None = None
) -> DataFrame:
    """(document, n_words, n_removed, removed, kept, kept_sha256) for each row of ``docs``.

    A word is removed if it stands in ``window`` consecutive words that also occur in a
    document with a smaller ``key``, an integer. So every passage stays in the first document
    that has it, with all its repeats there. ``document`` holds the columns ``keep`` (all by
    default), ``removed`` the spans in words, ``kept`` the other words joined by one space.
    Words end at white space. NULL counts as an empty text; shorter texts stay whole. Rows
    with one key never take anything from each other; rows without a key count as the last.
    """
    period = _period(window)
    body = F.coalesce(F.col(text), F.lit(""))
    # rows of one key are told apart by their text; equal ones are judged alike
    texts = docs.select(
        F.coalesce(F.col(key).cast("bigint"), F.lit(NO_KEY)).alias("doc"), F.hash(body).alias("version"),
        F.struct(*(keep or docs.columns)).alias("document"), body.alias("text"),
    )
    row = ["doc", "version"]
    marks = texts.select(*row, "text").mapInArrow(
        _mark(window, period), "doc bigint, version int, place int, anchor bigint, around bigint"
    )
    earlier, later = F.min("doc").alias("first"), F.max("doc").alias("last")
    shared = marks.groupBy("anchor").agg(earlier, later).where("first < last").select("anchor")
    near = write_and_read(marks.join(shared, "anchor"), "passage_anchors")

    alike = near.groupBy("anchor", "around").agg(earlier)
    rivals = alike.groupBy("anchor").agg((F.count("*") > 1).alias("open"))
    judged = near.join(alike.join(rivals, "anchor"), ["anchor", "around"]).withColumn("settled", F.col("first") < F.col("doc"))
    judged = write_and_read(judged.where("settled or open").select(*row, "place", "settled"), "passage_anchors")

    ends = judged.groupBy(*row).agg(F.collect_set(F.struct("place", "settled")).alias("places")).where(
        F.exists("places", lambda p: ~p["settled"])
    )
    windows = write_and_read(
        texts.join(ends, row).select(*row, "text", "places").dropDuplicates(row).mapInArrow(
            _open_windows(window, period), "doc bigint, version int, place int, window bigint"
        ), "passage_windows",
    )
    first_with = windows.groupBy("window").agg(earlier, later).where("first < last")
    late = windows.join(first_with, "window").where("first < doc")
    span = lambda low, high: F.struct((F.col("place") + low).cast("bigint").alias("start"), (F.col("place") + high).cast("bigint").alias("stop"))
    spans = (
        judged.where("settled").select(*row, span(1 - period, window).alias("span"))
        .union(late.select(*row, span(0, window).alias("span")))
        .groupBy(*row).agg(F.collect_set("span").alias("spans"))
    )
    return texts.join(spans, row, "left").select("document", "text", "spans").mapInArrow(
        _remove,
        f"document {texts.schema['document'].dataType.simpleString()}, n_words bigint, n_removed bigint, "
        f"removed {SPANS}, kept string, kept_sha256 string",
    )


def earlier_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document an earlier one already has, and a digest of the others."""
    found = remove_earlier_passages(load(spark, data_dir, "documents").select("doc_id", "text"), keep=["doc_id"])
    return found.select(F.col("document.doc_id").alias("doc_id"), "n_words", "n_removed", "kept_sha256")
