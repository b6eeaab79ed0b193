"""Finding benchmark passages in training documents with a full-text index per shard.

Each batch of documents is a shard. Its words are indexed once, every window of words of
the benchmark is searched backwards in the index, the occurrences are located from
sampled positions, and overlapping ones are merged into the spans to remove.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra.llm import words as w
from calibra.llm.suffixes import FmIndex
from calibra.session import cut_lineage
from calibra.sources.tables import load

FIELDS = (
    "n_words bigint, n_hit bigint, spans array<struct<start: bigint, stop: bigint>>, items array<string>"
)
#: Bytes of documents that make a shard, and of benchmark text searched at a time.
SHARD_BYTES = 8 << 20
QUERY_BYTES = 8 << 20


@dataclass
class Passages:
    """Windows of benchmark words: ``patterns[length]`` are word numbers, from 2 on."""

    vocabulary: np.ndarray  # sorted hashes of the benchmark's words
    patterns: dict[int, np.ndarray]
    owners: dict[int, np.ndarray]  # for each pattern, the place of its item in items
    items: list[str]

    @classmethod
    def of(cls, items: list[str], column: pa.Array, size: int) -> Passages:
        hashes, lengths = _word_hashes(column)
        vocabulary, number = np.unique(hashes, return_inverse=True)
        found: dict[int, list[tuple[np.ndarray, int]]] = {}
        stop = np.cumsum(lengths)
        for item, (a, b) in enumerate(zip(stop - lengths, stop, strict=True)):
            length = min(size, int(b - a))
            if length:
                view = np.lib.stride_tricks.sliding_window_view(number[a:b] + 2, length)
                found.setdefault(length, []).append((view, item))
        return cls(
            vocabulary, {k: np.concatenate([x for x, _ in v]) for k, v in found.items()},
            {k: np.concatenate([np.full(len(x), i) for x, i in v]) for k, v in found.items()}, items,
        )


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and the number of words of each text."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for texts in w.blocks(column):
        words = w.find_words(texts, w.ALPHANUMERIC)
        hashes.append(w.span_hash(texts.rolling(lower=True), words.start, words.stop))
        counts.append(words.counts)
    return np.concatenate(hashes), np.concatenate(counts)


def _search(column: pa.Array, passages: Passages) -> tuple[np.ndarray, np.ndarray, set[tuple[int, int]]]:
    """Words per text, a flag for each word inside an occurrence, and (text, item) pairs."""
    hashes, counts = _word_hashes(column)
    hit = np.zeros(len(hashes) + 1, np.int64)
    found: set[tuple[int, int]] = set()
    if not len(hashes) or not passages.patterns:
        return counts, hit[:-1] > 0, found
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.minimum(np.searchsorted(passages.vocabulary, hashes), len(passages.vocabulary) - 1)
    known = passages.vocabulary[place] == hashes
    # only runs of benchmark words as long as the shortest window can hold one; 1 parts the runs
    begins = known & ~(np.append(False, known[:-1]) & np.append(False, text[1:] == text[:-1]))
    run = np.cumsum(begins) - 1
    keep = np.flatnonzero(known)
    long = np.bincount(run[keep], minlength=1) >= min(passages.patterns)
    keep = keep[long[run[keep]]]
    if not len(keep):
        return counts, hit[:-1] > 0, found
    gap = np.append(0, np.cumsum(run[keep][1:] != run[keep][:-1]))
    spot = np.arange(len(keep)) + gap
    sequence = np.ones(int(spot[-1]) + 1, np.int64)
    sequence[spot] = place[keep] + 2
    word_at = np.zeros(len(sequence), np.int64)
    word_at[spot] = keep
    index = FmIndex(sequence)
    for length, patterns in passages.patterns.items():
        low, high = index.search(patterns)
        times = high - low
        pattern = np.repeat(np.arange(len(patterns)), times)
        suffix = np.arange(len(pattern)) - np.repeat(np.cumsum(times) - times, times) + low[pattern]
        first = word_at[index.locate(suffix)]
        np.add.at(hit, first, 1)
        np.add.at(hit, first + length, -1)
        pairs = np.unique(np.stack([text[first], passages.owners[length][pattern]], axis=1), axis=0)
        found.update(map(tuple, pairs.tolist()))
    return counts, np.cumsum(hit[:-1]) > 0, found


def _matches(column: pa.Array, passages: Passages) -> dict[str, pa.Array]:
    counts, hit, found = _search(column, passages)
    first = np.append(0, np.cumsum(counts))
    spans: list[list[dict[str, int]]] = [[] for _ in counts]
    edge = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    for a, b in zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True):
        while a < b:  # hits of neighbouring texts can touch
            i = int(np.searchsorted(first, a, "right")) - 1
            end = min(b, int(first[i + 1]))
            spans[i].append({"start": a - int(first[i]), "stop": end - int(first[i])})
            a = end
    items: list[list[str]] = [[] for _ in counts]
    for i, item in found:
        items[i].append(passages.items[item])
    return {
        "n_words": pa.array(counts),
        "n_hit": pa.array([sum(s["stop"] - s["start"] for s in x) for x in spans], pa.int64()),
        "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
        "items": pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())),
    }


def _matcher(names: list[str], column: pa.Array, size: int) -> Callable[[pa.Array], dict[str, pa.Array]]:
    """``_matches`` for some items. Their windows are many times larger, so each task builds them itself."""
    built: list[Passages] = []

    def measure(texts: pa.Array) -> dict[str, pa.Array]:
        if not built:
            built.append(Passages.of(names, column, size))
        return _matches(texts, built[0])

    return measure


def _query_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[list[str], pa.Array]]:
    """Benchmark items in blocks of bounded size, fetched one partition at a time."""
    names, texts, size = [], [], 0
    rows = benchmark.where(F.col(text).isNotNull()).select(F.col(item).cast("string"), text)
    for name, body in rows.toLocalIterator():
        names.append(name or "")
        texts.append(body)
        size += len(body)
        if size >= QUERY_BYTES:
            yield names, pa.array(texts, pa.string())
            names, texts, size = [], [], 0
    yield names, pa.array(texts, pa.string())


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
    item_text: str = "text", window: int = 13, share: int = 5,
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``spans``, ``items`` and ``contaminated``.

    Words are lower-cased runs of ASCII digits and letters and all non-ASCII characters.
    A window is ``window`` consecutive words of an item, or a shorter item as a whole. A
    document is contaminated when at least ``share`` percent of its words lie inside
    occurrences. ``spans`` are merged runs of such words, counted from 0, end exclusive.
    NULL and empty texts have no words and are clean; items without words match nothing;
    items with one id count once. Input columns named like a result are replaced. A
    benchmark beyond eight megabytes is searched block by block over all documents, and the
    matches of each block are written before the next is fetched.
    """
    blocks = _query_blocks(benchmark, item, item_text)
    first, second = next(blocks), next(blocks, None)
    search = lambda frame, block: w.add_measures(frame, text, FIELDS, _matcher(*block, window), batch_bytes=SHARD_BYTES)
    if second is None:
        found = search(docs, first)
    else:
        numbered = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))
        parts = [
            cut_lineage(search(numbered.select("_row", text), block).where("n_hit > 0").select("_row", "spans", "items"))
            for block in chain((first, second), blocks)
        ]
        merged = reduce(DataFrame.union, parts).groupBy("_row").agg(
            merge_spans(F.flatten(F.collect_list("spans"))).alias("all_spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("all_items"),
        )
        counted = search(numbered, ([], pa.array([], pa.string())))
        found = counted.join(merged, "_row", "left").withColumns({
            "spans": F.coalesce("all_spans", "spans"), "items": F.coalesce("all_items", "items"),
        }).drop("_row", "all_spans", "all_items")
    hits = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    return (
        found.withColumn("n_hit", hits)
        .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= share * F.col("n_words")))
    )


def merge_spans(spans):
    """Overlapping and touching spans of an array as one each, in order."""
    empty = F.array().cast("array<struct<start: bigint, stop: bigint>>")

    def add(done, span):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        return F.when(
            last["stop"] >= span["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), empty, add)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents without a telling share of benchmark passages, with their own columns only."""
    packed = docs.select(F.struct(*docs.columns).alias("document"), F.col(text).alias("body"))
    return find_contamination(packed, benchmark, "body").where(~F.col("contaminated")).select("document.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its words inside benchmark passages and the items they come from."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, load(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )
