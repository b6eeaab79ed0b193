"""Removing long passages that repeat across documents.

Two equal strings of 200 bytes contain the same anchor: the 100 bytes with the smallest
hash. So the texts are cut into stretches by anchor. Stretches that equal each other as a
whole are found first. The others meet by anchor in shards of bounded size. Each shard gets
a suffix array by Larsson and Sadakane's refinement, and common prefixes show which strings
it holds twice. An anchor with more text than a shard may hold, as in a passage that stands
in very many documents, is dealt anew by the hashes of its strings: equal strings still
meet, but no task receives the whole anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra.llm import words as w
from calibra.llm.suffixes import common_prefixes, suffix_array
from calibra.session import cut_lineage
from calibra.sources.tables import load

SHARD_BYTES = 1 << 20  # of one anchor: more are compared by the hashes of their strings
BATCH_BYTES = 1 << 18  # of several anchors: what fits in the processor's cache
PIECE_BYTES = 1 << 20  # of one text, so that places fit in few bits and arrays stay small
#: What is known of a stretch before it meets others: nothing, that its anchor occurs again, that all of it does.
NEW, ACCOMPANIED, REPEATED = range(3)
DEALT = "deal bigint, known int, anchor bigint, content bigint, same bigint, first bigint, last bigint"
SPANS = "array<struct<start: bigint, stop: bigint>>"


def _window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` consecutive values."""
    padded = np.full(-(-len(values) // size) * size + size, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, size)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - size + 1
    return np.minimum(after[:n], before[size - 1 : size - 1 + n])


def _stretches(texts: w.Texts, length: int) -> list[np.ndarray]:
    """Text, first and last start, anchor hash and content hash of every stretch.

    A stretch is a run of starts of ``length``-byte strings with one anchor.
    """
    half = length // 2
    data, n = texts.data, len(texts.data)
    if n < length:
        return [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
    sums = texts.rolling()
    at = np.arange(n - half + 1)
    hashes = w.span_hash(sums, at, at + half)
    # the place in the low bits picks the first of equal anchors, as in periodic text
    low = np.uint64((1 << 26) - 1)
    text = np.searchsorted(texts.bounds, at, "right") - 1
    place = np.minimum((at - texts.bounds[text]).astype(np.uint64), low)
    least = _window_minima((hashes & ~low) | place, length - half + 1)
    start = at[: len(least)]
    inside = np.flatnonzero(start + length <= texts.bounds[text[: len(least)] + 1])
    least, owner = least[inside], text[inside]
    new = np.append(True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]))[: len(inside)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(inside)) - 1
    begin, end, owner = inside[first], inside[last], owner[first]
    anchor = (least[first] & low).astype(np.int64) + texts.bounds[owner]
    content = w.mix(w.span_hash(sums, begin, end + length) ^ (anchor - begin).astype(np.uint64))
    return [owner, begin - texts.bounds[owner], end - texts.bounds[owner], hashes[anchor], content]


def _ranks(keys: np.ndarray) -> np.ndarray:
    """How many equal keys stand before each."""
    order = np.argsort(keys, kind="stable")
    at = np.arange(len(order))
    new = np.append(True, keys[order][1:] != keys[order][:-1])[: len(order)]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return ranks


def _deal(
    anchor: np.ndarray, content: np.ndarray, same: np.ndarray, first: np.ndarray, last: np.ndarray, by_content: bool = False
) -> pa.RecordBatch:
    """Stretches of one batch with the key by which they are dealt to tasks.

    Of equal stretches in a batch two meet those of other batches. More prove nothing new:
    they are known to occur again and are dealt evenly. Of different stretches with one
    anchor a few meet at the anchor, which shows the others of the corpus that it occurs
    again; the rest is dealt by content. So a passage that stands everywhere does not fill
    one task, neither by its middle nor by its edges. With ``by_content`` all are dealt by
    content, so that equal ones always meet.
    """
    accompanied = np.zeros(len(anchor), bool) if by_content else _ranks(anchor) >= 4
    known = np.where(_ranks(content) >= 2, REPEATED, np.where(accompanied, ACCOMPANIED, NEW)).astype(np.int32)
    spread = w.mix(anchor + np.arange(len(anchor)).astype(np.uint64))
    deal = np.where(known == REPEATED, spread, np.where(by_content | accompanied, content, anchor))
    columns = [deal.view(np.int64), known, anchor.view(np.int64), content.view(np.int64), same, first, last]
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in columns], ["deal", "known", "anchor", "content", "same", "first", "last"]
    )


def _cut_texts(length: int):
    """The stretches of each text, dealt to tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, parts = 0, []
            same = batch.column("same").to_numpy()
            for texts in w.blocks(batch.column("text")):
                for at in range(0, max(1, len(texts.data) - length + 1), PIECE_BYTES):
                    piece = texts
                    if len(texts.data) > PIECE_BYTES:  # a single text; every string lies whole in one piece
                        data = texts.data[at : at + PIECE_BYTES + length - 1]
                        piece = w.Texts(data, np.array([0, len(data)]))
                    owner, begin, end, *hashes = _stretches(piece, length)
                    parts.append([same[row + owner], begin + at, end + at, *hashes])
                row += len(texts)
            if parts:
                text, begin, end, anchor, content = map(np.concatenate, zip(*parts, strict=True))
                yield _deal(anchor, content, text, begin, end)

    return run


def _hash_strings(length: int):
    """Each string of the wanted stretches as a stretch of its own, dealt by its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for same, text, wanted in zip(
                batch.column("same").to_pylist(), batch.column("text"), batch.column("wanted").to_pylist(), strict=True
            ):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                for x in wanted:
                    part = data[x["first"] : x["last"] + length]
                    at = np.arange(len(part) - length + 1)
                    hashes = w.span_hash(w.Texts(part, np.array([0, len(part)])).rolling(), at, at + length)
                    anchor = np.full(len(at), x["anchor"]).view(np.uint64)
                    parts.append([anchor, hashes, np.full(len(at), same), x["first"] + at])
            if parts:
                anchor, hashes, same, at = map(np.concatenate, zip(*parts, strict=True))
                yield _deal(anchor, hashes, same, at, at, by_content=True)

    return run


class _Shard:
    """Sorted strings of a few stretches that share anchors."""

    def __init__(self, stretches: list[tuple[int, int, bytes]], length: int):
        """``stretches``: anchor, number of the stretch, bytes."""
        self.length = length
        data = np.frombuffer(b"".join(s[2] for s in stretches), np.uint8)
        sizes = np.array([len(s[2]) for s in stretches])
        ends = np.cumsum(sizes)
        # a number of its own parts each stretch from the next, so no match runs across
        symbols = np.insert(data.astype(np.int32), ends, 256 + np.arange(len(ends), dtype=np.int32))
        order = suffix_array(symbols)
        prefixes = common_prefixes(symbols, order, length)
        owner = np.repeat(np.arange(len(sizes)), sizes + 1)
        stop = ends + np.arange(len(ends))
        whole = order + length <= stop[owner[order]]
        order, prefixes = order[whole], prefixes[whole]  # what is cut off shares fewer bytes with any other
        equal = prefixes >= length
        self.repeated = equal | np.append(equal[1:], False)[: len(order)]
        self.number = np.array([s[1] for s in stretches])[owner[order]]
        self.offset = order - (stop - sizes)[owner[order]]


def _match_group(stretches: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number, first and last offset of each run of strings that the stretches hold more than once."""
    shard = _Shard(stretches, length)
    number, offset = shard.number[shard.repeated], shard.offset[shard.repeated]
    order = np.lexsort((offset, number))
    number, offset = number[order], offset[order]
    new = np.append(True, (number[1:] != number[:-1]) | (offset[1:] != offset[:-1] + 1))[: len(number)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(number))[: len(first)] - 1
    return number[first], offset[first], offset[last]


def _match_shards(length: int):
    """Of rows (anchor, same, first, bytes) sorted by anchor: the runs of repeated starts in each text."""

    def found(group: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        number, low, high = _match_group([(a, i, b) for i, (a, _, _, b) in enumerate(group)], length)
        same, first = np.array([g[1:3] for g in group], np.int64)[number].T
        return pa.RecordBatch.from_arrays([pa.array(same), pa.array(first + low), pa.array(first + high)], ["same", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, bytes]] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= BATCH_BYTES and held[-1][0] != row[0]:
                    yield found(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield found(held)

    return run


def _slice_stretches(length: int):
    """The bytes of the wanted stretches of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for same, text, wanted in zip(
                batch.column("same").to_pylist(), batch.column("text"), batch.column("wanted").to_pylist(), strict=True
            ):
                data = text.as_buffer().to_pybytes()
                rows += [(x["anchor"], same, x["first"], data[x["first"] : x["last"] + length]) for x in wanted]
            columns = list(zip(*rows, strict=True)) or [[], [], [], []]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["anchor", "same", "first", "bytes"]
            )

    return run


def _runs(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Spans merged where they overlap or touch."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > ends[:-1])
    return list(zip(starts[new].tolist(), ends[np.append(new[1:], True)].tolist(), strict=True))


def _remove(length: int):
    """Take the repeated strings out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept, digests, removed = [], [], [], []
            parts = batch.column("parts").fill_null([])
            first, last = (x.to_numpy() for x in parts.flatten().flatten())
            stops = np.cumsum(parts.value_lengths().to_numpy())
            for text, a, b in zip(batch.column("text"), np.append(0, stops[:-1]), stops, strict=True):
                data = text.as_buffer().to_pybytes()
                starts, ends = first[a:b], last[a:b] + length
                cut = _runs(starts, ends) if len(starts) else []
                pieces, place = [], 0
                for start, stop in cut:
                    pieces.append(data[place:start])
                    place = stop
                rest = b"".join([*pieces, data[place:]])
                spans.append([{"start": start, "stop": stop} for start, stop in cut])
                kept.append(rest)
                digests.append(hashlib.sha256(rest).hexdigest())
                removed.append(len(data) - len(rest))
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array([len(k) + r for k, r in zip(kept, removed, strict=True)], pa.int64()),
                 pa.array(removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                 pa.array(kept, pa.binary()), pa.array(digests, pa.string())],
                ["document", "n_bytes", "n_removed", "removed", "kept", "kept_sha256"],
            )

    return run


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 200, keep: list[str] | None = None) -> DataFrame:
    """(document, n_bytes, n_removed, removed, kept, kept_sha256) for each row of ``docs``.

    Every byte inside a ``length``-byte string that also starts anywhere else, in the same
    text or another, is removed, all occurrences alike. ``document`` holds the columns
    ``keep`` (all by default), ``removed`` the spans in bytes, ``kept`` the remaining bytes.
    NULL counts as an empty text; texts shorter than ``length`` stay whole.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    packed = docs.select(F.struct(*(keep or docs.columns)).alias("document"), body.alias("text"), F.xxhash64(body).alias("same"))
    long = packed.where(F.octet_length("text") >= length).select("same", "text")
    stretches = cut_lineage(_find_equal(long.mapInArrow(_cut_texts(length), DEALT)))
    # a stretch that occurs as a whole elsewhere is repeated; the others are compared string by string
    whole = stretches.where("again").select("same", "first", "last")
    size = F.sum(F.when(F.col("head"), F.col("last") - F.col("first") + length).otherwise(0))
    anchors = cut_lineage(
        stretches.groupBy("anchor").agg(F.bool_or(~F.col("again")).alias("open"), size.alias("size")).where("open")
    )
    # at most one for each SHARD_BYTES of text, so few enough for every task
    crowded = F.broadcast(anchors.where(F.col("size") > SHARD_BYTES).select("anchor"))
    heads = stretches.where("head")
    texts = long.dropDuplicates(["same"])

    def with_text(chosen: DataFrame) -> DataFrame:
        wanted = chosen.groupBy("same").agg(F.collect_set(F.struct("anchor", "first", "last")).alias("wanted"))
        return texts.join(wanted, "same").select("same", "text", "wanted")

    calm = heads.join(crowded, "anchor", "left_anti").join(anchors.select("anchor"), "anchor", "left_semi")
    strings = with_text(calm).mapInArrow(_slice_stretches(length), "anchor bigint, same bigint, first bigint, bytes binary")
    partly = strings.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _match_shards(length), "same bigint, first bigint, last bigint"
    )
    hashed = with_text(heads.join(crowded, "anchor", "left_semi")).mapInArrow(_hash_strings(length), DEALT)
    partly = partly.union(_find_equal(hashed).where("again").select("same", "first", "last"))
    parts = whole.union(partly).distinct().groupBy("same").agg(F.collect_list(F.struct("first", "last")).alias("parts"))
    return packed.join(parts, "same", "left").select("document", "text", "parts").mapInArrow(
        _remove(length),
        f"document {packed.schema['document'].dataType.simpleString()}, n_bytes bigint, n_removed bigint, "
        f"removed {SPANS}, kept binary, kept_sha256 string",
    )


def _find_equal(dealt: DataFrame) -> DataFrame:
    """The stretches whose anchor occurs again, with ``again`` and ``head`` as below."""
    return dealt.repartition("deal").drop("deal").sortWithinPartitions("known", "anchor", "content").mapInArrow(
        _keep_repeated, "anchor bigint, content bigint, same bigint, first bigint, last bigint, again boolean, head boolean"
    )


def _keep_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by what is known, anchor and content, those whose anchor occurs again.

    Rows that are known to be repeated come last and pass as they are. ``again`` tells that
    the whole stretch occurs again, ``head`` marks its first row.
    """
    names = ["anchor", "content", "same", "first", "last", "again", "head"]
    held: list[np.ndarray] | None = None
    before: tuple[int, int] | None = None  # anchor and content of the row before the held one

    def judge(rows: list[np.ndarray], final: bool) -> pa.RecordBatch:
        nonlocal before
        known, anchor, content = rows[:3]
        n = len(anchor) if final else len(anchor) - 1
        one = np.append(before is not None and before[0] == anchor[0], anchor[1:] == anchor[:-1])
        both = np.append(before == (int(anchor[0]), int(content[0])), one[1:] & (content[1:] == content[:-1]))
        company = (one | np.append(one[1:], False) | (known == ACCOMPANIED))[:n]
        again = (both | np.append(both[1:], False))[:n]
        if n:
            before = (int(anchor[n - 1]), int(content[n - 1]))
        return pa.RecordBatch.from_arrays(
            [*(pa.array(x[:n][company]) for x in rows[1:]), pa.array(again[company]), pa.array(~both[:n][company])], names
        )

    for batch in batches:
        known = pc.equal(batch.column("known"), REPEATED)
        if passed := batch.filter(known).columns[1:]:
            yes = np.ones(len(passed[0]), bool)
            yield pa.RecordBatch.from_arrays([*passed, pa.array(yes), pa.array(~yes)], names)
        batch = batch.filter(pc.invert(known))
        if batch.num_rows:
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            rows = rows if held is None else [np.append(a, b) for a, b in zip(held, rows, strict=True)]
            yield judge(rows, False)
            held = [x[-1:] for x in rows]
    if held is not None:
        yield judge(held, True)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    found = remove_repeats(load(spark, data_dir, "documents").select("doc_id", "text"), keep=["doc_id"])
    return found.select(
        F.col("document.doc_id").alias("doc_id"), "n_bytes", "n_removed", F.size("removed").cast("bigint").alias("n_spans"),
        "kept_sha256",
    )
