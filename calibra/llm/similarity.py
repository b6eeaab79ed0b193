"""Joining documents whose sets of word n-grams overlap, and grouping the linked ones.

The join is a sparse product of the document by n-gram matrix with its transpose. Bounds
on the sizes keep it small: two sets with a Jaccard similarity of t share one of their
first (1 - t) n + 1 members in any common order, so only those columns are multiplied.
Rare n-grams come first in that order, which keeps passages that many documents quote out
of the product. Bitmaps of the sets then bound the overlap of each pair that is left, and
only pairs that they can't rule out fetch their whole sets and are counted exactly.

A column shared by many near copies would still yield a pair for every two of them. So
each column first links its documents to one of them, and those that are too far from it
to the closest neighbour it has found, which tends to be the text all were made from. After
the linked ones are grouped, only pairs across groups remain to be tested, each where the
columns common to both begin. No link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calibra.llm import words as w
from calibra.session import cut_lineage, fresh_dir
from calibra.sources.tables import load

SKETCH_BITS, SLICES = 19, 16
PAIR_BLOCK = 1 << 18
SHORT_BITS = 256


def _hashes(texts: w.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """N-gram hashes of a block of texts in text order, and how many each text has.

    A text with fewer than ``size`` words has one n-gram, all its words.
    """
    words = w.find_words(texts, w.SPACED)
    hashes = w.span_hash(texts.rolling(lower=True), words.start, words.stop)
    first, grams = w.windows(hashes, words, size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = np.array([_whole(hashes[words.first[i] : words.first[i + 1]]) for i in short], np.uint64)
    owner = np.concatenate([words.text[first], short])
    order = np.argsort(owner, kind="stable")
    return np.concatenate([grams, whole])[order], np.bincount(owner, minlength=len(texts))


def _whole(hashes: np.ndarray) -> np.uint64:
    places = np.arange(1, len(hashes) + 1, dtype=np.uint64) + np.uint64(len(hashes) << 8)
    return w.mix(w.mix(hashes + places).sum(keepdims=True))[0]


def _rarity_classes(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """How common the n-grams of each of 2**SKETCH_BITS hash ranges are: 0 (usual) to 7.

    Counts of all documents are added up in tables of fixed size, slice by slice.
    """
    width = (1 << SKETCH_BITS) // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.int32)
        for batch in batches:
            for texts in w.blocks(batch.column(0)):
                np.add.at(total, (_hashes(texts, size)[0] >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), 1)
        yield pa.RecordBatch.from_pydict(
            {"slice": pa.array(range(SLICES), pa.int32()), "counts": [x.tobytes() for x in total.reshape(SLICES, width)]}
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = np.frombuffer(counts.as_buffer(), np.int32)
                total[k] = total.get(k, 0) + part.astype(np.int64)
        if total:
            yield pa.RecordBatch.from_pydict(
                {"slice": pa.array(list(total), pa.int32()), "counts": [x.tobytes() for x in total.values()]}
            )

    kind = "slice int, counts binary"
    counts = np.zeros((SLICES, width), np.int64)
    rows = docs.select(text).mapInArrow(count, kind).repartition(SLICES, "slice").mapInArrow(add, kind).collect()
    for row in rows:
        counts[row.slice] = np.frombuffer(row.counts, np.int64)
    usual = max(4.0, counts.mean())
    return np.clip(np.log2(np.maximum(counts.ravel(), 1) / usual), 0, 7).astype(np.uint8)


def _sets(column: pa.Array, size: int, classes: np.ndarray) -> Iterator[np.ndarray]:
    """The set of each text: sorted distinct hashes, the class of rarity in the top bits."""
    for texts in w.blocks(column):
        grams, counts = _hashes(texts, size)
        kind = classes[(grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)].astype(np.uint64)
        keys = (grams >> np.uint64(3)) | (kind << np.uint64(61))
        stop = np.cumsum(counts)
        for a, b in zip((stop - counts).tolist(), stop.tolist(), strict=True):
            ordered = np.sort(keys[a:b])
            yield ordered[np.append(True, ordered[1:] != ordered[:-1])] if b > a else ordered


def _set_id(members: np.ndarray) -> int:
    """A hash of a whole set; two different sets share one with a chance of 2**-64."""
    return int(w.mix(w.mix(members).sum(keepdims=True)).view(np.int64)[0])


def _bitmap(members: np.ndarray, size: int = 0) -> bytes:
    """For every remainder whether an odd number of members leave it; by default one or two bits for each member."""
    size = size or 1 << max(6, (len(members) - 1).bit_length())
    counts = np.bincount((members & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def _similar_at_best(percent: int):
    """The pairs whose bitmaps don't rule out that they are similar enough.

    Each bit in which two sets differ stands for a member that only one of them has, so
    the bits bound the overlap from above.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = []
            for one, other in zip(batch.column("a_bits"), batch.column("b_bits"), strict=True):
                a, b = sorted((np.frombuffer(x.as_buffer(), np.uint8) for x in (one, other)), key=len)
                while len(b) > len(a):  # the remainders for half as many bits
                    b = b[: len(b) // 2] ^ b[len(b) // 2 :]
                differ.append(int(np.bitwise_count(a ^ b).sum()))
            total = batch.column("a_n").to_numpy() + batch.column("b_n").to_numpy()
            keep = (100 + percent) * np.array(differ, np.int64) <= (100 - percent) * total
            yield batch.select(["a", "b", "a_n", "b_n"]).filter(pa.array(keep))

    return run


def _measure_sets(size: int, classes: np.ndarray, percent: int):
    """Per text: set size, set id, and the first members and the bitmaps of sets not seen before in the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, ids, prefixes, bits, short = [], [], [], [], []
            for members in _sets(batch.column("text"), size, classes):
                n = len(members)
                node = _set_id(members) if n else None
                new = n > 0 and node not in seen
                if new:
                    seen.add(node)
                sizes.append(n)
                ids.append(node)
                prefixes.append(members[: n - (percent * n + 99) // 100 + 1].view(np.int64) if new else None)
                bits.append(_bitmap(members) if new else None)
                short.append(np.frombuffer(_bitmap(members, SHORT_BITS), np.int64) if new else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("slot"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(bits, pa.binary()),
                 pa.array(short, pa.list_(pa.int64()))],
                ["key", "slot", "n_shingles", "node", "prefix", "bits", "short_bits"],
            )

    return run


def _shared_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by column and set, those whose column holds several sets, each with its column's first one.

    A set that several tasks have sent stays once.
    """
    names = ["gram", "node", "n", "place", "lead", "lead_n"]
    held: list[np.ndarray] | None = None  # the last row so far, its lead, and whether it has company
    company = False
    for batch in batches:
        if not batch.num_rows:
            continue
        gram, node, n, place = (batch.column(c).to_numpy(zero_copy_only=False) for c in names[:4])
        lead, lead_n = node.copy(), n.copy()
        if held is not None:
            gram, node, n, place, lead, lead_n = (
                np.append(a, b) for a, b in zip(held, (gram, node, n, place, lead, lead_n), strict=True)
            )
        other = np.append(True, (gram[1:] != gram[:-1]) | (node[1:] != node[:-1]))
        gram, node, n, place, lead, lead_n = (x[other] for x in (gram, node, n, place, lead, lead_n))
        new = np.append(True, gram[1:] != gram[:-1])
        first = np.maximum.accumulate(np.where(new, np.arange(len(gram)), 0))
        lead, lead_n = lead[first], lead_n[first]
        several = ~new | np.append(~new[1:], False)
        several[0] |= company
        company = bool(several[-1])
        rows = [gram, node, n, place, lead, lead_n]
        held = [x[-1:] for x in rows]
        out = several[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(x[:-1][out]) for x in rows], names)
    if company and held is not None:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], names)


def _pairs_across(percent: int):
    """Of rows sorted by column and group, the pairs of different groups that may be similar.

    Two similar sets share at least ``least`` members, so their first common one stands
    that far from the end of both. Columns behind that place are left out for a pair.
    So are pairs whose short bitmaps differ in too many bits, before they take up any space.
    Two sets that also share their column before this one (``before``) are a pair there.
    """
    names = ["a", "b", "a_n", "b_n"]

    def pairs(gram: np.ndarray, group: np.ndarray, *rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        new = np.append(True, (gram[1:] != gram[:-1]) | (group[1:] != group[:-1]))
        run = np.cumsum(new)
        begin = np.searchsorted(run, run, "right")
        counts = np.searchsorted(gram, gram, "right") - begin
        total = np.cumsum(counts)
        bits = [x.view(np.uint64) for x in rows[4:]]  # signed numbers are counted without their sign
        i = 0
        while i < len(gram):
            j = max(i + 1, int(np.searchsorted(total, total[i] - counts[i] + PAIR_BLOCK, "right")))
            size = counts[i:j]
            one = np.repeat(np.arange(i, j), size)
            other = np.arange(len(one)) + np.repeat(begin[i:j] - np.cumsum(size) + size, size)
            n = rows[1]
            least = (percent * (n[one] + n[other]) + 99 + percent) // (100 + percent)
            place, before = rows[2:4]
            fits = (place[one] + least <= n[one]) & (place[other] + least <= n[other])
            fits &= (before[one] != before[other]) | (before[one] == gram[one])
            one, other = one[fits], other[fits]
            differ = sum(np.bitwise_count(x[one] ^ x[other]).astype(np.int64) for x in bits)
            fits = (100 + percent) * differ <= (100 - percent) * (n[one] + n[other])
            one, other = one[fits], other[fits]
            if len(one):
                swap = rows[0][one] > rows[0][other]
                a, b = np.where(swap, other, one), np.where(swap, one, other)
                yield pa.RecordBatch.from_arrays([pa.array(x[side]) for x in rows[:2] for side in (a, b)], names)
            i = j

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []  # rows of the column that the last batch ended in
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if held and held[-1][0][-1] == rows[0][-1]:
                held.append(rows)
                continue
            cut = int(np.searchsorted(rows[0], rows[0][-1]))
            yield from pairs(*map(np.concatenate, zip(*held, [x[:cut] for x in rows], strict=True)))
            held = [[x[cut:] for x in rows]]
        if held:
            yield from pairs(*map(np.concatenate, zip(*held, strict=True)))

    return run


def _count_overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact number of common members of each pair of sets."""
    for batch in batches:
        common = []
        for one, other in zip(batch.column("a_set"), batch.column("b_set"), strict=True):
            both = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in (one, other)]))
            common.append(int(np.count_nonzero(both[1:] == both[:-1])))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("a", "b", "a_n", "b_n")), pa.array(common, pa.int64())],
            ["a", "b", "a_n", "b_n", "common"],
        )


def connected(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` (a, b); the group is its smallest node.

    Each round hangs the neighbours of every node on the smallest of them, first the
    larger, then the smaller ones, until each group is a star.
    """
    smaller, larger = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    edges = cut_lineage(links.where("a != b").select(larger, smaller).distinct())
    state = None
    while True:
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).union(edges.select("low", "high"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        out = both.join(least, "u").where("v > u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        least = out.groupBy("high").agg(F.min("low").alias("m"))
        joined = out.join(least, "high")
        edges = cut_lineage(
            joined.select(F.col("low").alias("high"), F.col("m").alias("low")).union(joined.select("high", "m"))
            .where("high != low").distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("group")).union(
        edges.select("low", "low").distinct()
    )


def group_similar(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``.

    A document's set holds its distinct runs of ``size`` lower-cased words; a shorter text
    is one run; NULL and empty texts have none and are linked with nothing. Two documents
    are linked when their sets share at least ``percent`` percent of their union;
    ``component_id`` is the smallest key that links lead to, the own one included. Repeated
    rows are linked like other copies. Other columns of ``docs`` are ignored.
    """
    slot = F.xxhash64(F.col(key).cast("string"))
    slim = docs.select(F.col(key).alias("key"), slot.alias("slot"), F.col(text).alias("text"))
    classes = _rarity_classes(slim, "text", size)
    schema = f"key {docs.schema[key].dataType.simpleString()}, slot bigint, n_shingles bigint, node bigint, "
    schema += "prefix array<bigint>, bits binary, short_bits array<bigint>"
    measured = cut_lineage(slim.mapInArrow(_measure_sets(size, classes, percent), schema))

    columns = measured.where("prefix is not null").select(
        F.posexplode("prefix").alias("place", "gram"), "node", F.col("n_shingles").alias("n")
    ).select("gram", F.col("place").cast("bigint").alias("place"), "node", "n")  # what changes by row, then what repeats
    shared = cut_lineage(
        columns.repartition("gram").sortWithinPartitions("gram", "node").mapInArrow(
            _shared_columns, "gram bigint, node bigint, n bigint, place bigint, lead bigint, lead_n bigint"
        )
    )
    fits = lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b)

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b, a_n, b_n) that are similar enough, with their ``share`` counted over their whole sets."""
        bits = measured.where("bits is not null").select("node", "bits").dropDuplicates(["node"])
        marked = lambda name: bits.select(F.col("node").alias(name), F.col("bits").alias(f"{name}_bits"))
        pairs = cut_lineage(pairs.join(marked("b"), "b").join(marked("a"), "a").mapInArrow(
            _similar_at_best(percent), "a bigint, b bigint, a_n bigint, b_n bigint"
        ))
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        places = measured.where("prefix is not null").join(wanted, "node").groupBy("node").agg(F.min("slot").alias("slot"))
        path = fresh_dir(docs.sparkSession, "compared")  # written, so that Spark knows its size when it plans the join
        places.select("slot").distinct().write.parquet(path)
        chosen = slim.join(docs.sparkSession.read.parquet(path), "slot", "left_semi")

        def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = {_set_id(x): x.tobytes() for x in _sets(batch.column(0), size, classes) if len(x)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], ["node", "members"]
                )

        # rows that repeat a key may bring a set twice, and each would repeat all its pairs
        sets = chosen.select("text").mapInArrow(full_sets, "node bigint, members binary").dropDuplicates(["node"])
        side = lambda name: sets.select(F.col("node").alias(name), F.col("members").alias(f"{name}_set"))
        counted = pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(
            _count_overlap, "a bigint, b bigint, a_n bigint, b_n bigint, common bigint"
        )
        union = F.col("a_n") + F.col("b_n") - F.col("common")
        return counted.where(100 * F.col("common") >= percent * union).select(
            "a", "b", "b_n", (F.col("common") / union).alias("share")
        ).distinct()

    stars = shared.where((F.col("node") != F.col("lead")) & fits("n", "lead_n")).select(
        F.col("lead").alias("a"), F.col("node").alias("b"), F.col("lead_n").alias("a_n"), F.col("n").alias("b_n")
    ).distinct()
    found = cut_lineage(links(stars))
    # copies edited in different places are closest to what they were made from, which is close to all of them
    middle = found.groupBy("a").agg(F.max_by(F.struct("b", "b_n"), F.struct("share", "b")).alias("middle"))
    others = stars.join(found, ["a", "b"], "left_anti").join(middle, "a").select(
        F.col("middle.b").alias("a"), "b", F.col("middle.b_n").alias("a_n"), "b_n"
    ).where((F.col("a") != F.col("b")) & fits("a_n", "b_n")).distinct()
    groups = cut_lineage(connected(found.select("a", "b").union(links(others).select("a", "b"))))

    marks = [f"bits_{i}" for i in range(SHORT_BITS // 64)]
    nodes = measured.where("short_bits is not null").select("node", "short_bits").dropDuplicates(["node"])
    before = F.lag("gram").over(Window.partitionBy("node").orderBy("place"))
    columns = shared.select("gram", "node", "n", "place", F.coalesce(before, "gram").alias("before"))
    across = columns.join(nodes.join(groups, "node", "left"), "node").select(
        "gram", F.coalesce("group", "node").alias("group"), "node", "n", "place", "before",
        *(F.col("short_bits")[i].alias(name) for i, name in enumerate(marks)),
    ).repartition("gram").sortWithinPartitions("gram", "group")
    possible = across.mapInArrow(_pairs_across(percent), "a bigint, b bigint, a_n bigint, b_n bigint").distinct()
    last = links(possible).select("a", "b")
    groups = connected(last.union(groups.select("node", "group")))

    nodes = measured.where("node is not null").groupBy("node").agg(F.min("key").alias("first_key"))
    nodes = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    least = nodes.groupBy("group").agg(F.min("first_key").alias("component_id"))
    named = nodes.join(least, "group").select("node", "component_id")
    return measured.join(named, "node", "left").select(
        F.col("key").alias(key), "n_shingles",
        F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest key stays.

    Rows are judged one by one, so where two share a key, a near copy does not take the
    other with it. Rows without a key come after all others. Of rows that repeat key and
    text one stays. Texts without words are copies of nothing.
    """
    mark = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("name"), F.xxhash64(text).alias("content"))
    packed = docs.select(F.struct(*docs.columns).alias("document"), mark.alias("mark"), F.col(text).alias("text"))
    others = group_similar(packed, "mark").where("component_id != mark").select("mark").distinct()
    return packed.drop("text").join(others, "mark", "left_anti").dropDuplicates(["mark"]).select("document.*")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, by runs of five words."""
    return group_similar(load(spark, data_dir, "documents").select("doc_id", "text"))
