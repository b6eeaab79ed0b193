"""Auditing how the vocabulary of each source differs from its language and from other sources.

Terms are never compared one by one. Terms with equal counts have equal shares, so they are
gathered in cells by their counts, and a difference is evaluated once per cell. Ranks come
from the number of terms in the cells before; only cells that reach the wanted ranks are
expanded to their terms.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calibra.llm import words as w
from calibra.session import write_and_read
from calibra.sources.tables import load

#: Bytes of terms: ASCII letters and all characters beyond ASCII.
LETTERS = w.byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
COUNTS = "lang string, source string, term string, count bigint, docs bigint"
#: Bytes of text whose terms are counted at a time.
TEXT_BYTES = 3 << 20
PARTS_PER_BILLION = 1_000_000_000
#: Differences of terms and sources that a task holds at a time.
CELLS = 1 << 21


def share(count: Column, total: Column, kept: Column, smoothing: int = 5) -> Column:
    """A term's smoothed share in parts per billion, rounded down, plus one. Exact at any size."""
    wide = lambda c: c.cast("decimal(20,0)")
    part = F.call_function("div", wide(count + smoothing) * F.lit(PARTS_PER_BILLION).cast("decimal(10,0)"), wide(total + smoothing * kept))
    return 1 + part


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of each group with their occurrences and documents, and a row without a term for each group."""
    names = ["lang", "source", "term", "count", "docs"]

    def counted(groups: pa.Table, code: np.ndarray, row: np.ndarray, data: np.ndarray, hashes: np.ndarray, start: np.ndarray, stop: np.ndarray):
        in_text = np.unique(w.mix(hashes ^ w.mix(row.astype(np.uint64))), return_index=True)[1]
        _, first, number, times = np.unique(w.mix(hashes ^ w.mix(~code[row])), return_index=True, return_inverse=True, return_counts=True)
        size = stop[first] - start[first]
        ends = np.append(0, np.cumsum(size))
        letters = w.LOWER[data[np.arange(ends[-1]) + np.repeat(start[first] - ends[:-1], size)]]
        terms = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)])
        docs = np.bincount(number[in_text], minlength=len(first))
        owners = groups.take(pa.array(row[first]))
        return pa.table([*owners.columns, terms.cast(pa.string()), pa.array(times), pa.array(docs)], names)

    for batch in batches:
        groups = pa.Table.from_batches([batch.select(["lang", "source"])])
        lang, source = (c.dictionary_encode().indices.to_numpy().astype(np.uint64) for c in batch.columns[:2])
        code = (lang << np.uint64(32)) | source
        none = groups.group_by(["lang", "source"]).aggregate([])
        zeros = pa.array(np.zeros(len(none), np.int64))
        yield from pa.table([*none.columns, pa.nulls(len(none), pa.string()), zeros, zeros], names).to_batches()
        row, size, held = 0, 0, []
        for texts in w.blocks(batch.column("text")):
            words = w.find_words(texts, LETTERS)
            hashes = w.span_hash(texts.rolling(lower=True), words.start, words.stop)
            held.append((row + words.text, texts.data, hashes, size + words.start, size + words.stop))
            row, size = row + len(texts), size + len(texts.data)
            if size >= TEXT_BYTES or row == len(groups):
                yield from counted(groups, code, *map(np.concatenate, zip(*held, strict=True))).to_batches()
                size, held = 0, []


def count_terms(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """(lang, source, term, count, docs): a row without a term stands for each group, whatever terms it has."""
    named = docs.select(
        F.coalesce(F.col(lang), F.lit("")).alias("lang"), F.coalesce(F.col(source), F.lit("")).alias("source"), F.col(text).alias("text")
    )
    return named.mapInArrow(_count, COUNTS).groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _term_ranks(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms that a source uses more than its language does, largest differences first."""
    group = ["lang", "source"]
    cell = [*group, "count", "lang_count"]
    usual = share(F.col("lang_count"), F.col("lang_total"), F.col("kept"))
    cells = (
        terms.groupBy(*cell).agg(F.count("*").alias("size")).join(groups, group)
        .withColumn("value", share(F.col("count"), F.col("total"), F.col("kept")) - usual).where("value > 0")
    )
    high = Window.partitionBy(*group).orderBy(F.desc("value"))
    reached = (
        cells.groupBy(*group, "value").agg(F.sum("size").alias("size"))
        .withColumn("place", F.row_number().over(high)).where(F.col("place") <= top)
        .withColumn("before", F.sum("size").over(high) - F.col("size")).where(F.col("before") < top)
        .select(*group, "value")
    )
    ranks = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("value"), "term"))
    return (
        terms.join(cells.join(reached, [*group, "value"]).select(*cell, "value"), cell)
        .withColumn("rank", ranks).where(F.col("rank") <= top)
        .select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    )


def _add_distances(shares: dict[str, tuple[list[str], np.ndarray]]):
    """Summed differences between all sources of a language, over the count profiles of a task.

    ``shares``: per language its sources and the share of a term that a source lacks.
    """

    def block(lang: str, profiles: list[tuple[list, int]]) -> pa.RecordBatch:
        names, absent = shares[lang]
        number = {name: i for i, name in enumerate(names)}
        table = np.tile(absent, (len(profiles), 1))
        for i, (profile, _) in enumerate(profiles):
            for x in profile:
                table[i, number[x["source"]]] = x["p"]
        size = np.array([n for _, n in profiles], np.int64)
        total = np.stack([size @ np.abs(table - table[:, i : i + 1]) for i in range(len(names))])
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(one)), pa.array(names).take(pa.array(one)), pa.array(names).take(pa.array(other)), pa.array(total[one, other])],
            ["lang", "source", "item", "value"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = defaultdict(list)
        for batch in batches:
            for row in batch.to_pylist():
                lang = row["lang"]
                held[lang].append((row["profile"], row["size"]))
                if len(held[lang]) * len(shares[lang][0]) >= CELLS:
                    yield block(lang, held.pop(lang))
        for lang, profiles in held.items():
            yield block(lang, profiles)

    return run


def _source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """For every two sources of a language, their summed difference over all kept terms."""
    group = ["lang", "source"]
    # the result has a row for every two sources, so their list is far smaller than it
    lacking = groups.where("kept > 0").select(*group, share(F.lit(0), F.col("total"), F.col("kept")).alias("p"))
    shares: dict[str, tuple[list[str], list[int]]] = defaultdict(lambda: ([], []))
    for lang, source, p in lacking.orderBy(*group).toLocalIterator():
        shares[lang][0].append(source)
        shares[lang][1].append(p)
    known = {lang: (names, np.array(absent, np.int64)) for lang, (names, absent) in shares.items()}
    p = share(F.col("count"), F.col("total"), F.col("kept"))
    profiles = (
        terms.join(groups, group).select("lang", "term", F.struct("source", p.alias("p")).alias("x"))
        .groupBy("lang", "term").agg(F.array_sort(F.collect_list("x")).alias("profile"))
        .groupBy("lang", "profile").agg(F.count("*").alias("size"))
    )
    sums = (
        profiles.mapInArrow(_add_distances(known), "lang string, source string, item string, value bigint")
        .groupBy(*group, "item").agg(F.sum("value").alias("value"))
    )
    pairs = groups.select(*group).join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    return (
        pairs.join(sums, [*group, "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
        .withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("value"), "item")))
        .select(*group, F.lit("pair").alias("part"), "item", "value", "rank")
    )


def audit_sources(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 30, top: int = 50
) -> DataFrame:
    """(lang, source, part, item, value, rank): how the word use of each source differs.

    Terms are lower-cased runs of ASCII letters and all non-ASCII characters; a language keeps
    those in at least ``min_docs`` of its documents. Differences are between smoothed shares
    in parts per billion. Part ``pair`` ranks the other sources of the language by their
    summed difference over all kept terms, part ``term`` the ``top`` terms that the source
    uses more than its language does. Equal values rank by item in byte order. NULL texts,
    languages and sources count as empty; a source without kept terms has equal shares for
    all terms, and in a language without kept terms all sources differ by 0.
    """
    group = ["lang", "source"]
    word = Window.partitionBy("lang", "term")  # at most a row for each source
    counted = count_terms(docs, text, lang, source).select(
        *group, "term", "count", F.sum("docs").over(word).alias("lang_docs"), F.sum("count").over(word).alias("lang_count")
    )
    # a row without a term stands for each group
    kept = counted.where((F.col("lang_docs") >= min_docs) | F.col("term").isNull())
    rows = write_and_read(kept.drop("lang_docs"), "term_counts")
    terms = rows.where("term is not null")
    totals = terms.select("lang", "term", "lang_count").distinct().groupBy("lang").agg(
        F.count("*").alias("kept"), F.sum("lang_count").alias("lang_total")
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    groups = (
        rows.groupBy(*group).agg(F.sum("count").alias("total"))
        .join(totals, "lang", "left").select(*group, "total", zero("kept"), zero("lang_total"))
    )
    return _source_distances(terms, groups).union(_term_ranks(terms, groups, top))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source of the documents, the sources it differs from and its telling terms."""
    return audit_sources(load(spark, data_dir, "documents"))
