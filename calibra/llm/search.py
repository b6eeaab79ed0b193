"""Ranking documents for a list of queries by the words that they share.

A document counts only by how often it holds each query word and by its length. So each
text is reduced to a bag of query words. Documents with equal bags and length weights form a
class, however their texts differ otherwise. Each class is scored once, as one row of a
matrix product, and its first documents take the score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from calibra.llm import words as w
from calibra.session import write_and_read
from calibra.sources.tables import load

#: Bytes of query text searched at a time.
QUERY_BYTES = 1 << 20
#: Cells of a bag or score matrix, and terms whose score parts add up exactly in doubles.
CELLS, EXACT_TERMS = 1 << 21, 1 << 17


@dataclass
class Queries:
    """Distinct words of some queries, as hashes in order, and which query holds which."""

    names: list
    terms: np.ndarray
    holds: np.ndarray  # pairs (term, query)

    @classmethod
    def of(cls, names: list, texts: list[str]) -> Queries:
        hashes, owner = _terms(pa.array(texts, pa.string()))
        terms, number = np.unique(hashes, return_inverse=True)
        return cls(names, terms, np.unique(np.stack([number, owner], axis=1), axis=0))


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts in order, and the text of each."""
    hashes, owner, row = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for texts in w.blocks(column):
        words = w.find_words(texts, w.ALPHANUMERIC)
        hashes.append(w.span_hash(texts.rolling(lower=True), words.start, words.stop))
        owner.append(row + words.text)
        row += len(texts)
    return np.concatenate(hashes), np.concatenate(owner)


def _query_blocks(queries: DataFrame, name: str, text: str) -> Iterator[Queries]:
    """The queries in blocks of bounded size, fetched one partition at a time."""
    whole = queries.groupBy(name).agg(F.concat_ws(" ", F.collect_list(text)))
    names, texts, size = [], [], 0
    for one, body in whole.toLocalIterator():
        names.append(one)
        texts.append(body)
        size += len(body.encode())
        if size >= QUERY_BYTES:
            yield Queries.of(names, texts)
            names, texts, size = [], [], 0
    yield Queries.of(names, texts)


def _bags(terms: np.ndarray):
    """Per text: its number of words, and its query words with their counts as 32-bit pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, owner = _terms(batch.column("text"))
            n = np.bincount(owner, minlength=batch.num_rows)
            place = np.minimum(np.searchsorted(terms, hashes), max(0, len(terms) - 1))
            known = terms[place] == hashes if len(terms) else np.zeros(len(hashes), bool)
            cells, times = np.unique(owner[known] * len(terms) + place[known], return_counts=True)
            row, term = np.divmod(cells, max(1, len(terms)))
            pairs = np.stack([term, times], axis=1).astype(np.int32)
            ends = np.append(0, np.cumsum(np.bincount(row, minlength=batch.num_rows)) * 8)
            bags = pa.Array.from_buffers(
                pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(pairs)]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(n, pa.int64()), bags.cast(pa.binary())], ["document", "n", "bag"]
            )

    return run


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of every entry of a column of bags."""
    pairs = np.frombuffer(b"".join(bags.to_pylist()), np.int32).reshape(-1, 2)
    return np.repeat(np.arange(len(bags)), pc.binary_length(bags).to_numpy() // 8), pairs[:, 0], pairs[:, 1]


def _document_counts(n_terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(_pairs(batch.column("bag"))[1], minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "df"])

    return run


def _best_classes(queries: Queries, weights: np.ndarray, top: int, kind: pa.DataType):
    """Score each class for each query; keep the best ones of a batch, the first document breaking ties."""

    def scores(bags: pa.Array, m: np.ndarray) -> np.ndarray:
        row, term, tf = _pairs(bags)
        tf = tf.astype(np.int64)
        part = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[row]))
        total = np.zeros((len(bags), len(queries.names)), np.int64)
        width = max(1, min(EXACT_TERMS, CELLS // max(1, len(bags)), CELLS // len(queries.names)))
        for low in range(0, len(queries.terms), width):
            bag = np.zeros((len(bags), width))
            here = (term >= low) & (term < low + width)
            bag[row[here], term[here] - low] = part[here]
            held = np.zeros((width, len(queries.names)))
            a, b = np.searchsorted(queries.holds[:, 0], [low, low + width])
            held[queries.holds[a:b, 0] - low, queries.holds[a:b, 1]] = 1
            total += (bag @ held).astype(np.int64)
        return total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, CELLS // max(len(queries.names), min(len(queries.terms), EXACT_TERMS), 1))
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column("first")))  # nulls last
            best: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            m = batch.column("m").to_numpy()
            for low in range(0, batch.num_rows, step):
                total = scores(batch.column("bag").slice(low, step), m[low : low + step])
                if len(total) > top:
                    least = np.partition(total, len(total) - top, axis=0)[len(total) - top]
                    row, query = np.nonzero((total >= np.maximum(least, 1)))
                else:
                    row, query = np.nonzero(total > 0)
                best.append((query, row + low, total[row, query]))
            query, row, score = map(np.concatenate, zip(*best, strict=True)) if best else [np.zeros(0, np.int64)] * 3
            order = np.lexsort((row, -score, query))
            query, row, score = query[order], row[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            query, row, score = (x[place < top] for x in (query, row, score))
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries.names, kind).take(pa.array(query)), pa.array(score), batch.column("documents").take(pa.array(row))],
                ["item", "score", "documents"],
            )

    return run


def rank_documents(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", top: int = 10,
) -> DataFrame:
    """(item, rank, document, score): the ``top`` documents for each item, highest score first.

    Words are lower-cased runs of ASCII digits and letters and all non-ASCII characters. A
    word weighs more the fewer documents hold it, repeats add less and less, and words of
    long documents count less. All is whole-number arithmetic, so results never depend on
    the order of sums. Equal scores are ranked by ascending ``key``, no key last. Items of
    one id are one query with all their words. NULL and empty texts have no words: such
    documents aren't ranked, and such items, like those without a match, have no rows.
    Repeated rows are ranked each. Items beyond a megabyte are searched block by block.
    """
    results = None
    for queries in _query_blocks(items, item, item_text):
        found = _search(docs.select(F.col(key).alias("document"), F.col(text).alias("text")), queries, items.schema[item], top)
        results = found if results is None else results.union(found)
    return results


def _search(docs: DataFrame, queries: Queries, item, top: int) -> DataFrame:
    kind = docs.schema["document"].dataType.simpleString()
    bags = write_and_read(docs.mapInArrow(_bags(queries.terms), f"document {kind}, n bigint, bag binary"), "word_bags")
    n_docs, n_words = bags.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = bags.select("bag").mapInArrow(_document_counts(len(queries.terms)), "term bigint, df bigint")
    weights = np.zeros(len(queries.terms), np.int64)
    for term, df in held.groupBy("term").agg(F.sum("df")).toLocalIterator():  # at most the words of one block
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    weight = F.call_function("div", 90 * F.col("n") * n_docs, F.lit(max(1, n_words)))
    like = ["digest", "m", "bag"]  # the hash brings equal bags together, the bag itself confirms it
    classes = (
        bags.where(F.length("bag") > 0).withColumn("m", 10 + weight).withColumn("digest", F.xxhash64("m", "bag"))
        .withColumn("place", F.row_number().over(Window.partitionBy(*like).orderBy(F.asc_nulls_last("document"))))
        .where(F.col("place") <= top)  # later members can't be among the best
        .groupBy(*like).agg(F.array_sort(F.collect_list(F.struct("place", "document"))).alias("documents"))
        .select("m", "bag", F.col("documents")[0]["document"].alias("first"), F.col("documents.document").alias("documents"))
    )
    best = classes.mapInArrow(
        _best_classes(queries, weights, top, to_arrow_type(item.dataType)),
        f"item {item.dataType.simpleString()}, score bigint, documents array<{kind}>",
    )
    # the first documents of the best classes hold the best documents
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("document"))
    return (
        best.select("item", "score", F.explode("documents").alias("document"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .select("item", "rank", "document", "score")
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    found = rank_documents(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("document").alias("doc_id"), "score")
