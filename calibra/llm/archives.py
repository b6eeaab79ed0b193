"""Web archives (WARC) and one ordered index of all captures in them.

Pages are written as WARC records by Spark's text writer, so any store that Spark reaches
will do and a lost task is written again. Reading the archives gives one run of captures
per file, sorted by URL key and time. The runs are cut at common bounds, and the pieces
between two bounds are merged with a loser tree: the parts, in order, are the history of
every URL.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra.session import checkpoint_dir, cut_lineage, fresh_dir
from calibra.sources.tables import load

CAPTURE = (
    "url_key string, captured_at string, page_id bigint, url string, payload_bytes bigint, payload_digest string, "
    "file string, offset bigint"
)
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def write_archives(
    pages: DataFrame, path: str, captured_at: Column, key: str = "page_id", url: str = "url", payload: str = "html",
    records_per_file: int = 5000,
) -> None:
    """Write each row of ``pages`` as a WARC response record under ``path`` (gzip).

    A NULL payload is empty, a NULL URL is written as an empty one. Line breaks inside a
    URL are percent-encoded, so they cannot end its header.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    target = F.regexp_replace(F.regexp_replace(F.coalesce(F.col(url), F.lit("")), "\r", "%0D"), "\n", "%0A")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col(key).cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), target,
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(body) + len(_HTTP)).cast("string"),
        F.lit("\r\n\r\n" + _HTTP), body,
    )
    (
        pages.select(record.alias("value")).write
        .option("compression", "gzip").option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def url_key(url: str) -> str:
    """The URL with its host reversed, so that captures of a site sort together."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Headers, payload and offset of every record of an unpacked archive."""
    place = 0
    while (end := data.find(b"\r\n\r\n", place)) >= 0:
        lines = data[place:end].decode("utf-8", "replace").split("\r\n")
        headers = {k.lower(): v for k, _, v in (x.partition(": ") for x in lines[1:])}
        start, length = end + 4, int(headers["content-length"])
        block = data[start : start + length]
        yield headers, block[block.find(b"\r\n\r\n") + 4 :], place
        place = start + length + 4


def _captures(name: str, content: bytes) -> list[tuple]:
    """The captures of one archive file, sorted: a run."""
    found = []
    for headers, payload, offset in read_records(gzip.decompress(content)):
        key = headers["warc-record-id"].removeprefix("<urn:page:").removesuffix(">")
        url = headers["warc-target-uri"]
        found.append((
            url_key(url), headers["warc-date"], int(key) if key else None, url, len(payload),
            hashlib.sha256(payload).hexdigest(), name, offset,
        ))
    return sorted(found, key=_order)


def _order(capture: tuple) -> tuple:
    """URL key, time, then the place in the archives, which no two captures share."""
    return capture[0], capture[1], capture[6], capture[7]


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the run that lost there,
    so the next capture costs one comparison per level."""
    size = len(runs)
    if not size:
        return
    heads: list[tuple | None] = [next(r, None) for r in runs]
    keys = [None if h is None else _order(h) for h in heads]

    def wins(a: int, b: int) -> bool:
        if keys[a] is None or keys[b] is None:
            return keys[b] is None
        return keys[a] <= keys[b]

    losers = [-1] * size
    winners = [-1] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    best = winners[1] if size > 1 else 0
    while (head := heads[best]) is not None:
        yield head
        heads[best] = next(runs[best], None)
        keys[best] = None if heads[best] is None else _order(heads[best])
        node = (best + size) // 2
        while node:
            if wins(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _rows(captures: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*captures, strict=True), schema, strict=True)], schema=schema
    )


_ARROW = pa.schema([
    (name, pa.int64() if kind == "bigint" else pa.string())
    for name, kind in (f.split() for f in CAPTURE.split(", "))
])


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """One row for every capture in the archives under ``path``; each file is a sorted run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = _captures(batch.column("path")[i].as_py().rsplit("/", 1)[-1], batch.column("content")[i].as_py())
                if found:
                    yield _rows(found, _ARROW)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    return files.mapInArrow(run, CAPTURE)


def merge_index(captures: DataFrame, rows_per_part: int = 200_000) -> DataFrame:
    """All captures in global order of URL key and time, with ``part`` and ``place`` in it.

    The runs are cut at bounds that Spark samples from the keys. A task receives the
    pieces of all runs between two bounds, one run after another, and merges them. A URL
    with very many captures is cut by time, so no part grows with it.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for capture in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                runs.setdefault(capture[6], []).append(capture)
        held: list[tuple] = []
        place = 0
        # Spark keeps the order inside a run only as long as its file is read by one task
        ordered = [iter(r if all(_order(a) <= _order(b) for a, b in zip(r, r[1:], strict=False)) else sorted(r, key=_order)) for r in runs.values()]
        for capture in merge_runs(ordered):
            held.append((*capture, place))
            place += 1
            if len(held) == 10_000:
                yield _rows(held, schema)
                held = []
        if held:
            yield _rows(held, schema)

    schema = _ARROW.append(pa.field("place", pa.int64()))
    parts = max(1, -(-captures.count() // rows_per_part))
    ranged = captures.repartitionByRange(max(parts, 4), "url_key", "captured_at", "file", "offset")
    return ranged.mapInArrow(merge, f"{CAPTURE}, place bigint").withColumn("part", F.spark_partition_id())


def mark_revisits(captures: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``captures`` with ``record_type`` and ``refers_to``.

    Of captures with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest page id is the response and the others revisit it. Rows that share that
    smallest id are all responses; a NULL id comes last.
    """
    firsts = (
        captures.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    later = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    return (
        captures.join(firsts, "payload_digest", "left")
        .withColumn("record_type", F.when(later, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(later, F.col("first_page")))
        .drop("first_page")
    )


def capture_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and index every capture.

    The pages carry no capture time; each is dated by its number, in seconds.
    """
    checkpoint_dir(spark)
    path = fresh_dir(spark, "archives")
    seconds = F.coalesce(F.col("page_id"), F.lit(0)) + 1_700_000_000
    write_archives(load(spark, data_dir, "pages"), path, F.timestamp_seconds(seconds))
    captures = cut_lineage(read_runs(spark, path))
    return mark_revisits(merge_index(captures)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "part", "place",
    )
