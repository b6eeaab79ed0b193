"""Readers for landed source files, whatever their packing and column order.

Files arrive as CSV with a header, plain, packed by gzip or as the first member of a tar
archive. Each file is read by its own header in one pass over the file contents and gets a
report; a damaged file yields a report but no rows, and never disturbs another file.
"""

from __future__ import annotations

import csv
import gzip
import io
import math
import re
import tarfile
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra.functions.names import clean_column_name
from calibra.session import fresh_dir, write_and_read
from calibra.sources import fs
from calibra.sources.snapshot import table_names

GZIP_MAGIC = b"\x1f\x8b"
VALUE = "OBS_VALUE"
# A decimal number, with an exponent or without.
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
DAMAGED = (OSError, EOFError, zlib.error, csv.Error, tarfile.TarError)
ROWS_AT_A_TIME = 10_000
# Tables written at the same time; each is a Spark job of its own.
WRITERS = 8

REPORT = pa.struct([
    ("status", pa.string()), ("columns", pa.list_(pa.string())), ("rows", pa.int64()),
    ("value_count", pa.int64()), ("value_sum", pa.float64()),
])
PARSED = ("path string, dataset_id string, fields map<string, string>, report struct<status: string, "
          "columns: array<string>, rows: bigint, value_count: bigint, value_sum: double>")


def _lines(content: bytes) -> Iterator[list[str]]:
    """The lines of a file that hold anything, split into fields; unpacked as they are read."""
    raw = io.BytesIO(content)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw) if content[:2] == GZIP_MAGIC else raw)
    if stream.peek(512)[257:262] == b"ustar":
        archive = tarfile.open(fileobj=stream, mode="r:")
        stream = next((archive.extractfile(m) for m in archive if m.isfile()), io.BytesIO())
    csv.field_size_limit(1 << 31)
    yield from filter(None, csv.reader(io.TextIOWrapper(stream, "utf-8-sig", errors="replace", newline="")))


def _report(content: bytes | None, value: str) -> dict:
    """Status, columns and value statistics of a file, from a reading that keeps no rows."""
    failed = {"status": "failed", "columns": None, "rows": 0, "value_count": 0, "value_sum": 0.0}
    rows, values = 0, []
    try:
        lines = _lines(content or b"")
        header = next(lines, [])
        if value not in header:
            return failed
        place = header.index(value)
        for line in lines:
            if len(line) > len(header):
                return failed
            rows += 1
            text = line[place].strip() if place < len(line) else ""
            if re.fullmatch(NUMBER, text) and math.isfinite(float(text)):
                values.append(float(text))
    except DAMAGED:
        return failed
    columns = [clean_column_name(c) for c in header]
    return {"status": "read" if rows else "empty", "columns": columns, "rows": rows,
            "value_count": len(values), "value_sum": math.fsum(values)}


def parse_files(files: DataFrame, value: str = VALUE) -> DataFrame:
    """Rows and reports of landed files (``path``, ``dataset_id``, ``content``), in one pass.

    Each data line becomes a row whose ``fields`` map column names to landed text; each file
    also gets one row with its ``report``. A file is ``failed`` without rows when it is NULL,
    empty or damaged, lacks the column ``value``, or has a line with more fields than its
    header; ``empty`` when it has a header only; else ``read``. Missing fields are NULL.
    """
    def rows_of(path: str, dataset: str, report: dict, lines: Sequence[list[str]]) -> pa.RecordBatch:
        names, n = report["columns"], len(lines)
        texts = chain.from_iterable(line + [None] * (len(names) - len(line)) for line in lines)
        fields = pa.MapArray.from_arrays(
            pa.array(range(0, (n + 1) * len(names), len(names)), pa.int32()),
            pa.array(names * n, pa.string()), pa.array(texts, pa.string()))
        return pa.RecordBatch.from_arrays(
            [pa.array([path] * n), pa.array([dataset] * n, pa.string()), fields, pa.nulls(n, REPORT)],
            ["path", "dataset_id", "fields", "report"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, dataset, content in zip(*batch.columns, strict=True):
                path, dataset, content = path.as_py(), dataset.as_py(), content.as_py()
                report = _report(content, value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path], pa.string()), pa.array([dataset], pa.string()),
                     pa.nulls(1, pa.map_(pa.string(), pa.string())), pa.array([report], REPORT)],
                    ["path", "dataset_id", "fields", "report"])
                if report["status"] == "read":
                    lines = _lines(content)
                    next(lines)
                    for part in batched(lines, ROWS_AT_A_TIME):
                        yield rows_of(path, dataset, report, part)

    return files.select("path", "dataset_id", "content").mapInArrow(run, PARSED)


def _files_at(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    found = spark.read.format("binaryFile").load(paths if isinstance(paths, str) else list(paths))
    return found.select("path", F.lit("").alias("dataset_id"), "content")


def read_packed_csv(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The named columns of CSV files as text, packed or not; NULL where a file lacks one.

    Damaged files have no rows here; ``parse_files`` reports them.
    """
    rows = parse_files(_files_at(spark, paths)).where("fields IS NOT NULL")
    return rows.select(*(F.col("fields")[c].alias(c) for c in columns))


def read_observations(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] | None = None,
                      skip_damaged: bool = False) -> DataFrame:
    """All rows of headed SDMX-CSV files as text, matched by column name.

    Files may order their columns differently or lack some (NULL there). Codes keep their
    case and spacing; values are typed later. ``columns`` picks columns, by default all that
    any file has. A damaged file fails the read, unless ``skip_damaged`` leaves it out.
    """
    parsed = write_and_read(parse_files(_files_at(spark, paths)), "parsed_files")
    reports = parsed.where("report IS NOT NULL").select("path", "report.*")
    damaged = [r.path for r in reports.where("status = 'failed'").select("path").limit(10).collect()]
    if damaged and not skip_damaged:
        raise ValueError(f"damaged files: {damaged}")
    if columns is None:
        found = reports.select(F.explode("columns").alias("name")).distinct().orderBy("name")
        columns = [r.name for r in found.collect()]
    return parsed.where("fields IS NOT NULL").select(*(F.col("fields")[c].alias(c) for c in columns))


def _typed(name: str, spellings: list[str]) -> Column:
    """A table's column from all spellings that differ in case only; the value as a number."""
    text = F.coalesce(*(F.col("fields")[s] for s in spellings))
    if name != VALUE:
        return text.alias(name)
    return F.when(F.trim(text).rlike(f"^{NUMBER}$"), F.trim(text).cast("double")).alias(name)


def land_files(files: DataFrame, root: str, snapshot: str) -> DataFrame:
    """Load landed files into one table per dataset under ``<root>/<snapshot>``; report on each file.

    The files are parsed once. A table holds all rows of its dataset's files, matched by
    column name; datasets without rows get no table. Datasets whose ids become equal as
    table names stay apart. Tables are written independently: if some fail, the others are
    finished first. Refuses a snapshot folder that already exists.
    """
    spark = files.sparkSession
    target = f"{root.rstrip('/')}/{snapshot}"
    if fs.exists(spark, target):
        raise FileExistsError(f"snapshot {snapshot!r} already exists under {root}")
    staged = fresh_dir(spark, "parsed_files")
    parse_files(files).write.partitionBy("dataset_id").parquet(staged)
    parsed = spark.read.schema(PARSED).parquet(staged)
    reports = parsed.where("report IS NOT NULL").select("path", "dataset_id", "report.*")
    names = table_names(files.select(F.col("dataset_id").alias("dataset")).distinct())
    tables = (
        reports.where("rows > 0").select("dataset_id", F.explode("columns").alias("name")).distinct()
        .groupBy("dataset_id").agg(F.array_sort(F.collect_list("name")).alias("columns"))
        .join(names, F.col("dataset_id") == F.col("dataset")).collect()
    )

    def write(table) -> Exception | None:
        spellings: dict[str, list[str]] = defaultdict(list)
        for name in table.columns:
            spellings[name.upper()].append(name)
        rows = parsed.where((F.col("dataset_id") == table.dataset_id) & F.col("fields").isNotNull())
        try:
            rows.select(*(_typed(s[0], s) for s in spellings.values())).write.parquet(f"{target}/table={table.table}")
        except Exception as error:  # the other datasets are written first
            return error

    with ThreadPoolExecutor(WRITERS) as pool:
        failed = {t.dataset_id: e for t, e in zip(tables, pool.map(write, tables), strict=True) if e}
    if failed:
        raise RuntimeError(f"datasets not written: {sorted(failed)}") from next(iter(failed.values()))
    return reports.select("path", "dataset_id", "status", "rows", "columns", "value_count", "value_sum")
