"""Landing files: damaged ones are reported and disturb no other. The small files are made up for the tests."""

from __future__ import annotations

import csv
import gzip
import io
import math

import pytest

from calibra.plans.observations import land_files as land_files_job
from calibra.sources import landed
from calibra.sources.snapshot import list_tables, read_snapshot, table_names

GOOD = b"REF_AREA,Group,TIME_PERIOD,OBS_VALUE\r\nAUT,g,2015, 1.5\r\nusa ,,2016,-2e1\r\nBEL,h,2017,n.a.\r\n"
FILES = [
    ("good", "A.B", GOOD),
    ("packed under any name.csv", "A.B", gzip.compress(b'OBS_VALUE,NOTE,ref_area\n7,"a ""b"",\nc",FRA\nNaN\n\n1e999,x,y\n')),
    ("other id", "A_B", b"OBS_VALUE\n1\n1\n"),
    ("numbered id", "A_B__2", b"OBS_VALUE\n3\n"),
    ("marked", "a/b=c", "﻿OBS_VALUE,né\n4,é\n".encode()),
    ("header only", "bare", b"TIME_PERIOD,OBS_VALUE\n"),
    ("missing", "A.B", None),
    ("nothing", "A.B", b""),
    ("page", "A.B", b"<html>Service unavailable</html>\n"),
    ("cut", "A.B", gzip.compress(GOOD * 50)[:-20]),
    ("long line", "A.B", GOOD + b"1,2,3,4,5\n"),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, "path string, dataset_id string, content binary")


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("snapshots"))
    reports = landed.land_files(frame(spark, FILES).repartition(3), root, "s1")
    return root, {r.path: tuple(r)[2:] for r in reports.collect()}


def test_every_file_has_a_report(snapshot):
    reports = snapshot[1]
    failed = ("failed", 0, None, 0, 0.0)
    assert reports == {
        "good": ("read", 3, ["REF_AREA", "_Group", "TIME_PERIOD", "OBS_VALUE"], 2, -18.5),
        "packed under any name.csv": ("read", 3, ["OBS_VALUE", "NOTE", "ref_area"], 1, 7.0),
        "other id": ("read", 2, ["OBS_VALUE"], 2, 2.0),
        "numbered id": ("read", 1, ["OBS_VALUE"], 1, 3.0),
        "marked": ("read", 1, ["OBS_VALUE", "né"], 1, 4.0),
        "header only": ("empty", 0, ["TIME_PERIOD", "OBS_VALUE"], 0, 0.0),
        **{path: failed for path in ("missing", "nothing", "page", "cut", "long line")},
    }


def test_tables_hold_all_rows_by_column_name(spark, snapshot):
    root = snapshot[0]
    assert len(list_tables(spark, root, "s1")) == 4
    table = read_snapshot(spark, root, "s1", "A_B")
    rows = {(r.REF_AREA, r._Group, r.NOTE, r.OBS_VALUE) for r in table.collect()}
    assert rows == {
        ("AUT", "g", None, 1.5), ("usa ", "", None, -20.0), ("BEL", "h", None, None),
        ("FRA", None, 'a "b",\nc', 7.0), (None, None, None, None), ("y", None, "x", math.inf),
    }
    assert read_snapshot(spark, root, "s1", "A_B__2").count() == 2
    with pytest.raises(FileExistsError):
        landed.land_files(frame(spark, FILES), root, "s1")


def test_no_two_datasets_share_a_table(spark):
    ids = ["A.B", "A_B", "A_B__2", "A.B__2", "A B", "é", "ë", "1x", "_1x", "class", "class_"]
    names = {r.dataset: r.table for r in table_names(spark.createDataFrame([(i,) for i in ids], "dataset string")).collect()}
    assert len(set(names.values())) == len(ids)
    assert names["é"] == "é" and names["A.B"] != names["A_B"]


def test_damaged_files_fail_a_read_unless_skipped(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(GOOD)
    (tmp_path / "b.csv").write_bytes(b"OBS_VALUE,NOTE\n5,n\n")
    assert landed.read_observations(spark, str(tmp_path)).columns == ["NOTE", "OBS_VALUE", "REF_AREA", "TIME_PERIOD", "_Group"]
    (tmp_path / "c.csv").write_bytes(b"OBS_VALUE\n5,6\n")
    with pytest.raises(ValueError, match="c.csv"):
        landed.read_observations(spark, str(tmp_path))
    rows = landed.read_observations(spark, str(tmp_path), ["OBS_VALUE", "NOTE", "absent"], skip_damaged=True).collect()
    assert sorted(map(str, rows))[-1] == "Row(OBS_VALUE='n.a.', NOTE=None, absent=None)" and len(rows) == 4


def test_empty_table_and_many_rows(spark, tmp_path):
    assert landed.land_files(frame(spark, []), str(tmp_path), "none").count() == 0
    big = b"OBS_VALUE,k\n" + b"1,x\n" * 25_000
    assert landed.land_files(frame(spark, [("p", "d", big)]), str(tmp_path), "big").first().rows == 25_000
    assert read_snapshot(spark, str(tmp_path), "big", "d").agg({"OBS_VALUE": "sum"}).first()[0] == 25_000


def test_job_matches_a_plain_reading(spark, sf001):
    want = {}
    for r in spark.read.parquet(f"{sf001}/landed_files.parquet").collect():
        data = bytes(r.content or b"")
        try:
            text = (gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data).decode()
        except EOFError:
            text = ""
        head, *lines = list(csv.reader(io.StringIO(text, newline=""))) or [[]]
        good = "OBS_VALUE" in head and all(len(x) <= len(head) for x in lines)
        want[r.path] = ("read" if lines else "empty", len(lines)) if good else ("failed", 0)
    got = land_files_job(spark, sf001)
    assert got.columns == ["path", "dataset_id", "status", "rows", "columns", "value_count", "value_sum"]
    assert {r.path: (r.status, r.rows) for r in got.collect()} == want
    assert {s for s, _ in want.values()} == {"read", "empty", "failed"}
