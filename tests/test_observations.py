"""Observation typing, revisions, quarantine, inventory, names and ingest."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from calibra.functions.names import clean_column_name, clean_table_name
from calibra.operators import revisions as rev
from calibra.plans import observations as jobs
from calibra.plans import refreshes
from calibra.sources import snapshot as snap
from calibra.sources.current import CurrentValues

from helpers import duck, matches_sql, rows_of, same_rows


@pytest.mark.parametrize("job,sql", [
    (jobs.typed_observations, jobs.TYPED_OBSERVATIONS_SQL),
    (jobs.latest_revisions, jobs.LATEST_REVISIONS_SQL),
    (jobs.quarantine_bad_observations, jobs.QUARANTINE_BAD_OBSERVATIONS_SQL),
    (jobs.snapshot_inventory, jobs.SNAPSHOT_INVENTORY_SQL),
    (jobs.sanitize_names, jobs.SANITIZE_NAMES_SQL),
    (jobs.ingest_snapshot, jobs.INGEST_SNAPSHOT_SQL),
    (jobs.revision_summary, jobs.REVISION_SUMMARY_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql_definition(spark, sf001, job, sql):
    matches_sql(job(spark, sf001), sf001, sql)


def test_odd_tables_match(spark):
    odd = os.environ["TEST_DATA_DIR"] + "/odd"
    matches_sql(jobs.latest_revisions(spark, odd), odd, jobs.LATEST_REVISIONS_SQL)
    matches_sql(jobs.quarantine_bad_observations(spark, odd), odd,
                jobs.QUARANTINE_BAD_OBSERVATIONS_SQL)
    matches_sql(jobs.revision_summary(spark, odd), odd, jobs.REVISION_SUMMARY_SQL)


def test_name_rules():
    assert clean_table_name("a.b@c,1.0") == "a_b_c_1_0"
    assert clean_table_name("9x") == "_9x"
    assert clean_table_name("class") == "class_"
    assert clean_column_name("Transaction") == "_Transaction"
    assert clean_column_name("REF_AREA") == "REF_AREA"


SCHEMA = ("snapshot string, dataset string, FREQ string, REF_AREA string, SECTOR string, "
          "COUNTERPART_SECTOR string, ACCOUNTING_ENTRY string, TRANSACTION string, "
          "INSTR_ASSET string, ACTIVITY string, EXPENDITURE string, UNIT_MEASURE string, "
          "PRICE_BASE string, ADJUSTMENT string, MATURITY string, CURRENCY_DENOM string, "
          "DEBT_BREAKDOWN string, TIME_PERIOD string, OBS_VALUE string, last_update timestamp")


def _obs(spark, rows):
    base = ["S", "T1", "A", "AUT", "S1", "S1", "_Z", "P51C", "_Z", "A", "_Z", "XDC", "V",
            "_Z", "_Z", "_Z", "_Z"]
    full = [tuple(base[:3]) + (r[0],) + tuple(base[4:]) + (r[1], r[2], r[3]) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_revision_order(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    obs = _obs(spark, [
        ("AUT", "2015", "1.0", t1), ("AUT", "2015", "2.0", t2), ("AUT", "2015", "n.a.", t2),
        ("AUT", "2015", " 3.5", t2),      # tie on time: larger value wins
        ("BEL", "2015", None, t2), ("BEL", "2015", "7", t1),   # missing loses only on ties
        ("CZE", "2015", "", t1), ("CZE", "2015", "", t1),
    ])
    got = {r.REF_AREA: (r.v, r.versions) for r in rev.latest_values(obs).collect()}
    assert got == {"AUT": (3.5, 4), "BEL": (None, 2), "CZE": (None, 2)}


def test_current_values_upserts_are_idempotent(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    path = tempfile.mkdtemp(prefix="cv-") + "/table"
    table = CurrentValues(spark, path)
    table.upsert(_obs(spark, [("AUT", "2015", "1", t2)]), 0)
    table.upsert(_obs(spark, [("AUT", "2015", "9", t1), ("BEL", "2015", "4", t1)]), 1)
    table.upsert(_obs(spark, [("AUT", "2015", "9", t1), ("BEL", "2015", "4", t1)]), 1)
    got = {r.REF_AREA: (r.v, r.versions) for r in table.read().collect()}
    assert got == {"AUT": (1.0, 2), "BEL": (4.0, 1)}


def test_quarantine_keeps_one_clean_copy(spark):
    t1 = dt.datetime(2024, 1, 1)
    obs = _obs(spark, [("AUT", "2015", "1", t1)] * 5 + [("AUT", "2016", "x", t1)] * 2
               + [("AUT", "15", "1", t1), ("AUT", "2017", " 0", t1)]).repartition(3)
    clean, bad = rev.quarantine(obs)
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["exact_repeat"] * 4 + ["period_format"] + ["value_text"] * 2
    assert clean.count() == 2
    assert clean.count() + bad.count() == obs.count()


def test_unknown_snapshot_fails(spark, sf001):
    with pytest.raises(ValueError):
        jobs.snapshot_inventory(spark, sf001, ["1999-01-01T00-00"])


def test_ingest_round_trip_and_refusal(spark, sf0001):
    root = tempfile.mkdtemp(prefix="snap-")
    obs = spark.read.parquet(f"{sf0001}/observations.parquet")
    s = obs.agg(F.max("snapshot")).first()[0]
    result = snap.ingest(obs, root, s)
    assert {r.status for r in result.status.collect()} == {"saved"}
    names = snap.list_tables(spark, root, s)
    assert "TABLE6" in names
    assert snap.list_snapshots(spark, root) == [s]
    t6 = snap.read_snapshot(spark, root, s, "TABLE6")
    assert "_TRANSACTION" in t6.columns and dict(t6.dtypes)["OBS_VALUE"] == "double"
    assert t6.count() == obs.where("dataset = 'TABLE6'").count()
    with pytest.raises(FileExistsError):
        snap.ingest(obs, root, s)
    with pytest.raises(FileNotFoundError):
        snap.read_snapshot(spark, root, "missing")


def test_save_table_skips_empty(spark):
    path = tempfile.mkdtemp(prefix="save-") + "/t"
    assert snap.save_table(spark.range(3), path)
    assert not snap.save_table(spark.range(0), path)
    assert spark.read.parquet(path).count() == 3


def test_ingest_isolates_a_failing_dataset(spark, sf0001, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    root = tempfile.mkdtemp(prefix="snap-fail-")
    obs = spark.read.parquet(f"{sf0001}/observations.parquet")
    s = obs.agg(F.max("snapshot")).first()[0]

    def failing_partition_by(self, *cols):
        raise RuntimeError("simulated write failure")

    real_save = snap.save_table

    def save_or_fail(df, path):
        if path.endswith("table=TABLE6"):
            raise RuntimeError("simulated failure of one dataset")
        return real_save(df, path)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", failing_partition_by)
    monkeypatch.setattr(snap, "save_table", save_or_fail)
    result = snap.ingest(obs, root, s)
    status = {r.dataset: r.status for r in result.status.collect()}
    assert status["TABLE6"] == "failed"
    assert {v for k, v in status.items() if k != "TABLE6"} == {"saved"}
    monkeypatch.undo()
    assert "TABLE6" not in snap.list_tables(spark, root, s)
    assert snap.read_snapshot(spark, root, s, "TABLE3").count() == obs.where("dataset = 'TABLE3'").count()


def test_unfinished_batches_are_left_out(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    path = tempfile.mkdtemp(prefix="cv-broken-") + "/table"
    table = CurrentValues(spark, path)
    table.upsert(_obs(spark, [("AUT", "2015", "1", t1)]), 0)
    os.makedirs(f"{path}/batches/000000000001")  # a write that broke off leaves no _SUCCESS
    assert [(r.REF_AREA, r.v) for r in table.read().collect()] == [("AUT", 1.0)]
    table.upsert(_obs(spark, [("AUT", "2015", "5", t2)]), 1)
    assert [(r.REF_AREA, r.v, r.versions) for r in table.read().collect()] == [("AUT", 5.0, 2)]


def test_cells_differ_in_further_dimensions(spark):
    rows = _obs(spark, [("AUT", "2015", "1", dt.datetime(2024, 1, 1))])
    both = rows.withColumn("SEX", F.lit("F")).union(rows.withColumn("SEX", F.lit("M")))
    table = CurrentValues(spark, tempfile.mkdtemp(prefix="cv-sex-") + "/table")
    table.upsert(both, 0)
    assert table.read().count() == 2


def test_a_rerun_changes_nothing(spark, sf0001, tmp_path):
    one = sorted(map(str, jobs.latest_revisions(spark, sf0001, table_path=str(tmp_path / "t")).collect()))
    assert one == sorted(map(str, jobs.latest_revisions(spark, sf0001, table_path=str(tmp_path / "t")).collect()))


def test_datasets_with_one_clean_name_stay_apart(spark):
    names = spark.createDataFrame([("A.B",), ("A_B",), ("C",)], "dataset string")
    assert {r.dataset: r.table for r in snap.table_names(names).collect()} == {"A.B": "A_B", "A_B": "A_B__2", "C": "C"}


def test_changes_between_refreshes_match_their_sql(spark, sf001):
    same_rows(rows_of(refreshes.refresh_changes(spark, sf001)), duck(sf001, refreshes.REFRESH_CHANGES_SQL))


def test_revision_summary_example(spark):
    # the cell, its values and update times are made up for the test
    cell = ("TABLE3", "A", "AUT", "S1", "S1", "B", "POP", "_Z", "_T", "_Z", "PS", "V", "N", "_Z", "_T",
            "_Z", "2015")
    other = cell[:-1] + ("2016",)
    t = [dt.datetime(2025, 1, d) for d in range(1, 5)]
    rows = [
        ("s1",) + cell + ("10", t[0]), ("s1",) + cell + ("n.a.", t[1]), ("s1",) + cell + ("14", t[1]),
        ("s1",) + other + ("7", t[0]), ("s1",) + other + ("7", t[0]),
        ("s2",) + cell + (None, t[2]), ("s2",) + cell + ("3", t[3]),
    ]
    cols = ["snapshot", *rev.CELL_COLUMNS, "OBS_VALUE", "last_update"]
    got = {r.snapshot: r for r in rev.revision_summary(spark.createDataFrame(rows, cols)).collect()}
    s1, s2 = got["s1"], got["s2"]
    assert (s1.cells, s1.revised_cells, s1.changed_cells) == (2, 2, 1)
    assert (s1.mean_abs_revision, s1.max_abs_revision) == (2.0, 4.0)
    assert (s2.cells, s2.revised_cells, s2.changed_cells) == (1, 1, 1)
    assert s2.mean_abs_revision is None


def test_quarantine_job_with_nothing_to_quarantine(spark, tmp_path):
    # one observation, made up for the test
    cell = ("TABLE3", "A", "AUT", "S1", "S1", "B", "POP", "_Z", "_T", "_Z", "PS", "V", "N", "_Z", "_T",
            "_Z", "2015")
    rows = [("s1",) + cell + ("10", dt.datetime(2025, 1, 1))]
    cols = ["snapshot", *rev.CELL_COLUMNS, "OBS_VALUE", "last_update"]
    src = tmp_path / "tables"
    spark.createDataFrame(rows, cols).write.parquet(str(src / "observations.parquet"))
    out = jobs.quarantine_bad_observations(spark, str(src), str(tmp_path / "out"))
    assert out.count() == 0
    assert "reason" in out.columns
    clean = spark.read.parquet(str(tmp_path / "out" / "status=clean"))
    assert clean.count() == 1
