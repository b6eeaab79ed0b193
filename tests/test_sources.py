"""Landed-file readers and the ensemble reader, on small files the tests write."""

from __future__ import annotations

import gzip
import io
import os
import tarfile
import tempfile

from calibra.operators.ensemble import pct_change
from calibra.sources.ensemble import ensemble_from_arrays, ensemble_from_wide, read_ensemble
from calibra.sources.landed import read_observations, read_packed_csv

CSV = "REF_AREA,TIME_PERIOD,OBS_VALUE\nAUT,2015,1.5\nusa ,2016, 2\nBEL,2017,n.a.\n"


def test_read_observations_keeps_text(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(d, "a.csv"), "w") as f:
        f.write(CSV)
    df = read_observations(spark, d)
    assert dict(df.dtypes) == {"REF_AREA": "string", "TIME_PERIOD": "string", "OBS_VALUE": "string"}
    assert sorted(r.REF_AREA for r in df.collect()) == ["AUT", "BEL", "usa "]


def test_read_packed_csv_by_magic_bytes(spark):
    d = tempfile.mkdtemp(prefix="packed-")
    with open(os.path.join(d, "plain.csv"), "w") as f:
        f.write(CSV)
    with open(os.path.join(d, "hidden_gzip.csv"), "wb") as f:   # gzip under a .csv name
        f.write(gzip.compress(CSV.encode()))
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        data = CSV.encode()
        info = tarfile.TarInfo("table.csv")
        info.size = len(data)
        tar.addfile(info, io.BytesIO(data))
    with open(os.path.join(d, "archive.csv.tar.gz"), "wb") as f:
        f.write(buf.getvalue())
    df = read_packed_csv(spark, d, ["REF_AREA", "TIME_PERIOD", "OBS_VALUE", "MISSING"])
    rows = df.collect()
    assert len(rows) == 9
    assert {r.OBS_VALUE for r in rows} == {"1.5", " 2", "n.a."}
    assert all(r.MISSING is None for r in rows)


def test_read_ensemble_prunes_partitions(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ens-") + "/e"
    spark.read.parquet(f"{sf0001}/ensemble.parquet").write.partitionBy("geo", "scenario").parquet(out)
    df = read_ensemble(spark, out, ["USA"], [0, 2])
    assert {(r.geo, r.scenario) for r in df.select("geo", "scenario").distinct().collect()} == {
        ("USA", 0), ("USA", 2)}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_wide_and_array_fields(spark):
    wide = spark.createDataFrame([("USA", 0, 1, 0, 1.0, 2.0)],
                                 "geo string, scenario int, seed bigint, t int, gdp double, cpi double")
    long = ensemble_from_wide(wide, ["geo", "scenario", "seed", "t"], ["gdp", "cpi"])
    assert sorted((r.variable, r.value) for r in long.collect()) == [("cpi", 2.0), ("gdp", 1.0)]
    arr = spark.createDataFrame([("USA", 0, 3, [5.0, 6.0])], "geo string, scenario int, t int, v array<double>")
    got = sorted((r.seed, r.value) for r in ensemble_from_arrays(arr, ["geo", "scenario", "t"], "v", first=1)
                 .collect())
    assert got == [(1, 5.0), (2, 6.0)]


def test_pct_change_example(spark):
    df = spark.createDataFrame([("x", 0, 100.0), ("x", 1, 110.0), ("x", 2, 99.0), ("x", 4, 1.0)],
                               "k string, t int, value double")
    got = {r.t: r.pct for r in pct_change(df, ["k"]).collect()}
    assert round(got[1], 9) == 10.0 and round(got[2], 9) == -10.0 and got[4] is None and 0 not in got


def test_numeric_and_name_helpers(spark):
    from pyspark.sql import functions as F

    from calibra.functions.names import clean_column_name, clean_column_name_col
    from calibra.functions.numeric import all_present_sum, nan_to_null, safe_ratio

    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", float("nan"), 0.0), ("b", 3.0, None),
                                ("b", None, 4.0)], "k string, x double, y double")
    got = {(r.x if r.x == r.x else "nan", r.y): (r.n, r.r, r.r0) for r in df.select(
        "x", "y", nan_to_null("x").alias("n"), safe_ratio("x", "y").alias("r"),
        safe_ratio("x", "y", 0.0).alias("r0")).collect()}
    assert got[(1.0, 2.0)] == (1.0, 0.5, 0.5)
    n, r, r0 = got[("nan", 0.0)]
    assert n is None and r is None and r0 == 0.0
    assert got[(3.0, None)] == (3.0, None, None)
    sums = {r.k: r.s for r in df.groupBy("k").agg(all_present_sum("y").alias("s")).collect()}
    assert sums == {"a": 2.0, "b": None}
    names = ["TRANSACTION", "table", "OBS_VALUE", "Group"]
    cols = spark.createDataFrame([(n,) for n in names], "name string").select(
        clean_column_name_col("name").alias("clean")).collect()
    assert [r.clean for r in cols] == [clean_column_name(n) for n in names]
