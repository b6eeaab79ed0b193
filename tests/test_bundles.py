"""Shard union, AR(1) estimates and bundle invariants."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from calibra.operators.estimation import ar1, growth
from calibra.plans import bundles, shards
from calibra.sources.shards import PartialUnionError, union_shards, write_united

from helpers import duck, rows_of, same_rows


def test_union_refuses_partial(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    empty = a.where("false")
    with pytest.raises(PartialUnionError):
        union_shards({1: a, 2: empty, 3: a})
    got = union_shards({1: a, 2: empty, 3: a.select("v", "k")}, allow_partial=True)
    assert sorted(tuple(r) for r in got.collect()) == [(1, "x"), (1, "x")]


def test_united_shards_are_counted_while_they_are_written(spark, tmp_path):
    flows = spark.createDataFrame([(1, "a", 1.0), (1, "a", 1.0), (2, "b", None)], "shard int, year string, v double")
    with pytest.raises(PartialUnionError):
        write_united(flows, f"{tmp_path}/all", (1, 2, 3), "year")
    with pytest.raises(PartialUnionError):
        write_united(flows, f"{tmp_path}/all", (1,), "year", allow_partial=True)
    with pytest.raises(PartialUnionError):
        write_united(flows.where("false"), f"{tmp_path}/all", (1, 2), "year", allow_partial=True)
    assert not os.path.exists(f"{tmp_path}/all")
    write_united(flows, f"{tmp_path}/all", (1, 2, 3), "year", allow_partial=True)
    assert sorted(map(str, spark.read.parquet(f"{tmp_path}/all").collect())) == [
        "Row(v=1.0, year='a')", "Row(v=1.0, year='a')", "Row(v=None, year='b')"]


def test_union_job_matches(spark, sf001):
    same_rows(rows_of(shards.union_shards(spark, sf001)), duck(sf001, shards.UNION_SHARDS_SQL))


def test_ar1_matches_least_squares(spark):
    # made-up AR(1) series for the test
    rng = np.random.default_rng(7)
    rows = []
    truth = {}
    for s, rho in (("a", 0.5), ("b", -0.3)):
        y = [0.0]
        for _ in range(199):
            y.append(0.01 + rho * y[-1] + rng.normal(0, 0.02))
        truth[s] = np.array(y)
        rows += [(s, i, float(v)) for i, v in enumerate(y)]
    rows = [r for r in rows if not (r[0] == "a" and r[1] == 50)]   # a gap breaks two pairs
    df = spark.createDataFrame(rows, "s string, period_idx int, y double")
    got = {r.s: r for r in ar1(df, ["s"]).collect()}
    for s, y in truth.items():
        keep = np.ones(len(y) - 1, bool)
        if s == "a":
            keep[[49, 50]] = False
        x, yy = y[:-1][keep], y[1:][keep]
        X = np.column_stack([np.ones_like(x), x])
        beta, res, *_ = np.linalg.lstsq(X, yy, rcond=None)
        sigma = np.sqrt(((yy - X @ beta) ** 2).sum() / (len(yy) - 2))
        assert got[s].n == len(yy)
        assert got[s].rho == pytest.approx(beta[1], rel=1e-9)
        assert got[s].intercept == pytest.approx(beta[0], rel=1e-7, abs=1e-12)
        assert got[s].sigma == pytest.approx(sigma, rel=1e-7)


def test_growth_needs_adjacent_positive_levels(spark):
    df = spark.createDataFrame([("a", 1, 100.0), ("a", 2, 110.0), ("a", 4, 120.0), ("a", 5, -1.0)],
                               "s string, period_idx int, value double")
    got = {r.period_idx: r.y for r in growth(df, ["s"]).collect()}
    assert got[1] is None and got[2] == pytest.approx(np.log(1.1)) and got[4] is None and got[5] is None


@pytest.fixture(scope="module")
def annual(spark):
    return bundles.annual_bundle(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01")


def test_annual_bundle_keys_are_unique(annual):
    keys = ["part", "variable", "geo", "counterpart", "industry", "use", "period"]
    assert annual.groupBy(*keys).count().where("count > 1").count() == 0


def test_annual_bundle_parts(annual):
    io_vars = {r.variable for r in annual.where("part = 'io'").select("variable").distinct().collect()}
    assert len(io_vars) == 16
    panels = annual.where("part = 'panels'")
    assert {r.variable for r in panels.select("variable").distinct().collect()} == {
        "capital_consumption", "fixed_assets", "dwellings", "employees", "firms"}
    assert panels.select("industry").distinct().count() == 18
    zeros = annual.where("variable = 'capital_taxes' AND geo IN ('CAN', 'EST', 'SWE')")
    assert zeros.count() == 3 * 13 and zeros.where("value <> 0").count() == 0
    exp = annual.where("variable = 'taxes_products_export'")
    assert exp.count() == 30 * 13 and exp.where("value <> 0").count() == 0
    assert annual.where("part = 'panels' AND variable = 'dwellings' AND value IS NULL").count() == 0


def test_estimation_bundle_deflators(spark, sf001):
    est = bundles.estimation_bundle(spark, sf001).where("part = 'expenditure'")
    wide = est.groupBy("geo", "period").pivot(
        "variable", ["nom_gdp_q", "real_gdp_q", "gdp_deflator_q"]).agg(F.first("value"))
    for r in wide.where("nom_gdp_q IS NOT NULL AND real_gdp_q IS NOT NULL AND real_gdp_q <> 0").collect():
        assert r.gdp_deflator_q == pytest.approx(r.nom_gdp_q / r.real_gdp_q)


def test_quarterly_bundle_has_rates_for_every_quarter(spark, sf001):
    q = bundles.quarterly_bundle(spark, sf001)
    rates = q.where("part = 'exchange_rates'")
    assert rates.count() == 30 * 60
    assert rates.where("geo = 'USA' AND value <> 1").count() == 0


def test_rules_for_sources_the_landed_tables_lack(spark, tmp_path):
    """Sources the landed tables do not carry (labour-force employees, social
    spending, the revenue table) switch on their rules when present."""
    from calibra.codes import SECTIONS
    from calibra.plans import national

    src = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    out = str(tmp_path / "tables")
    for t in ("country_codes", "io_flows", "fx_quotes", "capital_labelled", "industry_crosswalk",
              "policy_rate"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{out}/{t}.parquet")
    obs = spark.read.parquet(f"{src}/observations.parquet").withColumns(
        {"SEX": F.lit("_T"), "EXPEND_SOURCE": F.lit("_Z"), "SPENDING_TYPE": F.lit("_Z"),
         "PROGRAMME_TYPE": F.lit("_Z")})
    template = obs.first().asDict()
    stamp = F.lit("2025-06-01 00:00:00").cast("timestamp")

    def made_up(rows, schema):
        # observations made up for the test, laid over a real row's other columns
        names = [f.split()[0] for f in schema.split(", ")]
        full = [tuple({**template, **dict(zip(names, r))}[c] for c in obs.columns) for r in rows]
        return spark.createDataFrame(full, obs.schema)

    years = range(2010, 2023)
    labour = made_up([("ALFS_EMP_EES", "AUT", s, str(y), "PS", "_T", "5") for s in SECTIONS for y in years],
                     "dataset string, REF_AREA string, ACTIVITY string, TIME_PERIOD string, "
                     "UNIT_MEASURE string, SEX string, OBS_VALUE string")
    revenue = made_up([("TABLE12_REV", "KOR", "S13", "_Z", "C", tr, str(y), "XDC", "V", "123")
                       for tr in ("D5", "D91") for y in years],
                      "dataset string, REF_AREA string, SECTOR string, COUNTERPART_SECTOR string, "
                      "ACCOUNTING_ENTRY string, TRANSACTION string, TIME_PERIOD string, "
                      "UNIT_MEASURE string, PRICE_BASE string, OBS_VALUE string")
    percent = made_up([("SOCX_AGG", "USA", str(y), "PT_OTE_S13", "_Z", "ES10", "_T", "TP71", "2")
                       for y in years],
                      "dataset string, REF_AREA string, TIME_PERIOD string, UNIT_MEASURE string, "
                      "PRICE_BASE string, EXPEND_SOURCE string, SPENDING_TYPE string, "
                      "PROGRAMME_TYPE string, OBS_VALUE string")
    extended = obs.unionByName(labour).unionByName(revenue).unionByName(percent).withColumn(
        "last_update", F.when(F.col("dataset").isin("ALFS_EMP_EES", "TABLE12_REV", "SOCX_AGG"), stamp)
        .otherwise(F.col("last_update")))
    extended.write.parquet(f"{out}/observations.parquet")

    emp = national.employment_panel(spark, out)
    aut = {(r.employees, r.source) for r in emp.where(F.col("geo") == "AUT").collect()}
    assert aut == {(5000.0, "alternative")}
    benefits = national.benefit_series(spark, out)
    assert benefits.count() > 0
    bundle = bundles.annual_bundle(spark, out)
    kor = bundle.where((F.col("part") == "series") & (F.col("geo") == "KOR")
                       & F.col("variable").isin("income_tax", "capital_taxes"))
    got = {(r.variable, r.period): r.value for r in kor.collect()}
    assert got and set(got.values()) == {123.0}
    assert {p for v, p in got} == {str(y) for y in years}


def test_bundles_round_trip_through_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "bundles")
    paths = bundles.build_bundles(spark, sf0001, out)
    assert set(paths) == {"annual", "quarterly", "estimation"}
    jobs = {"annual": bundles.annual_bundle, "quarterly": bundles.quarterly_bundle,
            "estimation": bundles.estimation_bundle}
    for name, path in paths.items():
        assert os.path.isdir(os.path.join(path, "variable=usd_per_lcu"))
        back = spark.read.parquet(path).select(*bundles.BUNDLE_COLUMNS)
        same_rows(rows_of(back), rows_of(jobs[name](spark, sf0001).select(*bundles.BUNDLE_COLUMNS)),
                  rel=0.0, abs_=0.0)
    with pytest.raises(Exception):
        bundles.build_bundles(spark, sf0001, out)
