"""Scenario statistics against SQL definitions and worked examples."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from calibra.functions.periods import shift_quarter
from calibra.operators import ensemble as ops
from calibra.plans import scenario as jobs
from calibra.sources.store import fingerprint

from helpers import matches_sql, rows_of, same_rows

CASES = [
    (jobs.bad_seeds, jobs.BAD_SEEDS_SQL),
    (jobs.clean_ensemble, jobs.CLEAN_ENSEMBLE_SQL),
    (jobs.baseline_deviation, jobs.BASELINE_DEVIATION_SQL),
    (jobs.ensemble_mean, jobs.ENSEMBLE_MEAN_SQL),
    (jobs.ensemble_band, jobs.ENSEMBLE_BAND_SQL),
    (jobs.trade_share_bands, jobs.TRADE_SHARE_BANDS_SQL),
    (jobs.cumulative_deviation, jobs.CUMULATIVE_DEVIATION_SQL),
    (jobs.inflation_decomposition, jobs.INFLATION_DECOMPOSITION_SQL),
    (jobs.sector_inflation_deviation, jobs.SECTOR_INFLATION_DEVIATION_SQL),
    (jobs.aggregate_inflation_deviation, jobs.AGGREGATE_INFLATION_DEVIATION_SQL),
    (jobs.robust_range, jobs.ROBUST_RANGE_SQL),
    (jobs.sector_inflation_frames, jobs.SECTOR_INFLATION_FRAMES_SQL),
    (jobs.ensemble_quarter_labels, jobs.ENSEMBLE_QUARTER_LABELS_SQL),
    (jobs.keep_variables, jobs.KEEP_VARIABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_definition(spark, sf001, job, sql):
    matches_sql(job(spark, sf001), sf001, sql, rel=1e-7, abs_=1e-9)


@pytest.mark.parametrize("job,sql", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_odd_tables_match(spark, job, sql):
    odd = os.environ["TEST_DATA_DIR"] + "/odd"
    matches_sql(job(spark, odd), odd, sql, rel=1e-7, abs_=1e-9)


SCHEMA = "geo string, scenario int, seed bigint, t int, variable string, industry string, value double"


def _ens(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_bad_seeds_example(spark):
    g = "nominal_gdp_quarterly"
    rows = []
    for s in (0, 1, 2):
        for seed in (1, 2, 3):
            rows.append(("USA", s, seed, 0, g, None, 10.0))
            rows.append(("CAN", s, seed, 0, g, None, 10.0))
    rows += [("USA", 2, 1, 1, g, None, 0.0), ("USA", 0, 2, 1, g, None, float("inf")),
             ("USA", 1, 3, 1, g, None, -5.0), ("USA", 1, 2, 2, g, None, float("nan")),
             ("USA", 1, 1, 3, "other", None, 1.0)]
    ens = _ens(spark, rows)
    got = sorted(tuple(r) for r in ops.bad_seeds(ens).collect())
    assert got == [("USA", 1, "zero"), ("USA", 2, "missing")]
    clean = ops.clean_ensemble(ens)
    kept = sorted({(r.geo, r.seed) for r in clean.collect()})
    assert kept == [("CAN", 1), ("CAN", 2), ("CAN", 3), ("USA", 3)]


def test_missing_probe_fails(spark):
    ens = _ens(spark, [("USA", 0, 1, 0, "nominal_gdp_quarterly", None, 1.0),
                       ("USA", 1, 1, 0, "real_gdp", None, 1.0)])
    with pytest.raises(Exception, match="has rows but no"):
        ops.bad_seeds(ens).collect()
    with pytest.raises(Exception, match="has rows but no"):
        ops.clean_ensemble(ens).collect()


def test_band_examples(spark):
    rows = [("USA", 0, i, 0, "x", None, v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0])]
    rows += [("CAN", 0, i, 0, "x", None, 0.0) for i in range(10)] + [("CAN", 0, 10, 0, "x", None, 110.0)]
    rows += [("USA", 0, 99, 1, "x", None, 5.0)]
    got = {(r.geo, r.t): r for r in ops.ensemble_band(_ens(spark, rows)).collect()}
    usa = got[("USA", 0)]
    assert (usa.mean, round(usa.q10, 9), round(usa.q90, 9)) == (4.0, 1.3, 7.9)
    assert (round(usa.lower, 9), round(usa.upper, 9)) == (1.3, 7.9)
    can = got[("CAN", 0)]
    assert (can.mean, can.lower, can.upper) == (10.0, 0.0, 20.0)
    one = got[("USA", 1)]
    assert one.lower == one.upper == 5.0


def test_approx_band_rank_tolerance(spark):
    rows = [("USA", 0, i, 0, "x", None, float((i * 7919) % 1000)) for i in range(1000)]
    r = ops.ensemble_band(_ens(spark, rows), exact=False).collect()[0]
    values = sorted(float((i * 7919) % 1000) for i in range(1000))
    n = len(values)
    for p, q in ((0.1, r.q10), (0.9, r.q90)):
        k = p * (n - 1)
        lo, hi = values[max(0, int(k - 0.01 * n))], values[min(n - 1, int(k + 0.01 * n) + 1)]
        assert lo <= q <= hi


def test_cumulative_example(spark):
    rows = []
    for seed, d in ((1, 0.01), (2, 0.02)):
        for t in range(9):
            rows.append(("USA", 0, seed, t, "real_gdp_growth_quarterly", None, 0.0))
            rows.append(("USA", 1, seed, t, "real_gdp_growth_quarterly", None, d))
    r = ops.cumulative_deviation(_ens(spark, rows)).collect()[0]
    assert (r.seeds, round(r.effect, 9)) == (2, 12.0)


def test_signed_stack_example(spark):
    rows = []
    for f, v in zip(["infl_ppi_cpu_quarterly", "infl_ppi_dpl_quarterly", "infl_ppi_exp_quarterly",
                     "infl_ppi_rsd_quarterly", "infl_ppi_quarterly"], [2.0, -1.0, 3.0, -4.0, 0.0]):
        rows.append(("USA", 0, 1, 1, f, None, 0.0))
        rows.append(("USA", 1, 1, 1, f, None, v / 100))
    got = {r.component: r for r in ops.inflation_decomposition(_ens(spark, rows)).collect()}
    offsets = [got[c].offset for c in ("cost_push", "demand_pull", "expectations", "residual")]
    assert [round(o, 9) for o in offsets] == [0.0, 0.0, 2.0, -1.0]
    assert got["total"].offset is None


def test_sector_inflation_pairs_before_averaging(spark):
    f = "deflator_ppi_fg"
    rows = []
    for seed, (a, b) in ((1, (100.0, 110.0)), (2, (200.0, 200.0))):
        rows += [("USA", 0, seed, 0, f, "C16", 1.0), ("USA", 0, seed, 1, f, "C16", 1.0),
                 ("USA", 1, seed, 0, f, "C16", a), ("USA", 1, seed, 1, f, "C16", b)]
    r = ops.sector_inflation_deviation(_ens(spark, rows)).collect()[0]
    assert (r.t, round(r.deviation, 9)) == (1, 5.0)
    assert r.rank == sorted(ops.MODEL_SECTORS).index("C16") + 1


def test_robust_range_example(spark):
    f = "deflator_ppi_fg"
    rows = []
    for seed, v in enumerate([1.0, 2.0, 3.0, 10.0]):
        rows += [("USA", 0, seed, 0, f, "C16", 100.0), ("USA", 0, seed, 1, f, "C16", 100.0),
                 ("USA", 1, seed, 0, f, "C16", 100.0), ("USA", 1, seed, 1, f, "C16", 100.0 + v)]
    got = {r.t: r for r in ops.robust_range(_ens(spark, rows)).collect()}
    assert (round(got[1].low, 9), round(got[1].high, 9)) == (-2.66, 11.86)
    assert (round(got[None].low, 9), round(got[None].high, 9)) == (-2.66, 11.86)


def test_baseline_deviates_from_itself_by_zero(spark, sf001):
    dev = jobs.baseline_deviation(spark, sf001).where("scenario = 0")
    assert dev.where("deviation <> 0").count() == 0


def test_quarter_labels_round_trip(spark):
    cal = spark.createDataFrame([(0, 739617.0), (1, 734503.0)], "t int, quarters_num double")
    got = {r.t: (r.quarter_end, r.label) for r in ops.quarter_labels(cal).collect()}
    assert got == {0: (dt.date(2024, 12, 31), "2024 Q4"), 1: (dt.date(2010, 12, 31), "2010 Q4")}
    from calibra.functions.periods import to_datenum
    back = ops.quarter_labels(cal).select(to_datenum("quarter_end").alias("n")).collect()
    assert sorted(r.n for r in back) == [734503, 739617]


def test_scenario_report_has_four_tables(spark, sf001):
    rep = jobs.scenario_report(spark, sf001)
    assert {r.report for r in rep.select("report").distinct().collect()} == {
        "trade_shares", "cumulative_effects", "inflation_components", "sector_inflation"}


def _rank_window_ok(q: float, xs: list[float], p: float) -> bool:
    """True when q lies between the values at ranks p(n-1) -/+ 0.01 n of the
    sorted values xs, interpolating linearly at fractional ranks."""
    n = len(xs)

    def at(r: float) -> float:
        r = min(max(r, 0.0), n - 1.0)
        i = int(r)
        if i >= n - 1:
            return xs[-1]
        return xs[i] + (r - i) * (xs[i + 1] - xs[i])

    r, tol = p * (n - 1), 0.01 * n
    lo, hi = at(r - tol), at(r + tol)
    eps = 1e-9 * max(1.0, abs(lo), abs(hi))
    return lo - eps <= q <= hi + eps


def _check_approx_band(approx, exact, values):
    """Compare an approximate band with the exact one and the raw values per group."""
    def key(r):
        return (r.geo, r.scenario, r.variable, r.industry, r.t)

    want = {key(r): r for r in exact.collect()}
    got = {key(r): r for r in approx.collect()}
    assert got.keys() == want.keys()
    for k, g in got.items():
        w = want[k]
        assert g.seeds == w.seeds
        assert g.mean == pytest.approx(w.mean, rel=1e-12, abs=1e-12)
        xs = sorted(values[k])
        assert len(xs) == g.seeds
        assert _rank_window_ok(g.q10, xs, 0.1), (k, g.q10, xs)
        assert _rank_window_ok(g.q90, xs, 0.9), (k, g.q90, xs)
        assert g.lower == pytest.approx(g.mean - abs(g.q10 - g.mean), rel=1e-12, abs=1e-12)
        assert g.upper == pytest.approx(g.mean + abs(g.q90 - g.mean), rel=1e-12, abs=1e-12)


def _values_by_group(df):
    values: dict = {}
    for r in df.where("value IS NOT NULL").collect():
        values.setdefault((r.geo, r.scenario, r.variable, r.industry, r.t), []).append(r.value)
    return values


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_band_within_rank_tolerance(spark, folder):
    d = os.environ["TEST_DATA_DIR"] + "/" + folder
    clean = jobs.clean_ensemble(spark, d)
    _check_approx_band(jobs.ensemble_band_approx(spark, d), jobs.ensemble_band(spark, d),
                       _values_by_group(clean))


def test_approx_band_small_and_large_groups(spark):
    g = "nominal_gdp_quarterly"
    rows = [("USA", 0, s, 0, g, None, 1.0) for s in range(300)]
    # a group of four seeds, where the tolerance is below one rank
    rows += [("USA", 0, s, 1, "x", None, v) for s, v in enumerate([1.0, 2.0, 3.0, 10.0])]
    rows += [("USA", 0, s, 1, g, None, 1.0) for s in range(4)]
    # a group of 300 seeds with a NULL, where the sketch may be used
    rows += [("USA", 0, s, 2, "x", "C10", float((s * 37) % 300)) for s in range(300)]
    rows += [("USA", 0, 300, 2, "x", "C10", None)]
    rows += [("USA", 0, 300, 0, g, None, 2.0)]
    ens = _ens(spark, rows)
    approx = ops.ensemble_band(ens, exact=False)
    exact = ops.ensemble_band(ens)
    _check_approx_band(approx, exact, _values_by_group(ens))
    small = approx.where("t = 1 AND variable = 'x'").first()
    assert (small.q10, small.q90) == pytest.approx((1.3, 7.9))


def test_clean_ensemble_beyond_the_broadcast_bound(spark, sf001, monkeypatch):
    ens = spark.read.parquet(sf001 + "/ensemble.parquet")
    want = rows_of(ops.clean_ensemble(ens))
    monkeypatch.setattr(ops, "MAX_BROADCAST_SEEDS", 0)
    same_rows(rows_of(ops.clean_ensemble(ens)), want, rel=0.0, abs_=0.0)


def test_ensemble_is_cleaned_once_per_input(spark, sf0001, tmp_path, monkeypatch):
    table = f"{tmp_path}/ensemble.parquet"
    rows = spark.read.parquet(f"{sf0001}/ensemble.parquet")
    rows.write.parquet(table)
    want = rows_of(jobs.ensemble_mean(spark, str(tmp_path)))
    cleaned = []
    clean = ops.clean_ensemble
    monkeypatch.setattr(ops, "clean_ensemble", lambda *a: cleaned.append(1) or clean(*a))
    same_rows(rows_of(jobs.ensemble_mean(spark, str(tmp_path))), want)
    assert jobs.trade_share_bands(spark, str(tmp_path)).count() and not cleaned
    rows.where("seed % 2 = 0").write.mode("overwrite").parquet(table)
    seeds = jobs.clean_ensemble(spark, str(tmp_path)).agg({"seed": "max"}).first()[0]
    assert len(cleaned) == 1 and seeds % 2 == 0
    with pytest.raises(ValueError):
        fingerprint(spark.range(1).toDF("seed"))


def test_frames_of_a_country_without_fixed_limits(spark, sf0001):
    clean = jobs.clean_ensemble(spark, sf0001).where("geo = 'CAN'").withColumn("geo", F.lit("MEX"))
    got = ops.sector_inflation_frames(clean).where("scenario = 1")
    want = {r.t: (r.low, r.high) for r in ops.robust_range(clean).where("scenario = 1 AND t IS NOT NULL").collect()}
    assert want and {r.t: (r.low, r.high) for r in got.collect()} == want


def test_quarter_labels_around_a_start(spark):
    labels = spark.range(-5, 6).select(shift_quarter(2024, 4, "id").alias("label")).collect()
    assert [r.label for r in labels] == [f"{y} Q{q}" for y in (2023, 2024, 2025, 2026) for q in (1, 2, 3, 4)][2:13]


def test_kept_variables_follow_the_list(spark, sf0001):
    got = jobs.keep_variables(spark, sf0001, ["deflator_ppi_f", "absent"])
    assert {r.variable for r in got.select("variable").distinct().collect()} == {"deflator_ppi_f"}


def test_report_holds_the_values_of_its_parts(spark, sf0001):
    report = jobs.scenario_report(spark, sf0001)
    rows = lambda df, *columns: rows_of(df.select(*columns))
    part = lambda name: report.where(F.col("report") == name)
    same_rows(rows(part("trade_shares"), "geo", "scenario", "t", "item", "value", "lower", "upper"),
              rows(jobs.trade_share_bands(spark, sf0001), "importer", "scenario", "t", "origin", "mean", "lower", "upper"))
    same_rows(rows(part("cumulative_effects"), "geo", "scenario", "item", "value", "seeds"),
              rows(jobs.cumulative_deviation(spark, sf0001), "geo", "scenario", "variable", "effect", "seeds"))
    same_rows(rows(part("inflation_components"), "geo", "scenario", "t", "item", "value", "offset"),
              rows(jobs.inflation_decomposition(spark, sf0001), "geo", "scenario", "t", "component", "deviation", "offset"))
    same_rows(rows(part("sector_inflation"), "geo", "scenario", "t", "item", "value", "rank"),
              rows(jobs.sector_inflation_deviation(spark, sf0001), "geo", "scenario", "t", "industry", "deviation", "rank"))
