"""National-accounts series, panels and repairs against SQL definitions and worked examples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from calibra.operators import fx as fxops
from calibra.operators import repair as rp
from calibra.plans import national as jobs
from calibra.sources.dimensions import Member

from helpers import matches_sql, rows_of

CASES = [
    (jobs.population_series, jobs.POPULATION_SERIES_SQL),
    (jobs.expenditure_deflators, jobs.EXPENDITURE_DEFLATORS_SQL),
    (jobs.combined_series, jobs.COMBINED_SERIES_SQL),
    (jobs.series_coverage, jobs.SERIES_COVERAGE_SQL),
    (jobs.ordered_series, jobs.ORDERED_SERIES_SQL),
    (jobs.balance_sheet_series, jobs.BALANCE_SHEET_SERIES_SQL),
    (jobs.industry_panel, jobs.INDUSTRY_PANEL_SQL),
    (jobs.merge_sections_r_s, jobs.MERGE_SECTIONS_R_S_SQL),
    (jobs.extrapolate_last_year, jobs.EXTRAPOLATE_LAST_YEAR_SQL),
    (jobs.industry_shares, jobs.INDUSTRY_SHARES_SQL),
    (jobs.donor_allocation, jobs.DONOR_ALLOCATION_SQL),
    (jobs.fill_gaps_nearest, jobs.FILL_GAPS_NEAREST_SQL),
    (jobs.firms_from_employees, jobs.FIRMS_FROM_EMPLOYEES_SQL),
    (jobs.reallocate_sections, jobs.REALLOCATE_SECTIONS_SQL),
    (jobs.split_by_weight, jobs.SPLIT_BY_WEIGHT_SQL),
    (jobs.canada_capital_consumption, jobs.CANADA_CAPITAL_CONSUMPTION_SQL),
    (jobs.zero_series, jobs.ZERO_SERIES_SQL),
    (jobs.exchange_rates, jobs.EXCHANGE_RATES_SQL),
    (jobs.policy_rate_quarterly, jobs.POLICY_RATE_QUARTERLY_SQL),
    (jobs.pivot_periods, jobs.PIVOT_PERIODS_SQL),
    (jobs.extend_linear, jobs.EXTEND_LINEAR_SQL),
    (jobs.annual_to_quarterly, jobs.ANNUAL_TO_QUARTERLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_definition(spark, sf001, job, sql):
    matches_sql(job(spark, sf001), sf001, sql, rel=1e-9, abs_=1e-6)


def test_balance_sheets_keep_every_maturity_and_the_australian_stocks(spark, sf001):
    rows = jobs.balance_sheet_series(spark, sf001).collect()
    assert len({(r.geo, r.variable, r.maturity, r.period) for r in rows}) == len(rows)
    assert {r.variable for r in rows if r.geo == "AUS"} >= {"households_cash_q", "firm_cash_q", "firm_debt_q", "bank_equity_q"}
    assert {r.maturity for r in rows if r.variable == "households_cash_q"} == {"S", "L", "T"}
    assert {r.maturity for r in rows if r.variable in ("firm_debt_q", "gov_debt_q")} == {"T"}


# The wage and government-debt series are too short at sf0.01 to extend or
# interpolate, so these two are also checked where the series are long.
@pytest.mark.parametrize("job,sql", CASES[-2:], ids=[c[0].__name__ for c in CASES[-2:]])
def test_matches_sql_on_long_series(spark, sf01, job, sql):
    got = job(spark, sf01)
    assert got.count() > 0
    matches_sql(got, sf01, sql, rel=1e-9, abs_=1e-6)


@pytest.mark.parametrize("job,sql", CASES[:3] + CASES[5:6] + CASES[11:13],
                         ids=lambda x: getattr(x, "__name__", "sql"))
def test_larger_scale_matches(spark, job, sql):
    import os
    sf = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    matches_sql(job(spark, sf), sf, sql, rel=1e-9, abs_=1e-6)


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_fill_nearest_example(spark):
    vals = [None, 10.0, None, 30.0, None, None, 60.0, None]
    df = _df(spark, [("X", "A", 2000 + i, v) for i, v in enumerate(vals)],
             "geo string, section string, year int, employees double")
    out = rp.fill_nearest(df, ["geo", "section"], "year", "employees", "filled").orderBy("year")
    got = [(r.employees, r.filled) for r in out.collect()]
    assert [g[0] for g in got] == [10, 10, 10, 30, 30, 60, 60, 60]
    assert [g[1] for g in got] == [v is None for v in vals]
    twice = rp.fill_nearest(out.drop("filled"), ["geo", "section"], "year", "employees")
    assert [r.employees for r in twice.orderBy("year").collect()] == [10, 10, 10, 30, 30, 60, 60, 60]


def test_firms_rounding_example(spark):
    df = _df(spark, [(25.0,), (35.0,), (14.6,), (None,)], "employees double")
    got = [(r.employees, r.firms) for r in rp.firms_from_employees(df).collect()]
    assert got == [(25.0, 2.0), (35.0, 4.0), (15.0, 2.0), (0.0, 0.0)]


def test_merge_example(spark):
    df = _df(spark, [("X", "v", "R", 1, 3.0), ("X", "v", "S", 1, 4.0), ("X", "v", "A", 1, 1.0),
                     ("X", "v", "R", 2, 3.0), ("X", "v", "S", 2, None)],
             "geo string, variable string, section string, year int, value double")
    got = sorted(rows_of(rp.merge_categories(df, {"R_S": ("R", "S")}).select("section", "year", "value")),
                 key=str)
    assert got == sorted([("A", 1, 1.0), ("R_S", 1, 7.0), ("R_S", 2, None)], key=str)


def test_extrapolate_example(spark):
    rows = []
    for s, vals in (("A", (10.0, 12.0, 99.0)), ("S", (5.0, 6.0, 0.0))):
        rows += [("GBR", "fixed_assets", s, 2020 + i, v) for i, v in enumerate(vals)]
    rows += [("FRA", "fixed_assets", "S", 2022, 0.0), ("FRA", "fixed_assets", "S", 2021, 1.0),
             ("FRA", "fixed_assets", "S", 2020, 1.0)]
    df = _df(spark, rows, "geo string, variable string, section string, year int, value double")
    out = rp.extrapolate_last_year(df, [("GBR", "fixed_assets", "S")], 2022)
    got = {(r.geo, r.section): r.value for r in out.where("year = 2022").collect()}
    assert got == {("GBR", "A"): 14.0, ("GBR", "S"): 7.0, ("FRA", "S"): 0.0}


def test_extend_linear_example(spark):
    df = _df(spark, [("USA", 2020, 100.0), ("USA", 2021, 110.0), ("USA", 2022, 125.0),
                     ("CAN", 2022, 5.0)], "geo string, year int, value double")
    got = sorted(tuple(r) for r in rp.extend_linear(df, ["geo"]).collect())
    assert got == [("CAN", 2022, 5.0, False), ("USA", 2020, 100.0, False), ("USA", 2021, 110.0, False),
                   ("USA", 2022, 125.0, False), ("USA", 2023, 140.0, True)]


def test_annual_to_quarterly_example(spark):
    anchors = _df(spark, [("KOR", 4 * y + 3, v) for y, v in ((2011, 100.0), (2012, 140.0), (2013, 220.0))],
                  "geo string, period_idx int, value double")
    out = rp.annual_to_quarterly(anchors, ["geo"], 4 * 2010, 4 * 2014 + 3)
    got = [round(r.value, 9) for r in out.orderBy("period_idx").collect()]
    assert got == [30, 40, 50, 60, 70, 80, 90, 100, 110, 120, 130, 140, 160, 180, 200, 220,
                   240, 260, 280, 300]
    one = rp.annual_to_quarterly(anchors.limit(1), ["geo"], 4 * 2010, 4 * 2014 + 3)
    assert one.count() == 0


def test_split_examples(spark):
    panel = _df(spark, [("AUS", "v", "D", 1, 100.0), ("AUS", "v", "E", 1, 7.0), ("AUS", "v", "A", 1, 1.0),
                        ("AUS", "v", "D", 2, 100.0), ("AUS", "v", "E", 2, 7.0)],
                "geo string, variable string, section string, year int, value double")
    w = _df(spark, [("AUS", 1, "D", 30.0), ("AUS", 1, "E", 10.0), ("AUS", 2, "D", 0.0), ("AUS", 2, "E", 0.0)],
            "geo string, year int, section string, weight double")
    got = {(r.section, r.year): r.value for r in rp.split_by_weight(panel, w, "D", "E").collect()}
    assert got == {("A", 1): 1.0, ("D", 1): 75.0, ("E", 1): 25.0, ("D", 2): 100.0, ("E", 2): 0.0}
    nulls = {(r.section, r.year): r.value
             for r in rp.split_by_weight(panel, w, "D", "E", on_zero=None).collect()}
    assert nulls[("D", 2)] is None and nulls[("E", 2)] is None


def test_cross_rates_example(spark):
    fx = _df(spark, [("A", "USD", "AVG", "2015", 1.2), ("A", "CAD", "AVG", "2015", 1.5),
                     ("A", "CAD", "END", "2015", 9.0)],
             "FREQ string, currency string, statinfo string, TIME_PERIOD string, OBS_VALUE double")
    members = [Member("AUT", "AT", "EUR", 0), Member("CAN", "CA", "CAD", 1), Member("USA", "US", "USD", 2),
               Member("JPN", "JP", "JPY", 3)]
    got = {r.geo: r.usd_per_lcu for r in fxops.cross_rates(fx, members, "A", "2015", "2015").collect()}
    assert got["AUT"] == pytest.approx(1.2) and got["CAN"] == pytest.approx(0.8)
    assert got["USA"] == 1.0 and got["JPN"] is None


def test_policy_rate_example(spark):
    df = _df(spark, [(dt.date(2005, 1, 1), 2.5), (dt.date(2005, 4, 1), 3.0), (dt.date(2006, 1, 1), None)],
             "date date, rate_pct double")
    got = sorted(rows_of(fxops.dated_series(df)), key=lambda r: r[0])
    assert got == [(dt.date(2005, 3, 31), 0.03), (dt.date(2005, 12, 31), None)]


def test_employment_fallback_example(spark):
    schema = "geo string, section string, year int, employees double"
    primary = _df(spark, [("X", "A", 1, 1000.0), ("X", "A", 2, 2000.0), ("X", "B", 1, None),
                          ("X", "B", 2, None), ("Y", "A", 1, 7000.0), ("Y", "A", 2, None)], schema)
    alt = _df(spark, [("X", "A", 1, 5000.0), ("X", "A", 2, 0.0), ("X", "B", 1, 0.0), ("X", "B", 2, 0.0)],
              schema)
    got = {(r.geo, r.section, r.year): (r.employees, r.source)
           for r in rp.employment_panel(primary, alt).collect()}
    assert got[("X", "A", 1)] == (5000.0, "alternative") and got[("X", "A", 2)] == (5000.0, "alternative")
    assert got[("X", "B", 1)] == (0.0, "alternative")
    assert got[("Y", "A", 2)] == (7000.0, "primary")


def test_panel_is_dense(spark, sf001):
    panel = jobs.industry_panel(spark, sf001)
    assert panel.count() == 30 * 3 * 19 * 13
    assert panel.select("geo", "variable", "section", "year").distinct().count() == panel.count()


def test_shares_add_to_one(spark, sf001):
    s = jobs.industry_shares(spark, sf001).groupBy("geo", "year").agg(
        F.sum("share").alias("t"), F.count("share").alias("n"))
    for r in s.where("n = 19").collect():
        assert r.t == pytest.approx(1.0)


def test_benefits_take_the_first_usable_source(spark):
    # all observations below are made up for the test
    from calibra.codes import CELL_COLUMNS
    extra = ("EXPEND_SOURCE", "SPENDING_TYPE", "PROGRAMME_TYPE")
    cols = list(CELL_COLUMNS) + list(extra) + ["v"]

    def obs(dataset, geo, year, v, **dims):
        row = {c: "_Z" for c in cols}
        row.update(dataset=dataset, FREQ="A", REF_AREA=geo, TIME_PERIOD=str(year), v=v)
        row.update(dims)
        return tuple(row[c] for c in cols)

    def table11(geo, year, v, expenditure):
        return obs("TABLE11", geo, year, v, SECTOR="S13", ACCOUNTING_ENTRY="D", TRANSACTION="OTE",
                   EXPENDITURE=expenditure, UNIT_MEASURE="XDC", PRICE_BASE="V")

    def social(geo, year, v, unit, programme):
        return obs("SOCX_AGG", geo, year, v, UNIT_MEASURE=unit, PRICE_BASE="_Z" if unit != "XDC" else "V",
                   EXPEND_SOURCE="ES10", SPENDING_TYPE="_T", PROGRAMME_TYPE=programme)

    rows = []
    for y in (2010, 2011, 2012):
        # USA: total spending and a complete percent series give total x percent
        rows += [table11("USA", y, 1000.0, "_T"), social("USA", y, 2.0 + y - 2010, "PT_OTE_S13", "TP71"),
                 table11("USA", y, 7.0, "GF1005")]
        # KOR: the percent misses a year, so the base series is used
        rows += [table11("KOR", y, 500.0, "_T"), table11("KOR", y, 30.0 + y - 2010, "GF1005")]
        # CAN: no percent and no base series, so the level series is used
        rows += [social("CAN", y, 40.0, "XDC", "TP71")]
        # MEX: unemployment benefits are fixed at zero whatever the source holds
        rows += [table11("MEX", y, 99.0, "GF1005")]
        # DEU is not a listed country and keeps its base series
        rows += [table11("DEU", y, 11.0, "GF1005")]
    rows += [social("KOR", 2010, 3.0, "PT_OTE_S13", "TP71"), social("KOR", 2011, 3.0, "PT_OTE_S13", "TP71")]
    cur = spark.createDataFrame(rows, ", ".join(f"{c} {'double' if c == 'v' else 'string'}" for c in cols))
    out = jobs.benefits_from(spark, cur, ["USA", "KOR", "CAN", "MEX", "DEU"], (2010, 2012))
    got = {(r.geo, r.year): (r.value, r.source)
           for r in out.where(F.col("variable") == "unemployment_benefits").collect()}
    for i, y in enumerate((2010, 2011, 2012)):
        assert got[("USA", y)] == (pytest.approx(1000.0 * (2.0 + i) / 100), "total_times_percent")
        assert got[("KOR", y)] == (30.0 + i, "base")
        assert got[("CAN", y)] == (40.0, "level")
        assert got[("MEX", y)] == (0.0, "zero")
        assert got[("DEU", y)] == (11.0, "base")
    assert len(got) == 15


def test_employment_keeps_observed_values_without_an_alternative(spark):
    rows = [("AUT", "A", 2010, 50.0), ("AUT", "A", 2011, None), ("AUT", "B", 2010, None), ("AUT", "B", 2011, None)]
    primary = spark.createDataFrame(rows, "geo string, section string, year int, employees double")
    got = {(r.section, r.year): (r.employees, r.source) for r in rp.employment_panel(primary, primary.limit(0)).collect()}
    assert got == {("A", 2010): (50, "primary"), ("A", 2011): (50, "primary"),
                   ("B", 2010): (0, "primary"), ("B", 2011): (0, "primary")}
