"""National-accounts jobs: series selection, industry panels, repairs,
exchange rates and the policy rate.

Jobs reading observations use the current value of each cell of one snapshot
(the latest unless ``snapshot`` is given).
"""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calibra import catalogue as cat
from calibra.codes import BALANCE_SHEET_QUARTERS, CALIBRATION_YEARS, ESTIMATION_QUARTERS, SECTIONS
from calibra.functions.numeric import is_finite
from calibra.functions.periods import parse_period_bound, quarter_index, quarter_label, quarter_of, year_of
from calibra.operators import fx as fxops
from calibra.operators import harmonize as hz
from calibra.operators import repair as rp
from calibra.operators import series as se
from calibra.operators.revisions import cell_keys, current_values, latest_values, observations_of
from calibra.sources.dimensions import member_codes, members
from calibra.sources.tables import has_table, load


def current(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    return current_values(load(spark, data_dir, "observations"), snapshot)


# Where a current cell comes from: the standard observations or the further ones.
STANDARD, ALTERNATIVE = "standard", "alternative"


def current_everywhere(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    """Current cells of the observations and, where the folder has them, of the alternative
    ones; ``table`` tells them apart. A cell keeps the dimensions of its table."""
    rows, snapshot = observations_of(load(spark, data_dir, "observations"), snapshot)
    cur = latest_values(rows, keys=cell_keys(rows)).withColumn("table", F.lit(STANDARD))
    if not has_table(spark, data_dir, "alt_observations"):
        return cur
    alt = load(spark, data_dir, "alt_observations").where(F.col("snapshot") == snapshot)
    alt = latest_values(alt, keys=cell_keys(alt)).withColumn("table", F.lit(ALTERNATIVE))
    return cur.unionByName(alt, allowMissingColumns=True)


def _members(spark: SparkSession, data_dir: str) -> list[str]:
    return member_codes(load(spark, data_dir, "country_codes"))


def _cal_years() -> tuple[int, int]:
    return CALIBRATION_YEARS


# Series ---------------------------------------------------------------------

def population_series(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    cur = current(spark, data_dir, snapshot)
    sel = se.Selector("population", {"dataset": "TABLE3", "TRANSACTION": "POP", "UNIT_MEASURE": "PS"},
                      scale=1000.0)
    tagged = se.select_series(cur, [sel], extra=se.annual(cur, _cal_years()))
    return se.series_frame(tagged).select("geo", "year", "value")


def expenditure_deflators(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    return se.expenditure_deflators(current(spark, data_dir, snapshot), *ESTIMATION_QUARTERS)


COMBINED_PARTS: tuple[se.Selector, ...] = tuple(
    se.Selector(name, {"SECTOR": sector, "TRANSACTION": transaction})
    for name, sector, transaction in (
        ("mixed_income_a", "S1M", "B2A3G"), ("mixed_income_b", "S1M", "P51CB"),
        ("firm_interest_a", "S11", "D41"), ("firm_interest_b", "S12", "D41"),
        ("corporate_tax_a", "S11", "D51"), ("corporate_tax_b", "S12", "D51"),
    )
)


def combined_series(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    cur = current(spark, data_dir, snapshot)
    common = ((F.col("dataset") == "TABLE14") & (F.col("FREQ") == "A")
              & (F.col("UNIT_MEASURE") == "XDC") & (F.col("PRICE_BASE") == "V"))
    tagged = se.series_frame(se.select_series(cur, COMBINED_PARTS, extra=common))
    return se.combine_series(tagged, cat.COMBINED_TERMS).select("geo", "variable", "year", "value")


def series_coverage(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    return se.series_coverage(current(spark, data_dir, snapshot), _members(spark, data_dir),
                              _cal_years())


def ordered_series(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    return se.ordered_series(current(spark, data_dir, snapshot))


def balance_sheet_series(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    """The balance-sheet stocks per maturity; tables under another id come from the alternative observations."""
    rows, snapshot = observations_of(load(spark, data_dir, "observations"), snapshot)
    other = sorted({t for tables in se.BALANCE_SHEET_TABLE_OVERRIDES.values() for t in tables.values()})
    alt = load(spark, data_dir, "alt_observations").where(
        (F.col("snapshot") == snapshot) & F.col("dataset").isin(other))
    cur = latest_values(rows.where(~F.col("dataset").isin(other)), keys=cell_keys(rows)).unionByName(
        latest_values(alt, keys=cell_keys(alt)), allowMissingColumns=True)
    return se.balance_sheet_series(cur, *BALANCE_SHEET_QUARTERS)


def annual_series_select(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    """The named annual series per country, scaled to persons and fractions.

    ``activity`` is the section for panel series and the ACTIVITY code otherwise.
    """
    cur = current(spark, data_dir, snapshot)
    selectors = cat.available(cat.ANNUAL_SELECTORS, cur.columns)
    tagged = se.select_series(cur, selectors, extra=se.annual(cur, _cal_years()))
    return tagged.select(F.col("REF_AREA").alias("geo"), "variable",
                         F.col("ACTIVITY").alias("activity"), year_of("TIME_PERIOD").alias("year"),
                         "value")


def extend_linear(spark: SparkSession, data_dir: str, geo: str = "USA",
                  snapshot: str | None = None) -> DataFrame:
    """Wages (or another annual series) of one country with one point added after the last year."""
    cur = current(spark, data_dir, snapshot)
    sel = se.Selector("wages", {"dataset": "TABLE1_INCOME", "TRANSACTION": "D11", "ACTIVITY": "_T",
                                "UNIT_MEASURE": "XDC", "PRICE_BASE": "V", "REF_AREA": geo})
    s = se.series_frame(se.select_series(cur, [sel], extra=se.annual(cur, _cal_years())))
    return rp.extend_linear(s.select("geo", "year", "value"), ["geo"])


# Panels ---------------------------------------------------------------------

def _panel(spark, data_dir, snapshot=None) -> DataFrame:
    cur = current(spark, data_dir, snapshot)
    return se.industry_panel(cur, _members(spark, data_dir), years=_cal_years())


def industry_panel(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    return _panel(spark, data_dir, snapshot)


def _employees_grid(spark, data_dir, snapshot=None) -> DataFrame:
    cur = current(spark, data_dir, snapshot)
    panel = se.industry_panel(cur, _members(spark, data_dir), [se.EMPLOYEES], _cal_years(), absent=None)
    return panel.select("geo", "section", "year", F.col("value").alias("employees"))


def fill_gaps_nearest(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    grid = _employees_grid(spark, data_dir, snapshot)
    return rp.fill_nearest(grid, ["geo", "section"], "year", "employees", "filled").select(
        "geo", "section", "year", "employees", "filled")


def _firms(spark, data_dir, snapshot=None) -> DataFrame:
    filled = rp.fill_nearest(_employees_grid(spark, data_dir, snapshot), ["geo", "section"], "year",
                             "employees")
    return rp.firms_from_employees(filled)


def firms_from_employees(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    return _firms(spark, data_dir, snapshot).select("geo", "section", "year", "employees", "firms")


def merge_sections_r_s(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    return rp.merge_categories(_panel(spark, data_dir, snapshot), {"R_S": ("R", "S")}).select(
        "geo", "variable", "section", "year", "value")


def extrapolate_last_year(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    panel = _panel(spark, data_dir, snapshot)
    if _cal_years()[1] != 2022:
        return panel
    return rp.extrapolate_last_year(panel, cat.EXTRAPOLATION_RULES, last_year=2022).select(
        "geo", "variable", "section", "year", "value")


def asset_shares(panel: DataFrame) -> DataFrame:
    fa = panel.where(F.col("variable") == "fixed_assets")
    return fa.select("geo", "section", "year", rp.share_of_total(fa, ["geo", "year"]).alias("share"))


def industry_shares(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    return asset_shares(_panel(spark, data_dir, snapshot))


def allocate_from_donor(cur: DataFrame, geos: list[str], target: str = "MEX", donor: str = "USA",
                        years: tuple[int, int] = CALIBRATION_YEARS) -> DataFrame:
    """Target's national fixed-asset total spread with the donor's section shares."""
    sel = se.Selector("total", {"dataset": "TABLE9B", "INSTR_ASSET": "N11N", "ACTIVITY": "_T",
                                "UNIT_MEASURE": "XDC", "PRICE_BASE": "V", "REF_AREA": target})
    totals = se.series_frame(se.select_series(cur, [sel], extra=se.annual(cur, years))).select(
        "year", F.col("value").alias("total"))
    panel = se.industry_panel(cur, [donor] if donor in geos else [], years=years)
    shares = asset_shares(panel).select("year", "section", "share")
    return rp.allocate_by_donor(totals, shares).select(
        F.lit(target).alias("geo"), "section", "year", "value")


def donor_allocation(spark: SparkSession, data_dir: str, target: str = "MEX", donor: str = "USA",
                     snapshot: str | None = None) -> DataFrame:
    return allocate_from_donor(current(spark, data_dir, snapshot), _members(spark, data_dir),
                               target, donor, _cal_years())


def split_by_weight(spark: SparkSession, data_dir: str, geo: str = "AUS",
                    variables: tuple[str, ...] = ("capital_consumption", "fixed_assets"),
                    keep: str = "D", carve: str = "E", on_zero: float | None = 0.0,
                    snapshot: str | None = None) -> DataFrame:
    panel = _panel(spark, data_dir, snapshot).where(
        (F.col("geo") == geo) & F.col("variable").isin(list(variables)))
    weights = _firms(spark, data_dir, snapshot).where(F.col("geo") == geo).select(
        "geo", "year", "section", F.col("employees").alias("weight"))
    out = rp.split_by_weight(panel, weights, keep, carve, on_zero, keys=("geo", "year"))
    return out.select("geo", "variable", "section", "year", "value")


def reallocate_sections(spark: SparkSession, data_dir: str, geo: str = "CAN",
                        snapshot: str | None = None) -> DataFrame:
    fa = _panel(spark, data_dir, snapshot).where(
        (F.col("geo") == geo) & (F.col("variable") == "fixed_assets")).drop("variable")
    return rp.reallocate(fa, cat.CANADA_FIXED_ASSET_TRANSFER).select("geo", "section", "year", "value")


def canada_capital_consumption(spark: SparkSession, data_dir: str, geo: str = "CAN",
                               snapshot: str | None = None) -> DataFrame:
    totals = hz.coded_totals(load(spark, data_dir, "capital_labelled"),
                             load(spark, data_dir, "industry_crosswalk"), years=_cal_years())
    panel = totals.select(F.col("code").alias("section"), "year", "value")
    weights = _firms(spark, data_dir, snapshot).where(F.col("geo") == geo).select(
        "year", "section", F.col("employees").alias("weight"))
    out = rp.split_by_weight(panel, weights, keep="N", carve="E", on_zero=None, keys=("year",),
                             source=hz.COMPOUND_CODE)
    return out.select("section", "year", "value")


def pivot_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = hz.coded_totals(load(spark, data_dir, "capital_labelled"),
                             load(spark, data_dir, "industry_crosswalk"), years=_cal_years())
    lo, hi = _cal_years()
    return hz.pivot_periods(totals, "code", "year", "value", list(range(lo, hi + 1)))


def zero_rows(spark: SparkSession, geos: list[str], years: tuple[int, int] = CALIBRATION_YEARS
              ) -> DataFrame:
    """Rows of the series fixed at zero (``ZERO_RULES``) for the member list."""
    targets = []
    for variable, countries in cat.ZERO_RULES:
        for g in (geos if countries is None else [c for c in countries if c in geos]):
            targets.append(F.struct(F.lit(g).alias("geo"), F.lit(variable).alias("variable")))
    t = spark.range(1).select(F.explode(F.array(*targets)).alias("_t")).select("_t.geo", "_t.variable")
    return rp.constant_series(t, years)


def zero_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return zero_rows(spark, _members(spark, data_dir), _cal_years())


# Fallback pipelines ---------------------------------------------------------

def employment_panel(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    """Employees and firms; a country with gaps left after filling switches to
    the labour-force survey among the alternative observations."""
    cur = current_everywhere(spark, data_dir, snapshot)
    geos = _members(spark, data_dir)
    primary = se.industry_panel(cur, geos, [se.EMPLOYEES], _cal_years(), absent=None)
    alt_sel = cat.available([cat.LABOUR_FORCE_EMPLOYEES], cur.columns)
    if alt_sel:
        alternative = se.industry_panel(cur, geos, alt_sel, _cal_years(), absent=None)
    else:
        alternative = primary.where(F.lit(False))
    def shape(df):
        return df.select("geo", "section", "year", F.col("value").alias("employees"))
    return rp.employment_panel(shape(primary), shape(alternative)).select(
        "geo", "section", "year", "employees", "firms", "source")


def benefits_from(spark: SparkSession, cur: DataFrame, geos: list[str],
                  years: tuple[int, int] = CALIBRATION_YEARS) -> DataFrame:
    """Unemployment and pension benefits per member and year.

    For the listed countries the first usable source wins: total spending x
    percent (usable when both cover the same years and every percent is
    finite), then the base series (usable when not empty), then the level
    series. Other members keep the base series. Rows of ``ZERO_RULES`` for
    these variables replace the whole series with zeros.
    """
    window = se.annual(cur, years) & F.col("REF_AREA").isin(geos)
    base_sel = [s for s in cat.ANNUAL_SELECTORS if s.name in cat.BENEFIT_RULES]
    base = se.series_frame(se.select_series(cur, base_sel, extra=window))
    candidates = base.select("geo", "variable", "year", "value", F.lit(2).alias("priority"),
                             F.lit("base").alias("source"))
    total = se.series_frame(se.select_series(cur, [cat.TOTAL_SPENDING], extra=window)).select(
        "geo", "year", F.col("value").alias("_total"))
    for variable, rule in cat.BENEFIT_RULES.items():
        countries = [c for c in rule["countries"] if c in geos]
        pct_sel = cat.available([rule["percent"]], cur.columns)
        lvl_sel = cat.available([rule["level"]], cur.columns)
        if pct_sel:
            pct = se.series_frame(se.select_series(cur, pct_sel, extra=window)).select(
                "geo", "year", F.col("value").alias("_pct"))
            t = total.where(F.col("geo").isin(countries)).withColumn("_ht", F.lit(1))
            p = pct.where(F.col("geo").isin(countries)).withColumn("_hp", F.lit(1))
            j = t.join(p, ["geo", "year"], "full")
            g = Window.partitionBy("geo")
            usable = ((F.count("_hp").over(g) > 0)
                      & (F.count("_ht").over(g) == F.count("_hp").over(g))
                      & (F.count(F.when(F.col("_ht").isNotNull() & F.col("_hp").isNotNull(), 1)).over(g)
                         == F.count("_hp").over(g))
                      & (F.min(F.when(F.col("_hp").isNotNull(), is_finite("_pct").cast("int")))
                         .over(g) == 1))
            prod = j.withColumn("_usable", usable).where(F.col("_usable")).select(
                "geo", F.lit(variable).alias("variable"), "year",
                (F.col("_total") * F.col("_pct") / 100).alias("value"),
                F.lit(1).alias("priority"), F.lit("total_times_percent").alias("source"))
            candidates = candidates.unionByName(prod)
        if lvl_sel:
            lvl = se.series_frame(se.select_series(cur, lvl_sel, extra=window)).where(
                F.col("geo").isin(countries)).select(
                "geo", F.lit(variable).alias("variable"), "year", "value",
                F.lit(3).alias("priority"), F.lit("level").alias("source"))
            candidates = candidates.unionByName(lvl)
    chosen = rp.first_usable(candidates.withColumn("usable", F.lit(True)), ["geo", "variable"]).drop(
        "usable", "priority")
    zero_targets = [
        F.struct(F.lit(g).alias("geo"), F.lit(v).alias("variable"))
        for v, countries in cat.ZERO_RULES if v in cat.BENEFIT_RULES
        for g in (geos if countries is None else [c for c in countries if c in geos])
    ]
    if zero_targets:
        targets = spark.range(1).select(F.explode(F.array(*zero_targets)).alias("_t")).select(
            "_t.geo", "_t.variable")
        zeros = rp.constant_series(targets, years).withColumn("source", F.lit("zero"))
        chosen = rp.override_series(chosen, zeros, targets)
    return chosen.select("geo", "variable", "year", "value", "source")


def benefit_series(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    return benefits_from(spark, current_everywhere(spark, data_dir, snapshot), _members(spark, data_dir),
                         _cal_years())


# Exchange rates and policy rate ---------------------------------------------

def exchange_rates(spark: SparkSession, data_dir: str, freq: str = "A", lo: str = "2010",
                   hi: str = "2022") -> DataFrame:
    return fxops.cross_rates(load(spark, data_dir, "fx_quotes"),
                             members(load(spark, data_dir, "country_codes")), freq, lo, hi)


def policy_rate_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, hi = ESTIMATION_QUARTERS
    return fxops.dated_series(load(spark, data_dir, "policy_rate"), -1, 100.0,
                              _quarter_end(lo), _quarter_end(hi))


def _quarter_end(label: str) -> str:
    """Last day of a ``YYYY-Qn`` quarter as ``YYYY-MM-DD``."""
    y, q = int(label[:4]), int(label[-1])
    m = q * 3
    return f"{y:04d}-{m:02d}-{calendar.monthrange(y, m)[1]:02d}"


def quarterly_from_year_end(bs: DataFrame, geo: str, variable: str = "gov_debt_q") -> DataFrame:
    """Quarterly path of one stock through its fourth-quarter values (``geo, period, value``)."""
    anchors = bs.where((F.col("geo") == geo) & (F.col("variable") == variable)
                       & F.col("value").isNotNull() & (quarter_of("period") == 4)).select(
        "geo", quarter_index("period").alias("period_idx"), "value")
    lo, hi = (parse_period_bound(p, "Q") for p in BALANCE_SHEET_QUARTERS)
    q = rp.annual_to_quarterly(anchors, ["geo"], lo, hi)
    return q.select("geo", quarter_label("period_idx").alias("period"), "value")


def annual_to_quarterly(spark: SparkSession, data_dir: str, geo: str = "KOR",
                        snapshot: str | None = None) -> DataFrame:
    """Quarterly government debt of one country from its fourth-quarter stocks."""
    bs = se.balance_sheet_series(current(spark, data_dir, snapshot), *BALANCE_SHEET_QUARTERS)
    return quarterly_from_year_end(bs, geo)



# SQL definitions (DuckDB) for the tests. ``cur`` is the current value per cell
# of the latest snapshot, as computed by the revision merge.

def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _value_sql() -> str:
    from calibra.plans.observations import _V
    return _V


def _with_current() -> str:
    from calibra.plans.observations import CURRENT_VALUES_SQL
    return f"WITH cur AS ({CURRENT_VALUES_SQL})"


_YEARS = _sql_list(range(2010, 2023))
_SECTIONS = _sql_list(SECTIONS)
_SECTION_ROWS = ", ".join(f"('{s}')" for s in SECTIONS)
_ANNUAL = f"FREQ = 'A' AND TIME_PERIOD IN ({_YEARS})"
_GRID = f"""grid AS (
  SELECT c.geo, s.section, CAST(y.year AS INTEGER) AS year
  FROM country_codes c, (VALUES {_SECTION_ROWS}) s(section), range(2010, 2023) y(year)
)"""

CURRENT_SQL = _with_current() + " SELECT * FROM cur"

POPULATION_SERIES_SQL = _with_current() + f"""
SELECT REF_AREA AS geo, CAST(TIME_PERIOD AS INTEGER) AS year, v * 1000 AS value
FROM cur WHERE dataset = 'TABLE3' AND TRANSACTION = 'POP' AND UNIT_MEASURE = 'PS' AND {_ANNUAL}
"""

_QUARTERS_2005 = _sql_list(f"{y}-Q{q}" for y in range(2005, 2025) for q in range(1, 5))

EXPENDITURE_DEFLATORS_SQL = _with_current() + f""",
agg(aggregate, sector, tr) AS (VALUES ('gdp', 'S1', 'B1GQ'), ('hh_consumption', 'S1M', 'P3'),
  ('gov_consumption', 'S13', 'P3'), ('final_consumption', 'S1', 'P3'), ('fixed_cf', 'S1', 'P51G'),
  ('exports', 'S1', 'P6'), ('imports', 'S1', 'P7')),
r AS (
  SELECT c.REF_AREA AS geo, a.aggregate, c.TIME_PERIOD AS period, c.v,
         c.PRICE_BASE = 'V' AS is_nom,
         c.PRICE_BASE = CASE WHEN c.REF_AREA = 'MEX' THEN 'Q' ELSE 'L' END AS is_real
  FROM cur c JOIN agg a ON c.SECTOR = a.sector AND c.TRANSACTION = a.tr
  WHERE c.dataset = 'QNA' AND c.FREQ = 'Q' AND c.ADJUSTMENT = 'Y' AND c.UNIT_MEASURE = 'XDC'
    AND c.TIME_PERIOD IN ({_QUARTERS_2005})
)
SELECT geo, aggregate, period,
       CAST(substr(period, 1, 4) AS INTEGER) * 4 + CAST(substr(period, 7, 1) AS INTEGER) - 1 AS period_idx,
       max(CASE WHEN is_nom THEN v END) AS nominal, max(CASE WHEN is_real THEN v END) AS real,
       CASE WHEN max(CASE WHEN is_real THEN v END) <> 0
            THEN max(CASE WHEN is_nom THEN v END) / max(CASE WHEN is_real THEN v END) END AS deflator
FROM r WHERE is_nom OR is_real GROUP BY geo, aggregate, period
"""

COMBINED_SERIES_SQL = _with_current() + """,
terms(variable, sector, tr, term, sign) AS (VALUES
  ('mixed_income', 'S1M', 'B2A3G', 1, 1.0), ('mixed_income', 'S1M', 'P51CB', 2, -1.0),
  ('firm_interest', 'S11', 'D41', 1, 1.0), ('firm_interest', 'S12', 'D41', 2, 1.0),
  ('corporate_tax', 'S11', 'D51', 1, 1.0), ('corporate_tax', 'S12', 'D51', 2, 1.0)),
r AS (
  SELECT c.REF_AREA AS geo, t.variable, CAST(substr(c.TIME_PERIOD, 1, 4) AS INTEGER) AS year,
         t.term, t.sign, c.v
  FROM cur c JOIN terms t ON c.SECTOR = t.sector AND c.TRANSACTION = t.tr
  WHERE c.dataset = 'TABLE14' AND c.FREQ = 'A' AND c.UNIT_MEASURE = 'XDC' AND c.PRICE_BASE = 'V'
), y AS (
  SELECT geo, variable, year,
         max(CASE WHEN term = 1 THEN 1 ELSE 0 END) * max(CASE WHEN term = 2 THEN 1 ELSE 0 END) AS both_terms,
         max(CASE WHEN term = 1 THEN v END) + max(CASE WHEN term = 2 THEN sign END)
           * max(CASE WHEN term = 2 THEN v END) AS value
  FROM r GROUP BY geo, variable, year
)
SELECT geo, variable, year, value FROM y
WHERE (geo, variable) NOT IN (SELECT geo, variable FROM y WHERE both_terms = 0)
"""

SERIES_COVERAGE_SQL = _with_current() + f""",
r AS (SELECT * FROM cur WHERE {_ANNUAL} AND REF_AREA IN (SELECT geo FROM country_codes)),
series AS (SELECT DISTINCT dataset, TRANSACTION, SECTOR, ACTIVITY, PRICE_BASE FROM r),
py AS (
  SELECT REF_AREA AS geo, dataset, TRANSACTION, SECTOR, ACTIVITY, PRICE_BASE, TIME_PERIOD,
         max(CASE WHEN v IS NOT NULL THEN 1 ELSE 0 END) AS has_v,
         min(CASE WHEN v IS NOT NULL THEN CASE WHEN isfinite(v) THEN 1 ELSE 0 END END) AS fin
  FROM r GROUP BY ALL
), st AS (
  SELECT geo, dataset, TRANSACTION, SECTOR, ACTIVITY, PRICE_BASE, COUNT(*) AS present,
         sum(has_v) AS valued, min(fin) AS fin
  FROM py GROUP BY ALL
)
SELECT c.geo, s.dataset, s.TRANSACTION AS transaction, s.SECTOR AS sector, s.ACTIVITY AS activity,
       s.PRICE_BASE AS price_base, CAST(coalesce(st.present, 0) AS INTEGER) AS present,
       CAST(13 - coalesce(st.valued, 0) AS INTEGER) AS missing,
       coalesce(st.fin = 1, true) AS finite, coalesce(st.valued, 0) = 13 AS complete
FROM country_codes c CROSS JOIN series s
LEFT JOIN st ON st.geo = c.geo AND st.dataset = s.dataset AND st.TRANSACTION = s.TRANSACTION
  AND st.SECTOR = s.SECTOR AND st.ACTIVITY = s.ACTIVITY AND st.PRICE_BASE = s.PRICE_BASE
"""

_SERIES_COLS = ("dataset, FREQ, REF_AREA, SECTOR, COUNTERPART_SECTOR, ACCOUNTING_ENTRY, TRANSACTION, "
                "INSTR_ASSET, ACTIVITY, EXPENDITURE, UNIT_MEASURE, PRICE_BASE, ADJUSTMENT, MATURITY, "
                "CURRENCY_DENOM, DEBT_BREAKDOWN")

ORDERED_SERIES_SQL = _with_current() + f"""
SELECT {_SERIES_COLS},
       list(TIME_PERIOD ORDER BY TIME_PERIOD) AS periods,
       list(v ORDER BY TIME_PERIOD) AS "values"
FROM cur GROUP BY {_SERIES_COLS}
"""

_STOCK_COLS = _SERIES_COLS + ", TIME_PERIOD, v"

_QUARTERS_2010 = _sql_list(f"{y}-Q{q}" for y in range(2010, 2025) for q in range(1, 5))

BALANCE_SHEET_SERIES_SQL = _with_current() + f""",
alt AS (
  SELECT *, row_number() OVER (
    PARTITION BY {_SERIES_COLS}, TIME_PERIOD, SEX, AGE, MEASURE, TRANSFORMATION, EXPEND_SOURCE,
      SPENDING_TYPE, PROGRAMME_TYPE
    ORDER BY last_update DESC, v DESC NULLS LAST) AS rn
  FROM (SELECT *, {_value_sql()} AS v FROM alt_observations
        WHERE snapshot = (SELECT max(snapshot) FROM observations) AND dataset = 'T710R')
), stocks AS (
  SELECT {_STOCK_COLS} FROM cur WHERE dataset <> 'T710R'
  UNION ALL SELECT {_STOCK_COLS} FROM alt WHERE rn = 1
), items(variable, ds, sector, entry, asset, maturity, debt) AS (VALUES
  ('households_cash_q', 'T720R', 'S1M', 'A', 'F2', NULL, NULL), ('firm_cash_q', 'T720R', 'S11', 'A', 'F2', NULL, NULL),
  ('firm_debt_q', 'T720R', 'S11', 'L', 'F4', 'T', NULL), ('bank_equity_q', 'T720R', 'S12K', 'L', 'F5', NULL, NULL),
  ('gov_debt_q', 'T7PSD', 'S13', 'L', 'FD4', 'T', 'INST'))
SELECT c.REF_AREA AS geo, i.variable, c.MATURITY AS maturity, c.TIME_PERIOD AS period, c.v AS value
FROM stocks c JOIN items i
  ON c.dataset = CASE WHEN c.REF_AREA = 'AUS' AND i.ds = 'T720R' THEN 'T710R' ELSE i.ds END
 AND c.SECTOR = i.sector AND c.ACCOUNTING_ENTRY = i.entry AND c.INSTR_ASSET = i.asset
 AND (i.maturity IS NULL OR c.MATURITY = i.maturity) AND (i.debt IS NULL OR c.DEBT_BREAKDOWN = i.debt)
WHERE c.FREQ = 'Q' AND c.TIME_PERIOD IN ({_QUARTERS_2010}) AND c.UNIT_MEASURE = 'XDC'
  AND c.PRICE_BASE = 'V' AND c.TRANSACTION = 'LE' AND c.CURRENCY_DENOM = '_T' AND c.COUNTERPART_SECTOR = 'S1'
"""

_PANEL_CELLS = f"""cells AS (
  SELECT REF_AREA AS geo,
         CASE WHEN dataset = 'TABLE6' THEN 'capital_consumption'
              WHEN INSTR_ASSET = 'N11N' THEN 'fixed_assets' ELSE 'dwellings' END AS variable,
         ACTIVITY AS section, CAST(TIME_PERIOD AS INTEGER) AS year, max(v) AS v
  FROM cur
  WHERE {_ANNUAL} AND UNIT_MEASURE = 'XDC' AND PRICE_BASE = 'V' AND ACTIVITY IN ({_SECTIONS})
    AND ((dataset = 'TABLE6' AND TRANSACTION = 'P51C')
      OR (dataset = 'TABLE9A' AND INSTR_ASSET IN ('N11N', 'N111N')))
  GROUP BY ALL
), panel AS (
  SELECT g.geo, vv.variable, g.section, g.year,
         CASE WHEN c.geo IS NULL THEN 0.0 ELSE c.v END AS value
  FROM grid g CROSS JOIN (VALUES ('capital_consumption'), ('fixed_assets'), ('dwellings')) vv(variable)
  LEFT JOIN cells c ON c.geo = g.geo AND c.variable = vv.variable AND c.section = g.section
   AND c.year = g.year
)"""

_PANEL = _with_current() + ", " + _GRID + ", " + _PANEL_CELLS

INDUSTRY_PANEL_SQL = _PANEL + " SELECT * FROM panel"

MERGE_SECTIONS_R_S_SQL = _PANEL + """
SELECT * FROM panel WHERE section NOT IN ('R', 'S')
UNION ALL
SELECT geo, variable, 'R_S', year, CASE WHEN COUNT(value) = 2 THEN sum(value) END
FROM panel WHERE section IN ('R', 'S') GROUP BY geo, variable, year
"""

EXTRAPOLATE_LAST_YEAR_SQL = _PANEL + """,
prev AS (
  SELECT geo, variable, section,
         max(CASE WHEN year = 2021 THEN value END) AS v1, max(CASE WHEN year = 2020 THEN value END) AS v2
  FROM panel GROUP BY ALL
), trig AS (
  SELECT geo, variable FROM panel WHERE section = 'S' AND year = 2022 AND value = 0
)
SELECT p.geo, p.variable, p.section, p.year,
       CASE WHEN p.year = 2022 AND ((p.geo = 'USA' AND p.variable = 'capital_consumption')
             OR (p.geo = 'GBR' AND p.variable = 'fixed_assets'
                 AND (p.geo, p.variable) IN (SELECT geo, variable FROM trig)))
            THEN 2 * q.v1 - q.v2 ELSE p.value END AS value
FROM panel p JOIN prev q USING (geo, variable, section)
"""

INDUSTRY_SHARES_SQL = _PANEL + """
SELECT geo, section, year,
       CASE WHEN sum(value) OVER (PARTITION BY geo, year) <> 0
            THEN value / sum(value) OVER (PARTITION BY geo, year) END AS share
FROM panel WHERE variable = 'fixed_assets'
"""

DONOR_ALLOCATION_SQL = _PANEL + f""",
shares AS (
  SELECT geo, section, year,
         CASE WHEN sum(value) OVER (PARTITION BY geo, year) <> 0
              THEN value / sum(value) OVER (PARTITION BY geo, year) END AS share
  FROM panel WHERE variable = 'fixed_assets'
), tot AS (
  SELECT CAST(TIME_PERIOD AS INTEGER) AS year, v AS total FROM cur
  WHERE dataset = 'TABLE9B' AND INSTR_ASSET = 'N11N' AND ACTIVITY = '_T' AND UNIT_MEASURE = 'XDC'
    AND PRICE_BASE = 'V' AND REF_AREA = 'MEX' AND {_ANNUAL}
)
SELECT 'MEX' AS geo, s.section, s.year, t.total * s.share AS value
FROM tot t JOIN shares s ON s.year = t.year AND s.geo = 'USA'
"""

_EMPLOYEES = _with_current() + ", " + _GRID + f""",
emp AS (
  SELECT REF_AREA AS geo, ACTIVITY AS section, CAST(TIME_PERIOD AS INTEGER) AS year, max(v * 1000) AS e
  FROM cur WHERE dataset = 'TABLE7' AND TRANSACTION = 'SAL' AND UNIT_MEASURE = 'PS' AND {_ANNUAL}
    AND ACTIVITY IN ({_SECTIONS})
  GROUP BY ALL
), g AS (SELECT grid.*, emp.e FROM grid LEFT JOIN emp USING (geo, section, year)),
f AS (
  SELECT *,
    last_value(CASE WHEN e IS NOT NULL THEN year END IGNORE NULLS) OVER wp AS py,
    last_value(e IGNORE NULLS) OVER wp AS pv,
    first_value(CASE WHEN e IS NOT NULL THEN year END IGNORE NULLS) OVER wn AS ny,
    first_value(e IGNORE NULLS) OVER wn AS nv
  FROM g
  WINDOW wp AS (PARTITION BY geo, section ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wn AS (PARTITION BY geo, section ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), filled AS (
  SELECT geo, section, year,
         CASE WHEN e IS NOT NULL THEN e
              WHEN py IS NOT NULL AND ny IS NOT NULL THEN CASE WHEN year - py <= ny - year THEN pv ELSE nv END
              ELSE coalesce(pv, nv) END AS employees,
         e IS NULL AS filled
  FROM f
), firms AS (
  SELECT geo, section, year, round_even(coalesce(employees, 0), 0) AS employees,
         round_even(round_even(coalesce(employees, 0), 0) / 10, 0) AS firms
  FROM filled
)"""

FILL_GAPS_NEAREST_SQL = _EMPLOYEES + " SELECT * FROM filled"
FIRMS_FROM_EMPLOYEES_SQL = _EMPLOYEES + " SELECT * FROM firms"

REALLOCATE_SECTIONS_SQL = _PANEL + """,
fa AS (SELECT geo, section, year, value FROM panel WHERE geo = 'CAN' AND variable = 'fixed_assets'),
dn AS (SELECT year, max(CASE WHEN section = 'D' THEN value END) AS d,
              max(CASE WHEN section = 'N' THEN value END) AS n FROM fa GROUP BY year)
SELECT geo, section, year, value FROM fa WHERE section NOT IN ('D', 'E', 'N')
UNION ALL SELECT 'CAN', 'D', year, 0.5 * d FROM dn
UNION ALL SELECT 'CAN', 'N', year, 0.5 * n FROM dn
UNION ALL SELECT 'CAN', 'E', year, 0.5 * d + 0.5 * n FROM dn
"""

SPLIT_BY_WEIGHT_SQL = _EMPLOYEES + ", " + _PANEL_CELLS + """,
p AS (SELECT * FROM panel WHERE geo = 'AUS' AND variable IN ('capital_consumption', 'fixed_assets')),
w AS (SELECT year, max(CASE WHEN section = 'D' THEN employees END) AS wd,
             max(CASE WHEN section = 'E' THEN employees END) AS we
      FROM firms WHERE geo = 'AUS' GROUP BY year),
r AS (SELECT year, CASE WHEN wd + we = 0 THEN 0.0 ELSE we / (wd + we) END AS r FROM w)
SELECT geo, variable, section, year, value FROM p WHERE section NOT IN ('D', 'E')
UNION ALL SELECT p.geo, p.variable, 'D', p.year, p.value * (1 - r.r) FROM p JOIN r USING (year)
  WHERE p.section = 'D'
UNION ALL SELECT p.geo, p.variable, 'E', p.year, p.value * r.r FROM p JOIN r USING (year)
  WHERE p.section = 'D'
"""

_CAPITAL = """capital AS (
  SELECT x.code, k.REF_DATE AS year, CAST(sum(CAST(k.VALUE AS DECIMAL(38, 10))) AS DOUBLE) AS value
  FROM capital_labelled k JOIN industry_crosswalk x ON x.label = k.Industry
  WHERE k.GEO = 'Canada' AND k.Prices = 'Current prices' AND k.Flows_and_stocks = 'Linear depreciation'
    AND k.Assets = 'Total non-residential' AND k.REF_DATE BETWEEN 2010 AND 2022
  GROUP BY ALL
)"""

CANADA_CAPITAL_CONSUMPTION_SQL = _EMPLOYEES + ", " + _CAPITAL + """,
w AS (SELECT year, max(CASE WHEN section = 'N' THEN employees END) AS wn,
             max(CASE WHEN section = 'E' THEN employees END) AS we
      FROM firms WHERE geo = 'CAN' GROUP BY year),
r AS (SELECT year, CASE WHEN wn + we <> 0 THEN we / (wn + we) END AS r FROM w)
SELECT code AS section, year, value FROM capital WHERE code NOT IN ('N and E', 'N', 'E')
UNION ALL SELECT 'N', c.year, c.value * (1 - r.r) FROM capital c LEFT JOIN r USING (year)
  WHERE c.code = 'N and E'
UNION ALL SELECT 'E', c.year, c.value * r.r FROM capital c LEFT JOIN r USING (year)
  WHERE c.code = 'N and E'
"""

ZERO_SERIES_SQL = """
SELECT geo, variable, CAST(y AS INTEGER) AS year, 0.0 AS value
FROM (
  SELECT geo, 'capital_taxes' AS variable FROM country_codes WHERE geo IN ('CAN', 'EST', 'SWE')
  UNION ALL SELECT geo, 'unemployment_benefits' FROM country_codes WHERE geo = 'MEX'
  UNION ALL SELECT geo, 'taxes_products_export' FROM country_codes
), range(2010, 2023) r(y)
"""

EXCHANGE_RATES_SQL = f"""
WITH periods AS (SELECT CAST(y AS VARCHAR) AS period FROM range(2010, 2023) r(y)),
q AS (SELECT currency, TIME_PERIOD AS period, CASE WHEN OBS_VALUE <> 0 THEN OBS_VALUE END AS quote
      FROM fx_quotes WHERE FREQ = 'A' AND statinfo = 'AVG'),
usd AS (SELECT period, quote AS usd FROM q WHERE currency = 'USD')
SELECT c.geo, c.currency, p.period,
       usd.usd / CASE WHEN c.currency = 'EUR' THEN 1.0 ELSE q.quote END AS usd_per_lcu
FROM country_codes c CROSS JOIN periods p
LEFT JOIN q ON q.currency = c.currency AND q.period = p.period
LEFT JOIN usd ON usd.period = p.period
"""

POLICY_RATE_QUARTERLY_SQL = """
SELECT CAST(date - INTERVAL 1 DAY AS DATE) AS date, rate_pct / 100 AS rate FROM policy_rate
WHERE CAST(date - INTERVAL 1 DAY AS DATE) BETWEEN DATE '2005-03-31' AND DATE '2024-12-31'
"""

PIVOT_PERIODS_SQL = "WITH " + _CAPITAL + """
SELECT code, """ + ", ".join(
    f'sum(CASE WHEN year = {y} THEN value END) AS "{y}"' for y in range(2010, 2023)) + """
FROM capital GROUP BY code
"""

EXTEND_LINEAR_SQL = _with_current() + f""",
obs AS (
  SELECT REF_AREA AS geo, CAST(TIME_PERIOD AS INTEGER) AS year, v AS value FROM cur
  WHERE dataset = 'TABLE1_INCOME' AND TRANSACTION = 'D11' AND ACTIVITY = '_T' AND UNIT_MEASURE = 'XDC'
    AND PRICE_BASE = 'V' AND REF_AREA = 'USA' AND {_ANNUAL} AND v IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY geo ORDER BY year DESC) AS from_end FROM obs
), ends AS (
  SELECT a.geo, a.year + 1 AS year, 2 * a.value - b.value AS value
  FROM ranked a JOIN ranked b ON a.geo = b.geo AND a.from_end = 1 AND b.from_end = 2
)
SELECT geo, year, value, false AS added FROM obs
UNION ALL
SELECT geo, year, value, true AS added FROM ends
"""

ANNUAL_TO_QUARTERLY_SQL = f"""
WITH bs AS ({BALANCE_SHEET_SERIES_SQL}),
anchors AS (
  SELECT geo, CAST(substr(period, 1, 4) AS INTEGER) * 4 + 3 AS q, value FROM bs
  WHERE geo = 'KOR' AND variable = 'gov_debt_q' AND value IS NOT NULL AND period LIKE '%-Q4'
), seg AS (
  SELECT geo, q AS q0, value AS v0, lead(q) OVER w AS q1, lead(value) OVER w AS v1,
         row_number() OVER w AS i, count(*) OVER (PARTITION BY geo) AS n
  FROM anchors WINDOW w AS (PARTITION BY geo ORDER BY q)
), quarters AS (
  SELECT q FROM range(2010 * 4, 2024 * 4 + 4) t(q)
)
SELECT s.geo, printf('%d-Q%d', g.q // 4, g.q % 4 + 1) AS period,
       s.v0 + (s.v1 - s.v0) * (g.q - s.q0) / (s.q1 - s.q0) AS value
FROM quarters g JOIN seg s
  ON s.q1 IS NOT NULL AND (g.q >= s.q0 OR s.i = 1) AND (g.q < s.q1 OR s.i = s.n - 1)
"""
