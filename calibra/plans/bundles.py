"""Calibration bundles: annual, quarterly and estimation.

Each bundle is one long table ``(part, variable, geo, counterpart, industry,
use, period, value)`` for all countries at once; the country rules are flags,
filters and anti/semi joins in one lazy plan, not a loop over countries.
``write_bundle`` stores a bundle partitioned by variable.

Rules whose source table is not in the snapshot (a dataset id with no rows,
or dimension columns the table lacks) are skipped, so a missing source never
wipes the series it would have patched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra import catalogue as cat
from calibra.codes import BALANCE_SHEET_QUARTERS, CALIBRATION_YEARS, ESTIMATION_QUARTERS
from calibra.operators import flows as fl
from calibra.operators import fx as fxops
from calibra.operators import harmonize as hz
from calibra.operators import repair as rp
from calibra.operators import series as se
from calibra.operators.revisions import current_values
from calibra.plans import national, side_sources
from calibra.plans.axes import bundle_axes
from calibra.sources.dimensions import members
from calibra.session import materialize
from calibra.sources.tables import has_table, load

BUNDLE_COLUMNS = ("part", "variable", "geo", "counterpart", "industry", "use", "period", "value")


def _long(df: DataFrame, part: str, variable: Column | str, geo: Column | str | None = None,
          counterpart: Column | str | None = None, industry: Column | str | None = None,
          use: Column | str | None = None, period: Column | str | None = None,
          value: Column | str = "value") -> DataFrame:
    def c(x):
        if x is None:
            return F.lit(None).cast("string")
        return (F.col(x) if isinstance(x, str) else x).cast("string")
    var = F.lit(variable) if isinstance(variable, str) else variable
    return df.select(
        F.lit(part).alias("part"), var.alias("variable"), c(geo).alias("geo"),
        c(counterpart).alias("counterpart"), c(industry).alias("industry"), c(use).alias("use"),
        c(period).alias("period"), (F.col(value) if isinstance(value, str) else value)
        .cast("double").alias("value"),
    )


# Quarterly --------------------------------------------------------------------

def quarterly_bundle(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    """Quarterly exchange rates and the five balance-sheet stocks per member,
    2010-Q1 to 2024-Q4; government debt of countries reporting only year-end
    stocks (KOR) is interpolated between fourth quarters."""
    lo, hi = BALANCE_SHEET_QUARTERS
    geos = members(load(spark, data_dir, "country_codes"))
    codes = [m.geo for m in geos]
    rates = fxops.cross_rates(load(spark, data_dir, "fx_quotes"), geos, "Q", lo, hi)
    cur = national.current_everywhere(spark, data_dir, snapshot)
    stocks = se.balance_sheet_series(cur, lo, hi).where(F.col("geo").isin(codes) & (F.col("maturity") == "T"))
    bs = materialize(stocks.drop("maturity"))
    kor = national.quarterly_from_year_end(bs, "KOR").withColumn("variable", F.lit("gov_debt_q"))
    target = kor.select("geo", "variable").distinct()
    bs = rp.override_series(bs, kor.select(*bs.columns), target)
    return _long(rates, "exchange_rates", "usd_per_lcu", "geo", period="period",
                 value="usd_per_lcu").unionByName(
        _long(bs, "balance_sheets", F.col("variable"), "geo", period="period"))


# Estimation -------------------------------------------------------------------

_MEASURES = (("nominal", "nom_{a}_q"), ("real", "real_{a}_q"), ("deflator", "{a}_deflator_q"))


def estimation_bundle(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    """Long-window quarterly exchange rates, nominal/real/deflator series of the
    seven expenditure aggregates per member (2005-Q1 to 2024-Q4), and the
    quarterly policy rate."""
    lo, hi = ESTIMATION_QUARTERS
    geos = members(load(spark, data_dir, "country_codes"))
    rates = fxops.cross_rates(load(spark, data_dir, "fx_quotes"), geos, "Q", lo, hi)
    cur = current_values(load(spark, data_dir, "observations"), snapshot)
    defl = se.expenditure_deflators(cur, lo, hi).where(F.col("geo").isin([m.geo for m in geos]))
    stacked = defl.select(
        "geo", "aggregate", "period",
        F.explode(F.array(*[F.struct(F.lit(m).alias("m"), F.col(m).alias("x")) for m, _ in _MEASURES]))
        .alias("_s"))
    name = F.lit(None).cast("string")
    for m, pattern in _MEASURES:
        pre, post = pattern.split("{a}")
        name = F.when(F.col("_s.m") == m, F.concat(F.lit(pre), F.col("aggregate"), F.lit(post))).otherwise(name)
    series = stacked.select("geo", name.alias("variable"), "period", F.col("_s.x").alias("value"))
    policy = national.policy_rate_quarterly(spark, data_dir)
    return (
        _long(rates, "exchange_rates", "usd_per_lcu", "geo", period="period", value="usd_per_lcu")
        .unionByName(_long(series, "expenditure", F.col("variable"), "geo", period="period"))
        .unionByName(_long(policy, "policy_rate", "policy_rate", period=F.col("date").cast("string"),
                           value="rate"))
    )


# Annual -----------------------------------------------------------------------

def _io_outputs(flows: DataFrame, codes: list[str]) -> DataFrame:
    """The six IO aggregates in bundle form, from one scan of the flows."""
    io = fl.io_outputs(flows, codes)
    return _long(io, "io", F.col("variable"), "geo", "counterpart", "industry", "use", "year")


def _densify(panel: DataFrame, geos: list[str], variables: list[str], years) -> DataFrame:
    grid = se.panel_grid(panel.sparkSession, geos, variables, years)
    cells = panel.withColumn("_present", F.lit(True))
    j = grid.join(cells, ["geo", "variable", "section", "year"], "left")
    return j.select("geo", "variable", "section", "year",
                    F.when(F.col("_present").isNull(), F.lit(0.0)).otherwise(F.col("value")).alias("value"))


def annual_panels(spark: SparkSession, data_dir: str, cur: DataFrame, codes: list[str],
                  years=CALIBRATION_YEARS) -> DataFrame:
    """The five industry panels with rules 1 to 9 and 16 applied, in order."""
    keys = ["geo", "variable", "section", "year", "value"]
    panel = materialize(se.industry_panel(cur, codes, years=years))
    # 1: employees and firms, with the labour-force fallback.
    primary = se.industry_panel(cur, codes, [se.EMPLOYEES], years, absent=None)
    alt_sel = cat.available([cat.LABOUR_FORCE_EMPLOYEES], cur.columns)
    alternative = (se.industry_panel(cur, codes, alt_sel, years, absent=None) if alt_sel
                   else primary.where(F.lit(False)))
    emp = materialize(rp.employment_panel(*(
        d.select("geo", "section", "year", F.col("value").alias("employees")) for d in (primary, alternative))))
    weights = emp.select("geo", "year", "section", F.col("employees").alias("weight"))
    people = emp.select("geo", "section", "year", F.explode(F.array(
        F.struct(F.lit("employees").alias("variable"), F.col("employees").alias("value")),
        F.struct(F.lit("firms").alias("variable"), F.col("firms").alias("value")))).alias("_e")
    ).select("geo", "_e.variable", "section", "year", "_e.value")
    # 2: dwellings gaps become 0.
    panel = panel.withColumn("value", F.when(F.col("variable") == "dwellings",
                                             F.coalesce("value", F.lit(0.0))).otherwise(F.col("value")))
    # 3: AUS splits D into D and E by employees.
    aus = panel.where((F.col("geo") == "AUS") & F.col("variable").isin("capital_consumption", "fixed_assets"))
    aus_split = rp.split_by_weight(aus, weights.where(F.col("geo") == "AUS"), "D", "E", 0.0)
    # 4: CAN fixed assets: fixed transfer of D and N into E.
    can_fa = panel.where((F.col("geo") == "CAN") & (F.col("variable") == "fixed_assets"))
    can_fa = rp.reallocate(can_fa, cat.CANADA_FIXED_ASSET_TRANSFER, keys=("geo", "variable", "year"))
    patches = [aus_split, can_fa]
    targets = [("AUS", "capital_consumption"), ("AUS", "fixed_assets"), ("CAN", "fixed_assets")]
    # 5: CAN capital consumption from the label-coded national table.
    if "CAN" in codes:
        totals = hz.coded_totals(load(spark, data_dir, "capital_labelled"),
                                 load(spark, data_dir, "industry_crosswalk"), years=years)
        can_w = weights.where(F.col("geo") == "CAN").select("year", "section", "weight")
        can_cc = rp.split_by_weight(totals.select(F.col("code").alias("section"), "year", "value"),
                                    can_w, "N", "E", None, keys=("year",), source=hz.COMPOUND_CODE)
        can_cc = can_cc.where(F.col("section").isin(list(se.SECTIONS))).select(
            F.lit("CAN").alias("geo"), F.lit("capital_consumption").alias("variable"),
            "section", "year", "value")
        patches.append(_densify(can_cc, ["CAN"], ["capital_consumption"], years))
        targets.append(("CAN", "capital_consumption"))
    # 6: POL fixed assets and MEX capital consumption from side tables.
    if "POL" in codes and has_table(spark, data_dir, "regional_fixed_assets"):
        patches.append(side_sources.poland_fixed_assets(spark, data_dir, years))
        targets.append(("POL", "fixed_assets"))
    if "MEX" in codes and has_table(spark, data_dir, "capital_totals"):
        patches.append(side_sources.mexico_capital_consumption(spark, data_dir, cur, years))
        targets.append(("MEX", "capital_consumption"))
    # 7: MEX fixed assets from the national total and US section shares.
    if "MEX" in codes and "USA" in codes:
        mex = national.allocate_from_donor(cur, codes, "MEX", "USA", years).select(
            "geo", F.lit("fixed_assets").alias("variable"), "section", "year", "value")
        patches.append(_densify(mex, ["MEX"], ["fixed_assets"], years))
        targets.append(("MEX", "fixed_assets"))
    patch = patches[0]
    for p in patches[1:]:
        patch = patch.unionByName(p.select(*patch.columns))
    tdf = spark.createDataFrame(targets, "geo string, variable string")
    panel = rp.override_series(panel.select(*keys), patch.select(*keys), tdf)
    # 8, 9: final-year extrapolations.
    if years[1] == 2022:
        panel = rp.extrapolate_last_year(panel, cat.EXTRAPOLATION_RULES, 2022)
    # 16: merge sections R and S in every panel.
    panel = panel.unionByName(people.select(*keys))
    return rp.merge_categories(panel, {"R_S": ("R", "S")})


def annual_series(spark: SparkSession, data_dir: str, cur: DataFrame, codes: list[str],
                  years=CALIBRATION_YEARS) -> DataFrame:
    """The fifteen national series per member with rules 11 to 15 applied."""
    window = se.annual(cur, years) & F.col("REF_AREA").isin(codes)
    selectors = [s for s in cat.available(cat.ANNUAL_SELECTORS, cur.columns)
                 if s.name not in cat.PANEL_VARIABLES + ("employees",)]
    tagged = materialize(se.series_frame(se.select_series(cur, selectors, extra=window)))
    combined = se.combine_series(tagged, cat.COMBINED_TERMS)
    parts = {n for terms in cat.COMBINED_TERMS.values() for n in terms[:2]}
    series = tagged.where(~F.col("variable").isin(list(parts))).unionByName(combined.select(*tagged.columns))
    series = series.where(~F.col("variable").isin([*cat.BENEFIT_RULES, *side_sources.REVENUE_VARIABLES]))
    # 11, 12: the government's revenue, with other sources or zeros for single countries.
    series = series.unionByName(side_sources.revenue_from(spark, data_dir, cur, codes, years))
    # 11: MEX wages from the sector accounts; a source without rows replaces nothing.
    mex_wages = se.Selector("wages", {"table": national.ALTERNATIVE, "dataset": "TABLE14", "SECTOR": "S1",
                                      "COUNTERPART_SECTOR": "S1", "ACCOUNTING_ENTRY": "D", "TRANSACTION": "D11",
                                      "UNIT_MEASURE": "XDC", "PRICE_BASE": "V", "REF_AREA": "MEX"})
    wages = se.series_frame(se.select_series(cur, [mex_wages], extra=window))
    series = rp.override_series(series, wages.select(*series.columns), wages.select("geo", "variable"))
    # 14: USA wages gain one point past the last observed year, kept inside the window.
    usa = series.where((F.col("geo") == "USA") & (F.col("variable") == "wages"))
    ext = rp.extend_linear(usa, ["geo", "variable"]).where(F.col("year") <= years[1]).drop("added")
    series = rp.override_series(series, ext.select(*series.columns),
                                spark.createDataFrame([("USA", "wages")], "geo string, variable string"))
    # 13, 15: benefits from the first usable source.
    benefits = national.benefits_from(spark, cur, codes, years).drop("source")
    series = series.unionByName(benefits.select(*series.columns))
    return series


def annual_bundle(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    """Annual exchange rates, the sixteen IO outputs, five industry panels and
    fifteen national series per member, 2010-2022, with the repair rules."""
    cc = load(spark, data_dir, "country_codes")
    geos = members(cc)
    codes = [m.geo for m in geos]
    lo, hi = CALIBRATION_YEARS
    # One revision merge for every annual rule, restricted to members' calibration
    # years (pushed to the scan) and materialised once for the many branches below.
    cur = materialize(national.current_everywhere(spark, data_dir, snapshot).where(
        se.annual(None, CALIBRATION_YEARS) & F.col("REF_AREA").isin(codes)))
    rates = fxops.cross_rates(load(spark, data_dir, "fx_quotes"), geos, "A", str(lo), str(hi))
    io = _io_outputs(load(spark, data_dir, "io_flows"), codes)
    panels = annual_panels(spark, data_dir, cur, codes)
    series = annual_series(spark, data_dir, cur, codes)
    return (
        _long(rates, "exchange_rates", "usd_per_lcu", "geo", period="period", value="usd_per_lcu")
        .unionByName(io)
        .unionByName(_long(panels, "panels", F.col("variable"), "geo", industry="section", period="year"))
        .unionByName(_long(series, "series", F.col("variable"), "geo", period="year"))
    )


def build_bundles(spark: SparkSession, data_dir: str, out_dir: str, snapshot: str | None = None) -> dict:
    """Write the three bundles under ``out_dir`` (``annual``, ``quarterly``, ``estimation``).

    Returns the folder of each. Their code lists and calendars go to ``axes`` beside them,
    partitioned by bundle.
    """
    from calibra.sources.bundle import write_bundle
    paths = {}
    for name, job in (("annual", annual_bundle), ("quarterly", quarterly_bundle),
                      ("estimation", estimation_bundle)):
        paths[name] = write_bundle(job(spark, data_dir, snapshot), f"{out_dir.rstrip('/')}/{name}")
    bundle_axes(spark, data_dir).coalesce(1).write.partitionBy("bundle").parquet(f"{out_dir.rstrip('/')}/axes")
    return paths


def ar1_estimation(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    """AR(1) persistence of quarterly log growth of each member's nominal, real
    and deflator expenditure series over the estimation window."""
    from calibra.operators.estimation import ar1, growth
    lo, hi = ESTIMATION_QUARTERS
    geos = [m.geo for m in members(load(spark, data_dir, "country_codes"))]
    cur = current_values(load(spark, data_dir, "observations"), snapshot)
    defl = se.expenditure_deflators(cur, lo, hi).where(F.col("geo").isin(geos))
    long = defl.select("geo", "aggregate", "period_idx", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m, _ in _MEASURES])).alias("_s")
    ).select("geo", "aggregate", F.col("_s.measure").alias("measure"), "period_idx", "_s.value")
    keys = ["geo", "aggregate", "measure"]
    return ar1(growth(long, keys), keys)
