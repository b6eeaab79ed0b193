"""National-accounts series picked from current observation values.

Input is the current-values form of an observation table (one row per cell,
value ``v``; see :mod:`calibra.operators.revisions`). Selectors are equality
and ``IN`` tests on dimension columns; they are applied before any shuffle, so
Catalyst pushes them through the revision aggregate down to the Parquet scan.
Many named series are tagged in one pass: a row may feed several names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calibra.codes import SECTIONS, SERIES_COLUMNS
from calibra.functions.numeric import is_finite
from calibra.functions.periods import quarter_index, quarter_of, year_of


def _test(col: str, want) -> Column:
    if isinstance(want, (list, tuple, set, frozenset)):
        return F.col(col).isin(list(want))
    return F.col(col) == want


def matches(tests: Mapping[str, object]) -> Column:
    """Conjunction of ``column = value`` / ``column IN (...)`` tests."""
    cond = F.lit(True)
    for col, want in tests.items():
        cond = cond & _test(col, want)
    return cond


@dataclass(frozen=True)
class Selector:
    """One named series: its dimension tests, a unit factor and optional per-country overrides."""
    name: str
    tests: Mapping[str, object]
    scale: float = 1.0
    overrides: Mapping[str, Mapping[str, object]] = field(default_factory=dict)

    def predicate(self) -> Column:
        if not self.overrides:
            return matches(self.tests)
        geos = list(self.overrides)
        cond = ~F.col("REF_AREA").isin(geos) & matches(self.tests)
        for geo, changes in self.overrides.items():
            cond = cond | ((F.col("REF_AREA") == geo) & matches({**self.tests, **changes}))
        return cond


def select_series(current: DataFrame, selectors: Sequence[Selector],
                  extra: Column | None = None) -> DataFrame:
    """Tag rows with the name of every selector they satisfy, in one scan.

    Returns the input columns plus ``variable`` and ``value`` (``v`` times the
    selector's factor). ``extra`` is a further filter shared by all selectors
    (country, period window).
    """
    any_match = F.lit(False)
    for s in selectors:
        any_match = any_match | s.predicate()
    rows = current.where(any_match if extra is None else (extra & any_match))
    tags = F.array_compact(F.array(*[
        F.when(s.predicate(), F.struct(F.lit(s.name).alias("n"), F.lit(float(s.scale)).alias("f")))
        for s in selectors
    ]))
    tagged = rows.withColumn("_tag", F.explode(tags))
    return tagged.withColumn("variable", F.col("_tag.n")).withColumn(
        "value", F.col("v") * F.col("_tag.f")
    ).drop("_tag")


def annual(current: DataFrame, years: tuple[int, int]) -> Column:
    return (F.col("FREQ") == "A") & F.col("TIME_PERIOD").isin(
        [str(y) for y in range(years[0], years[1] + 1)]
    )


def quarterly(lo: str, hi: str) -> Column:
    ya, qa = int(lo[:4]), int(lo[-1])
    yb, qb = int(hi[:4]), int(hi[-1])
    labels = [f"{y}-Q{q}" for y in range(ya, yb + 1) for q in range(1, 5)
              if (y, q) >= (ya, qa) and (y, q) <= (yb, qb)]
    return (F.col("FREQ") == "Q") & F.col("TIME_PERIOD").isin(labels)


def series_frame(tagged: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(geo, variable, *keys, year, value)`` from tagged annual rows."""
    return tagged.select(
        F.col("REF_AREA").alias("geo"), "variable", *keys,
        year_of("TIME_PERIOD").alias("year"), "value",
    )


def combine_series(tagged: DataFrame, terms: Mapping[str, tuple[str, str, float]],
                   keys: Sequence[str] = ("geo",), period: str = "year") -> DataFrame:
    """Signed sums of two series aligned by period.

    ``terms`` maps a result name to ``(first, second, sign)``: result =
    first + sign x second. A result exists for a key only if both terms are
    present with exactly the same set of periods; a missing term value gives NULL.
    Input columns: ``*keys, variable, period, value``.
    """
    parts = []
    for name, (a, b, sign) in terms.items():
        parts.append(
            tagged.where(F.col("variable").isin(a, b)).select(
                *keys, F.lit(name).alias("_result"), period,
                F.when(F.col("variable") == a, 1).otherwise(2).alias("_term"), "value",
                F.lit(float(sign)).alias("_sign"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    per_period = rows.groupBy(*keys, "_result", period).agg(
        F.max(F.when(F.col("_term") == 1, 1)).alias("_has_a"),
        F.max(F.when(F.col("_term") == 2, 1)).alias("_has_b"),
        F.max(F.when(F.col("_term") == 1, F.col("value"))).alias("_a"),
        F.max(F.when(F.col("_term") == 2, F.col("value"))).alias("_b"),
        F.first("_sign").alias("_sign"),
    )
    w = Window.partitionBy(*keys, "_result")
    both = F.coalesce(F.col("_has_a"), F.lit(0)) * F.coalesce(F.col("_has_b"), F.lit(0))
    aligned = per_period.withColumn("_all", F.min(both).over(w)).where(F.col("_all") == 1)
    return aligned.select(
        *keys, F.col("_result").alias("variable"), period,
        (F.col("_a") + F.col("_sign") * F.col("_b")).alias("value"),
    )


@dataclass(frozen=True)
class Aggregate:
    name: str
    sector: str
    transaction: str


# The seven quarterly expenditure aggregates, as (SECTOR, TRANSACTION).
EXPENDITURE_AGGREGATES: tuple[Aggregate, ...] = (
    Aggregate("gdp", "S1", "B1GQ"),
    Aggregate("hh_consumption", "S1M", "P3"),
    Aggregate("gov_consumption", "S13", "P3"),
    Aggregate("final_consumption", "S1", "P3"),
    Aggregate("fixed_cf", "S1", "P51G"),
    Aggregate("exports", "S1", "P6"),
    Aggregate("imports", "S1", "P7"),
)


def expenditure_deflators(current: DataFrame, lo: str = "2005-Q1", hi: str = "2024-Q4",
                          real_base: str = "L", real_base_overrides: Mapping[str, str] | None = None,
                          aggregates: Sequence[Aggregate] = EXPENDITURE_AGGREGATES) -> DataFrame:
    """Nominal (price base V), real and deflator = nominal / real per country,
    aggregate and quarter. The real price base is ``L`` unless overridden for a
    country (volumes chained differently)."""
    overrides = dict(real_base_overrides if real_base_overrides is not None else {"MEX": "Q"})
    real_pb = F.lit(real_base)
    for geo, pb in overrides.items():
        real_pb = F.when(F.col("REF_AREA") == geo, F.lit(pb)).otherwise(real_pb)
    pair = F.lit(None).cast("string")
    cond = F.lit(False)
    for a in reversed(list(aggregates)):
        hit = (F.col("SECTOR") == a.sector) & (F.col("TRANSACTION") == a.transaction)
        pair = F.when(hit, F.lit(a.name)).otherwise(pair)
        cond = cond | hit
    bases = sorted({real_base, *overrides.values(), "V"})
    rows = current.where(
        (F.col("dataset") == "QNA") & quarterly(lo, hi) & (F.col("ADJUSTMENT") == "Y")
        & (F.col("UNIT_MEASURE") == "XDC") & F.col("PRICE_BASE").isin(bases) & cond
    ).withColumn("aggregate", pair)
    is_nom = F.col("PRICE_BASE") == "V"
    is_real = F.col("PRICE_BASE") == real_pb
    rows = rows.where(is_nom | is_real)
    out = rows.groupBy(F.col("REF_AREA").alias("geo"), "aggregate",
                       F.col("TIME_PERIOD").alias("period")).agg(
        F.max(F.when(is_nom, F.col("v"))).alias("nominal"),
        F.max(F.when(is_real, F.col("v"))).alias("real"),
    )
    return out.select(
        "geo", "aggregate", "period", quarter_index("period").alias("period_idx"),
        "nominal", "real", F.try_divide(F.col("nominal"), F.col("real")).alias("deflator"),
    )


SERIES_KEY = ("dataset", "TRANSACTION", "SECTOR", "ACTIVITY", "PRICE_BASE")


def series_coverage(current: DataFrame, members: Sequence[str],
                    years: tuple[int, int] = (2010, 2022),
                    key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Completeness of each series for each member over a year window.

    ``present`` counts years with a row, ``missing`` years without a value
    (absent or missing), ``finite`` tells whether every present value is a
    finite number, ``complete`` whether no year is missing. The grid is every
    member times every series any member has in the window.
    """
    n_years = years[1] - years[0] + 1
    rows = current.where(annual(current, years) & F.col("REF_AREA").isin(list(members)))
    per_year = rows.groupBy(F.col("REF_AREA").alias("geo"), *key, "TIME_PERIOD").agg(
        F.max(F.col("v").isNotNull().cast("int")).alias("_has_v"),
        F.min(F.when(F.col("v").isNotNull(), is_finite("v").cast("int"))).alias("_fin"),
    )
    stats = per_year.groupBy("geo", *key).agg(
        F.count(F.lit(1)).alias("_present"),
        F.sum("_has_v").alias("_valued"),
        F.min("_fin").alias("_fin"),
    )
    # each series lists the members that have it; the others follow from the member list
    per_series = stats.groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct(
        "geo", F.struct("_present", "_valued", "_fin")))).alias("_found"))
    j = per_series.select("*", F.explode(F.array(*[F.lit(g) for g in members])).alias("geo")).withColumn(
        "_s", F.col("_found")[F.col("geo")]).select("geo", *key, "_s.*")
    present = F.coalesce(F.col("_present"), F.lit(0)).cast("int")
    valued = F.coalesce(F.col("_valued"), F.lit(0)).cast("int")
    return j.select(
        "geo",
        F.col("dataset"), F.col("TRANSACTION").alias("transaction"), F.col("SECTOR").alias("sector"),
        F.col("ACTIVITY").alias("activity"), F.col("PRICE_BASE").alias("price_base"),
        present.alias("present"),
        (F.lit(n_years) - valued).cast("int").alias("missing"),
        F.coalesce(F.col("_fin") == 1, F.lit(True)).alias("finite"),
        (valued == n_years).alias("complete"),
    )


def ordered_series(current: DataFrame, keys: Sequence[str] = SERIES_COLUMNS) -> DataFrame:
    """Each series as one vector of values in period order, with its period labels.

    A series' periods are bounded by its calendar, so the per-series list is
    small; ``array_sort`` on (year, quarter, label) makes the order independent
    of input order and partitioning.
    """
    item = F.struct(
        year_of("TIME_PERIOD").alias("y"), quarter_of("TIME_PERIOD").alias("q"),
        F.col("TIME_PERIOD").alias("p"), F.col("v").alias("x"),
    )
    grouped = current.groupBy(*keys).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    return grouped.select(
        *keys,
        F.transform("_items", lambda e: e["p"]).alias("periods"),
        F.transform("_items", lambda e: e["x"]).alias("values"),
    )


# Annual industry panels: name -> dimension tests (sections A to S as ACTIVITY).
PANEL_SELECTORS: tuple[Selector, ...] = (
    Selector("capital_consumption", {"dataset": "TABLE6", "TRANSACTION": "P51C",
                                     "UNIT_MEASURE": "XDC", "PRICE_BASE": "V"}),
    Selector("fixed_assets", {"dataset": "TABLE9A", "INSTR_ASSET": "N11N",
                              "UNIT_MEASURE": "XDC", "PRICE_BASE": "V"}),
    Selector("dwellings", {"dataset": "TABLE9A", "INSTR_ASSET": "N111N",
                           "UNIT_MEASURE": "XDC", "PRICE_BASE": "V"}),
)

EMPLOYEES = Selector("employees", {"dataset": "TABLE7", "TRANSACTION": "SAL", "UNIT_MEASURE": "PS"},
                     scale=1000.0)


def panel_grid(spark, members: Sequence[str], variables: Sequence[str],
               years: tuple[int, int], sections: Sequence[str] = SECTIONS) -> DataFrame:
    """Every (geo, variable, section, year) of a panel; sized by the code lists only."""
    base = spark.range(1).select(F.explode(F.array(*[F.lit(g) for g in members])).alias("geo"))
    base = base.select("geo", F.explode(F.array(*[F.lit(v) for v in variables])).alias("variable"))
    base = base.select("geo", "variable",
                       F.explode(F.array(*[F.lit(s) for s in sections])).alias("section"))
    return base.select("geo", "variable", "section",
                       F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("year"))


def industry_panel(current: DataFrame, members: Sequence[str],
                   selectors: Sequence[Selector] = PANEL_SELECTORS,
                   years: tuple[int, int] = (2010, 2022),
                   absent: float | None = 0.0) -> DataFrame:
    """Dense country x section x year panels. An absent cell takes ``absent``
    (0 by default); a present cell without a value stays NULL."""
    tagged = select_series(
        current, selectors,
        extra=annual(current, years) & F.col("REF_AREA").isin(list(members))
        & F.col("ACTIVITY").isin(list(SECTIONS)),
    )
    cells = tagged.groupBy(
        F.col("REF_AREA").alias("geo"), "variable", F.col("ACTIVITY").alias("section"),
        year_of("TIME_PERIOD").alias("year"),
    ).agg(F.max("value").alias("_v"), F.lit(True).alias("_present"))
    grid = panel_grid(current.sparkSession, members, [s.name for s in selectors], years)
    j = grid.join(cells, ["geo", "variable", "section", "year"], "left")
    fill = F.lit(absent).cast("double") if absent is not None else F.lit(None).cast("double")
    return j.select("geo", "variable", "section", "year",
                    F.when(F.col("_present").isNull(), fill).otherwise(F.col("_v")).alias("value"))


@dataclass(frozen=True)
class BalanceSheetItem:
    name: str
    dataset: str
    sector: str
    entry: str
    asset: str
    extra: Mapping[str, str] = field(default_factory=dict)


# Quarterly balance-sheet stocks. Those without a MATURITY test keep a row for every maturity.
BALANCE_SHEET_ITEMS: tuple[BalanceSheetItem, ...] = (
    BalanceSheetItem("households_cash_q", "T720R", "S1M", "A", "F2"),
    BalanceSheetItem("firm_cash_q", "T720R", "S11", "A", "F2"),
    BalanceSheetItem("firm_debt_q", "T720R", "S11", "L", "F4", {"MATURITY": "T"}),
    BalanceSheetItem("bank_equity_q", "T720R", "S12K", "L", "F5"),
    BalanceSheetItem("gov_debt_q", "T7PSD", "S13", "L", "FD4",
                     {"MATURITY": "T", "DEBT_BREAKDOWN": "INST"}),
)

# Countries that publish a balance-sheet table under another id.
BALANCE_SHEET_TABLE_OVERRIDES: dict[str, dict[str, str]] = {"AUS": {"T720R": "T710R"}}


def balance_sheet_series(current: DataFrame, lo: str = "2010-Q1", hi: str = "2024-Q4",
                         items: Sequence[BalanceSheetItem] = BALANCE_SHEET_ITEMS,
                         table_overrides: Mapping[str, Mapping[str, str]] = BALANCE_SHEET_TABLE_OVERRIDES
                         ) -> DataFrame:
    """Quarterly stocks per country, maturity and period: ``(geo, variable, maturity, period, value)``."""
    selectors = []
    for it in items:
        tests = {"dataset": it.dataset, "SECTOR": it.sector, "ACCOUNTING_ENTRY": it.entry,
                 "INSTR_ASSET": it.asset, **it.extra}
        ov = {geo: {"dataset": m[it.dataset]} for geo, m in table_overrides.items() if it.dataset in m}
        selectors.append(Selector(it.name, tests, overrides=ov))
    common = (quarterly(lo, hi) & (F.col("UNIT_MEASURE") == "XDC") & (F.col("PRICE_BASE") == "V")
              & (F.col("TRANSACTION") == "LE") & (F.col("CURRENCY_DENOM") == "_T")
              & (F.col("COUNTERPART_SECTOR") == "S1"))
    tagged = select_series(current, selectors, extra=common)
    return tagged.select(F.col("REF_AREA").alias("geo"), "variable", F.col("MATURITY").alias("maturity"),
                         F.col("TIME_PERIOD").alias("period"), "value")
