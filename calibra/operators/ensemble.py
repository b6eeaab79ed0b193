"""Monte Carlo ensembles of the policy model: cleaning and scenario statistics.

Long form: ``(geo, scenario, seed, t, variable, industry, value)``; ``industry``
is NULL for economy-wide fields. Seed k of a country is paired across the
scenarios of that country. Only a handful of countries exist, so no step is
keyed by country alone: pairing windows are keyed by (geo, seed, variable,
industry[, t]) and statistics by (geo, scenario, variable, industry, t).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calibra.codes import GDP_PROBE, MODEL_SECTORS
from calibra.functions.periods import date_quarter_label, from_datenum, shift_quarter
from calibra.operators import quantiles as qt
from calibra.session import materialize

ENSEMBLE_COLUMNS = ("geo", "scenario", "seed", "t", "variable", "industry", "value")

# Result fields the model launcher keeps for analysis.
KEPT_FIELDS: tuple[str, ...] = (
    "nominal_gdp", "real_gdp", "nominal_household_consumption", "real_household_consumption",
    "log_avg_cpu_f", "log_avg_dpl_f", "log_avg_exp_f", "log_avg_cpu_fg", "log_avg_dpl_fg",
    "log_avg_exp_fg", "deflator_ppi_f", "deflator_ppi_fg", "dyn_bilateral_trade_g", "tariffs_paid",
)

# Import-share fields and the origin each names.
TRADE_SHARE_FIELDS: tuple[str, ...] = (
    "nominal_imports_from_usa_tot_quarterly", "nominal_imports_from_can_tot_quarterly",
)

# Fields of the cumulative-effect table.
CUMULATIVE_FIELDS: tuple[str, ...] = (
    "real_gdp_growth_quarterly", "household_consumption_deflator_growth_quarterly",
)

# Producer-inflation components, in stacking order, and the total.
INFLATION_COMPONENTS: tuple[tuple[str, str], ...] = (
    ("infl_ppi_cpu_quarterly", "cost_push"),
    ("infl_ppi_dpl_quarterly", "demand_pull"),
    ("infl_ppi_exp_quarterly", "expectations"),
    ("infl_ppi_rsd_quarterly", "residual"),
)
INFLATION_TOTAL = ("infl_ppi_quarterly", "total")

SECTOR_DEFLATOR = "deflator_ppi_fg"
AGGREGATE_DEFLATOR = "deflator_ppi_f"


def keep_variables(ens: DataFrame, names: Sequence[str] = KEPT_FIELDS) -> DataFrame:
    """Rows of the listed fields only; listed names without rows are ignored."""
    return ens.where(F.col("variable").isin(list(names)))


def require_probe(ens: DataFrame, probe: str = GDP_PROBE) -> None:
    """Fails when a scenario of a country has rows but no probe field.

    One small aggregate per (geo, scenario), checked when the plan is built.
    """
    lacking = (
        ens.groupBy("geo", "scenario")
        .agg(F.max((F.col("variable") == probe).cast("int")).alias("_has"))
        .where(F.col("_has") == 0)
        .limit(1)
        .collect()
    )
    if lacking:
        r = lacking[0]
        raise ValueError(f"scenario {r.scenario} of {r.geo} has rows but no {probe} field")


def bad_seeds(ens: DataFrame, probe: str = GDP_PROBE) -> DataFrame:
    """Failed runs per country, pooled over scenarios: the probe field is NULL,
    NaN, 0 or infinite at some period. ``reason`` is the highest-priority
    problem found (missing, zero, infinite). Fails when a scenario with rows
    has no probe field at all."""
    require_probe(ens, probe)
    v = F.col("value")
    priority = (
        F.when(v.isNull() | F.isnan(v), 1).when(v == 0, 2).when(F.abs(v) == float("inf"), 3)
    )
    return (
        ens.where(F.col("variable") == probe)
        .select("geo", "seed", priority.alias("_p"))
        .where(F.col("_p").isNotNull())
        .groupBy("geo", "seed")
        .agg(F.min("_p").alias("_p"))
        .select("geo", "seed",
                F.element_at(F.array(F.lit("missing"), F.lit("zero"), F.lit("infinite")),
                             F.col("_p")).alias("reason"))
    )


# Most failed runs broadcast to the anti join that removes them; beyond it the
# join shuffles.
MAX_BROADCAST_SEEDS = 500_000


def clean_ensemble(ens: DataFrame, probe: str = GDP_PROBE) -> DataFrame:
    """All rows whose (geo, seed) is not a failed run, columns unchanged.

    The failed-run set is computed once and materialised in the shared
    checkpoint folder, so every statistic built on the cleaned rows reuses it
    instead of scanning the probe field again. It is broadcast to the anti
    join when its counted size is within ``MAX_BROADCAST_SEEDS``, and joined
    with a shuffle otherwise.
    """
    bad = materialize(bad_seeds(ens, probe).select("geo", "seed"))
    few = bad.limit(MAX_BROADCAST_SEEDS + 1).count() <= MAX_BROADCAST_SEEDS
    return ens.join(F.broadcast(bad) if few else bad, ["geo", "seed"], "left_anti").select(
        *ENSEMBLE_COLUMNS)


def baseline_deviation(ens: DataFrame, baseline: int = 0) -> DataFrame:
    """Scenario minus its paired baseline run, per seed, period, field and sector.

    Pairing is a window over (geo, seed, variable, industry, t), which holds
    one row per scenario, instead of a self join; a NULL industry pairs with
    NULL. Rows without a baseline partner are left out.
    """
    w = Window.partitionBy("geo", "seed", "variable", "industry", "t")
    base = F.col("scenario") == baseline
    paired = ens.select(
        *ENSEMBLE_COLUMNS,
        F.max(F.when(base, F.col("value"))).over(w).alias("_base"),
        F.max(F.when(base, F.lit(1))).over(w).alias("_has"),
    )
    return paired.where(F.col("_has") == 1).select(
        "geo", "scenario", "seed", "t", "variable", "industry",
        (F.col("value") - F.col("_base")).alias("deviation"),
    )


STAT_KEYS = ("geo", "scenario", "variable", "industry", "t")


def ensemble_mean(ens: DataFrame) -> DataFrame:
    """Mean over seeds per country, scenario, field, sector and quarter (NULL skipped)."""
    return (
        ens.groupBy(*STAT_KEYS)
        .agg(F.count("value").alias("seeds"), F.avg("value").alias("mean"))
        .where(F.col("seeds") > 0)
    )


def _band(mean: Column, q_lo: Column, q_hi: Column) -> tuple[Column, Column]:
    return mean - F.abs(q_lo - mean), mean + F.abs(q_hi - mean)


# Groups with fewer values than this get exact quantiles even when a sketch is
# asked for: the sketch answers with a stored value whose rank can be almost one
# position off p x (n - 1), which is within 0.01 x n only from about 91 values on.
SKETCH_MIN_VALUES = 100


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, lo: float, hi: float,
                    exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per group with a non-NULL value: ``keys``, ``seeds`` (values used), ``mean``
    and ``_q = array(q_lo, q_hi)``.

    Exact quantiles interpolate linearly between order statistics and are found
    by rank (``quantiles.exact_quantiles``), so no group is held in one task.
    With ``exact=False`` groups of at least ``SKETCH_MIN_VALUES`` values take
    Spark's mergeable sketch (rank error at most n / accuracy plus the step to
    a stored value), combined map-side; smaller groups stay exact, holding at
    most that many values. Group sizes come from one counting pass; when no group
    reaches the threshold one exact aggregate is enough, and otherwise the list
    of small groups is broadcast only when the number of groups is within bounds.
    """
    if exact:
        q = qt.exact_quantiles(df, keys, value, (lo, hi), accuracy)
        return q.select(*keys, F.col("n").alias("seeds"), "mean", F.col("q").alias("_q"))
    groups, largest = qt.group_sizes(df, keys, value)
    if largest < SKETCH_MIN_VALUES:
        # every group is small: exact quantiles, at most SKETCH_MIN_VALUES values each
        return df.groupBy(*keys).agg(
            F.count(value).alias("seeds"), F.avg(value).alias("mean"),
            F.percentile(value, [lo, hi]).alias("_q"),
        ).where(F.col("seeds") > 0)
    small = materialize(df.groupBy(*keys).agg(F.count(value).alias("_n"))
                        .where((F.col("_n") > 0) & (F.col("_n") < SKETCH_MIN_VALUES))
                        .select(*keys, F.lit(True).alias("_small")))
    tagged = qt.null_safe_join(df, small, keys, "left", broadcast=groups <= qt.MAX_BROADCAST_GROUPS)
    is_small = F.col("_small").isNotNull()
    q_exact = F.percentile(F.when(is_small, F.col(value)), [lo, hi])
    q_sketch = F.percentile_approx(F.when(~is_small, F.col(value)), [lo, hi], accuracy)
    return tagged.groupBy(*keys).agg(
        F.count(value).alias("seeds"), F.avg(value).alias("mean"),
        F.coalesce(q_exact, q_sketch).alias("_q"),
    ).where(F.col("seeds") > 0)


def band_stats(df: DataFrame, keys: Sequence[str], value: str = "value", lo: float = 0.1,
               hi: float = 0.9, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Mean, ``lo``/``hi`` quantiles and the band mean -/+ |q - mean| per group.

    Quantiles come from ``group_quantiles``: exact by default, sketch-based for
    large groups with ``exact=False``. Counts and means are always exact.
    """
    out = group_quantiles(df, keys, value, lo, hi, exact, accuracy)
    q_lo, q_hi = F.col("_q")[0], F.col("_q")[1]
    lower, upper = _band(F.col("mean"), q_lo, q_hi)
    return out.select(*keys, "seeds", "mean", q_lo.alias("q10"), q_hi.alias("q90"),
                      lower.alias("lower"), upper.alias("upper"))


def ensemble_band(ens: DataFrame, lo: float = 0.1, hi: float = 0.9, exact: bool = True,
                  accuracy: int = 10000) -> DataFrame:
    """Uncertainty band per country, scenario, field, sector and quarter."""
    return band_stats(ens, STAT_KEYS, lo=lo, hi=hi, exact=exact, accuracy=accuracy)


def trade_share_bands(ens: DataFrame, fields: Sequence[str] = TRADE_SHARE_FIELDS) -> DataFrame:
    """Import shares in percent: mean and band per importer, origin, scenario and quarter."""
    rows = keep_variables(ens, fields).select(
        F.col("geo").alias("importer"),
        F.upper(F.regexp_extract("variable", r"^nominal_imports_from_([a-z]+)_tot_quarterly$", 1))
        .alias("origin"),
        "scenario", "t", (F.col("value") * 100).alias("value"),
    )
    return band_stats(rows, ("importer", "origin", "scenario", "t")).select(
        "importer", "origin", "scenario", "t", "mean", "lower", "upper"
    )


def cumulative_deviation(ens: DataFrame, fields: Sequence[str] = CUMULATIVE_FIELDS,
                         horizon: int = 8, baseline: int = 0) -> DataFrame:
    """Mean over seeds of the sum of 100 x (scenario - baseline) over the first
    ``horizon`` periods (summed, not compounded). A seed with a NULL or a
    missing pair in that range is left out."""
    dev = baseline_deviation(keep_variables(ens, fields), baseline).where(
        (F.col("scenario") != baseline) & F.col("t").between(0, horizon - 1)
    )
    per_seed = dev.groupBy("geo", "scenario", "variable", "seed").agg(
        F.count("deviation").alias("_n"), F.sum(F.col("deviation") * 100).alias("_sum")
    ).where(F.col("_n") == horizon)
    return per_seed.groupBy("geo", "scenario", "variable").agg(
        F.count(F.lit(1)).alias("seeds"), F.avg("_sum").alias("effect")
    )


def signed_stack(df: DataFrame, keys: Sequence[str], order: str, value: str) -> Column:
    """Offset of each component when stacking positives and negatives apart:
    the sum of earlier components of the same sign (0 counts as positive)."""
    sign = F.when(F.col(value).isNotNull(), F.col(value) >= 0)
    w = (Window.partitionBy(*keys, sign).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    return F.when(F.col(value).isNotNull(), F.coalesce(F.sum(value).over(w), F.lit(0.0)))


def inflation_decomposition(ens: DataFrame, baseline: int = 0,
                            components: Sequence[tuple[str, str]] = INFLATION_COMPONENTS,
                            total: tuple[str, str] = INFLATION_TOTAL) -> DataFrame:
    """100 x (scenario mean - baseline mean) for each producer-inflation
    component and the total, from the second quarter on, with stacking offsets."""
    names = dict(list(components) + [total])
    order = {f: i for i, (f, _) in enumerate(list(components) + [total])}
    means = (
        keep_variables(ens, list(names)).where(F.col("t") >= 1)
        .groupBy("geo", "scenario", "variable", "t").agg(F.avg("value").alias("_m"))
    )
    w = Window.partitionBy("geo", "variable", "t")
    base = F.col("scenario") == baseline
    paired = means.select(
        "*",
        F.max(F.when(base, F.col("_m"))).over(w).alias("_b"),
        F.max(F.when(base, F.lit(1))).over(w).alias("_has"),
    ).where((F.col("_has") == 1) & ~base)
    comp_map = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    ord_map = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    dev = paired.select(
        "geo", "scenario", "t",
        comp_map[F.col("variable")].alias("component"),
        ord_map[F.col("variable")].alias("_order"),
        (100 * (F.col("_m") - F.col("_b"))).alias("deviation"),
    )
    parts = dev.where(F.col("component") != total[1])
    tot = dev.where(F.col("component") == total[1])
    stacked = parts.withColumn("offset", signed_stack(parts, ("geo", "scenario", "t"),
                                                      "_order", "deviation"))
    return stacked.unionByName(tot.withColumn("offset", F.lit(None).cast("double"))).select(
        "geo", "scenario", "t", "component", "deviation", "offset"
    )


def seed_inflation_deviation(ens: DataFrame, field: str, baseline: int = 0) -> DataFrame:
    """Per seed and sector: percent change of a deflator from the previous
    quarter, minus the paired baseline run's; quarters from t = 1 on.

    One shuffle by (geo, seed, industry) serves both windows: the lag along
    ``t`` within a scenario, and the pairing with the baseline at the same
    ``t``. A missing previous quarter or a zero or NULL denominator gives NULL.
    """
    rows = keep_variables(ens, [field]).repartition("geo", "seed", "industry")
    w_t = Window.partitionBy("geo", "seed", "industry", "scenario").orderBy("t")
    prev_t, prev_v = F.lag("t").over(w_t), F.lag("value").over(w_t)
    infl = rows.select(
        "geo", "scenario", "seed", "industry", "t",
        F.when(prev_t == F.col("t") - 1, (F.try_divide(F.col("value"), prev_v) - 1) * 100)
        .alias("_infl"),
    ).where(F.col("t") >= 1)
    w_b = Window.partitionBy("geo", "seed", "industry", "t")
    base = F.col("scenario") == baseline
    paired = infl.select(
        "*",
        F.max(F.when(base, F.col("_infl"))).over(w_b).alias("_b"),
        F.max(F.when(base, F.lit(1))).over(w_b).alias("_has"),
    ).where((F.col("_has") == 1) & ~base)
    return paired.select("geo", "scenario", "seed", "industry", "t",
                         (F.col("_infl") - F.col("_b")).alias("deviation"))


def sector_ranks(spark) -> DataFrame:
    """One-based alphabetical position of each model sector code."""
    ranked = sorted(MODEL_SECTORS)
    return spark.createDataFrame([(c, i + 1) for i, c in enumerate(ranked)],
                                 "industry string, rank int")


def sector_inflation_deviation(ens: DataFrame, baseline: int = 0) -> DataFrame:
    """Sector producer-price inflation minus baseline, paired per seed first and
    averaged over seeds last, per country, scenario, sector and quarter."""
    dev = seed_inflation_deviation(ens, SECTOR_DEFLATOR, baseline)
    avg = dev.groupBy("geo", "scenario", "industry", "t").agg(F.avg("deviation").alias("deviation"))
    ranks = F.broadcast(sector_ranks(ens.sparkSession))
    return avg.join(ranks, "industry", "left").select(
        "geo", "scenario", "industry", "t", "rank", "deviation"
    )


def aggregate_inflation_deviation(ens: DataFrame, baseline: int = 0) -> DataFrame:
    """Economy-wide producer-price inflation minus baseline per quarter, with the
    first quarter's deviation repeated on every row of its country and scenario."""
    dev = seed_inflation_deviation(ens, AGGREGATE_DEFLATOR, baseline)
    avg = dev.groupBy("geo", "scenario", "t").agg(F.avg("deviation").alias("deviation"))
    w = Window.partitionBy("geo", "scenario")
    return avg.select("geo", "scenario", "t", "deviation",
                      F.max(F.when(F.col("t") == 1, F.col("deviation"))).over(w).alias("first"))


def robust_range(ens: DataFrame, pad: float = 0.6, lo: float = 0.1, hi: float = 0.9,
                 baseline: int = 0, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Display range [q_lo - p, q_hi + p], p = pad x (q_hi - q_lo), of per-seed
    sector inflation deviations pooled over seeds and sectors, per quarter and
    (``t`` NULL) over all quarters together."""
    # The deviations feed two groupings and their size checks, so they are
    # materialised once in the shared checkpoint folder.
    dev = materialize(seed_inflation_deviation(ens, SECTOR_DEFLATOR, baseline))

    def rng(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        out = group_quantiles(df, keys, "deviation", lo, hi, exact, accuracy)
        q_lo, q_hi = F.col("_q")[0], F.col("_q")[1]
        p = (q_hi - q_lo) * pad
        return out.select(*keys, (q_lo - p).alias("low"), (q_hi + p).alias("high"))

    per_t = rng(dev, ("geo", "scenario", "t"))
    overall = rng(dev, ("geo", "scenario")).withColumn("t", F.lit(None).cast("int"))
    return per_t.unionByName(overall).select("geo", "scenario", "t", "low", "high")


# Fixed limits of the value axis of the sector charts, by country and scenario.
AXIS_LIMITS: dict[tuple[str, int], float] = {("USA", 1): 0.4, ("USA", 2): 0.4, ("CAN", 1): 1.1, ("CAN", 2): 4.0}
# The quarter of t = 1 in the charts.
FIRST_QUARTER = (2024, 4)


def sector_inflation_frames(clean: DataFrame, baseline: int = 0,
                            limits: dict[tuple[str, int], float] = AXIS_LIMITS) -> DataFrame:
    """All that a chart of sector inflation shows per quarter: ranked deviations, the
    economy-wide deviation now and in the first quarter, and the limits of the value axis.

    Countries without fixed limits get those of ``robust_range``. Deviations outside the
    limits stay as they are.
    """
    fixed = clean.sparkSession.createDataFrame(
        [(g, s, -x, x) for (g, s), x in limits.items()], "geo string, scenario int, fixed_low double, fixed_high double")
    others = clean.where(~F.col("geo").isin(sorted({g for g, _ in limits})))
    ranges = robust_range(others, baseline=baseline).where("t IS NOT NULL")
    totals = aggregate_inflation_deviation(clean, baseline).withColumnsRenamed({"deviation": "total", "first": "first_total"})
    frame = ["geo", "scenario", "t"]
    return (
        sector_inflation_deviation(clean, baseline).join(totals, frame, "left").join(ranges, frame, "left")
        .join(F.broadcast(fixed), ["geo", "scenario"], "left")
        .select("geo", "scenario", "industry", "t", shift_quarter(*FIRST_QUARTER, F.col("t") - 1).alias("label"), "rank",
                "deviation", "total", "first_total", F.coalesce("fixed_low", "low").alias("low"),
                F.coalesce("fixed_high", "high").alias("high"))
    )


def quarter_labels(calendar: DataFrame) -> DataFrame:
    """Day-number calendar to quarter-end dates and ``YYYY Qn`` labels."""
    d = from_datenum(F.col("quarters_num"))
    return calendar.select("t", d.alias("quarter_end"), date_quarter_label(d).alias("label"))


def scenario_report(clean: DataFrame, calendar: DataFrame, baseline: int = 0) -> dict[str, DataFrame]:
    """The four scenario result tables from a cleaned ensemble, each with quarter labels."""
    labels = quarter_labels(calendar).select("t", "label")
    return {
        "trade_shares": trade_share_bands(clean).join(labels, "t", "left"),
        "cumulative_effects": cumulative_deviation(clean, baseline=baseline),
        "inflation_components": inflation_decomposition(clean, baseline).join(labels, "t", "left"),
        "sector_inflation": sector_inflation_deviation(clean, baseline).join(labels, "t", "left"),
    }


def pct_change(df: DataFrame, keys: Sequence[str], order: str = "t", value: str = "value") -> DataFrame:
    """(v[t] / v[t-1] - 1) x 100 per series; the first period is dropped and a
    missing previous period or a zero or NULL denominator gives NULL."""
    w = Window.partitionBy(*keys).orderBy(order)
    prev_t, prev_v = F.lag(order).over(w), F.lag(value).over(w)
    out = df.select(*keys, order, F.when(prev_t == F.col(order) - 1,
                                         (F.try_divide(F.col(value), prev_v) - 1) * 100).alias("pct"),
                    prev_t.alias("_p"))
    return out.where(F.col("_p").isNotNull()).drop("_p")
