"""Gap repairs and reallocations of annual panels and series.

Panels are long ``(geo, variable, section, year, value)`` frames. Every window
is partitioned by a series key (country, variable, section), whose size is
bounded by the calendar, never by the data volume. Whole-series decisions
(switch a country's source, extrapolate only if a trigger holds) are flags
computed per series and applied with filters, so the plans stay lazy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calibra.functions.numeric import safe_ratio


def fill_nearest(df: DataFrame, keys: Sequence[str], order: str, value: str,
                 filled_flag: str | None = None) -> DataFrame:
    """Fill gaps from the nearest observed period (the earlier one on a tie);
    leading and trailing gaps take the first or last observed value. A series
    without any observation stays NULL."""
    w_prev = (Window.partitionBy(*keys).orderBy(F.col(order).asc())
              .rowsBetween(Window.unboundedPreceding, 0))
    w_next = (Window.partitionBy(*keys).orderBy(F.col(order).desc())
              .rowsBetween(Window.unboundedPreceding, 0))
    seen = F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("o"), F.col(value).alias("x")))
    out = df.withColumn("_prev", F.last(seen, ignorenulls=True).over(w_prev)).withColumn(
        "_next", F.last(seen, ignorenulls=True).over(w_next))
    t = F.col(order)
    nearest = (
        F.when(F.col(value).isNotNull(), F.col(value))
        .when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(),
              F.when(t - F.col("_prev.o") <= F.col("_next.o") - t, F.col("_prev.x"))
              .otherwise(F.col("_next.x")))
        .when(F.col("_prev").isNotNull(), F.col("_prev.x"))
        .otherwise(F.col("_next.x"))
    )
    if filled_flag:
        out = out.withColumn(filled_flag, F.col(value).isNull())
    return out.withColumn(value, nearest).drop("_prev", "_next")


def firms_from_employees(df: DataFrame, employees: str = "employees", size: float = 10.0) -> DataFrame:
    """Remaining gaps become 0; employees round half to even; firms = round(employees / size)."""
    e = F.bround(F.coalesce(F.col(employees), F.lit(0.0)), 0)
    return df.withColumn(employees, e).withColumn("firms", F.bround(F.col(employees) / size, 0))


def merge_categories(df: DataFrame, groups: Mapping[str, Sequence[str]],
                     keys: Sequence[str] = ("geo", "variable", "year"),
                     category: str = "section", value: str = "value") -> DataFrame:
    """Replace each group of categories by one row holding their sum; a NULL
    part (or a missing part) makes the sum NULL. Other rows pass unchanged."""
    members = [c for parts in groups.values() for c in parts]
    recode = F.col(category)
    for new, parts in groups.items():
        recode = F.when(F.col(category).isin(list(parts)), F.lit(new)).otherwise(recode)
    sizes = F.lit(None).cast("int")
    for new, parts in groups.items():
        sizes = F.when(F.col(category) == new, F.lit(len(parts))).otherwise(sizes)
    keep = df.where(~F.col(category).isin(members))
    merged = (
        df.where(F.col(category).isin(members))
        .groupBy(*keys, recode.alias(category))
        .agg(F.count(value).alias("_n"), F.sum(value).alias("_s"))
        .withColumn(value, F.when(F.col("_n") == sizes, F.col("_s")))
        .drop("_n", "_s")
    )
    return keep.unionByName(merged.select(*keep.columns))


def extrapolate_last_year(panel: DataFrame, rules: Sequence[tuple[str, str, str | None]],
                          last_year: int = 2022) -> DataFrame:
    """Overwrite ``last_year`` with 2 x v(last - 1) - v(last - 2) for chosen
    (geo, variable) panels. A rule ``(geo, variable, trigger)`` applies always
    when ``trigger`` is None, else only when section ``trigger`` is 0 in the
    last year. A NULL in either earlier year gives NULL."""
    w_series = Window.partitionBy("geo", "variable", "section")
    w_panel = Window.partitionBy("geo", "variable")
    y = F.col("year")
    v1 = F.max(F.when(y == last_year - 1, F.col("value"))).over(w_series)
    v2 = F.max(F.when(y == last_year - 2, F.col("value"))).over(w_series)
    applies = F.lit(False)
    for geo, variable, trigger in rules:
        hit = (F.col("geo") == geo) & (F.col("variable") == variable)
        if trigger is not None:
            fired = F.max(F.when((F.col("section") == trigger) & (y == last_year)
                                 & (F.col("value") == 0), 1)).over(w_panel) == 1
            hit = hit & F.coalesce(fired, F.lit(False))
        applies = applies | hit
    return panel.withColumn(
        "value", F.when(applies & (y == last_year), 2 * v1 - v2).otherwise(F.col("value"))
    )


def extend_linear(series: DataFrame, keys: Sequence[str], order: str = "year",
                  value: str = "value", after: bool = True) -> DataFrame:
    """Keep observed points and add one after the last (or before the first)
    at 2 x v(end) - v(next to end). Fewer than two points: unchanged.
    Adds ``added`` (true on the new row)."""
    obs = series.where(F.col(value).isNotNull())
    direction = F.col(order).desc() if after else F.col(order).asc()
    w = Window.partitionBy(*keys).orderBy(direction)
    ranked = obs.withColumn("_rn", F.row_number().over(w))
    ends = ranked.where(F.col("_rn") <= 2).groupBy(*keys).agg(
        F.max(F.when(F.col("_rn") == 1, F.col(order))).alias("_t"),
        F.max(F.when(F.col("_rn") == 1, F.col(value))).alias("_v1"),
        F.max(F.when(F.col("_rn") == 2, F.col(value))).alias("_v2"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") == 2)
    step = 1 if after else -1
    new = ends.select(*keys, (F.col("_t") + step).alias(order),
                      (2 * F.col("_v1") - F.col("_v2")).alias(value), F.lit(True).alias("added"))
    return obs.select(*keys, order, value, F.lit(False).alias("added")).unionByName(new)


def annual_to_quarterly(anchors: DataFrame, keys: Sequence[str], lo_idx: int, hi_idx: int,
                        index: str = "period_idx", value: str = "value") -> DataFrame:
    """Piecewise-linear quarterly path through anchor points (quarter index, value).

    Each anchor and its successor form a segment; the first segment is
    stretched back to ``lo_idx`` and the last forward to ``hi_idx``, so the
    ends extrapolate along the nearest two anchors. Each segment emits its
    quarters with ``explode(sequence)``. Fewer than two anchors give no rows.
    """
    w = Window.partitionBy(*keys).orderBy(index)
    seg = anchors.select(
        *keys, index, value,
        F.lead(index).over(w).alias("_ni"), F.lead(value).over(w).alias("_nv"),
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_n"),
    ).where(F.col("_ni").isNotNull())
    start = F.when(F.col("_rn") == 1, F.lit(lo_idx)).otherwise(F.col(index) + 1)
    stop = F.when(F.col("_rn") == F.col("_n") - 1, F.lit(hi_idx)).otherwise(F.col("_ni"))
    start = F.greatest(start, F.lit(lo_idx))
    stop = F.least(stop, F.lit(hi_idx))
    seg = seg.select("*", start.alias("_a"), stop.alias("_b")).where(F.col("_a") <= F.col("_b"))
    q = F.col("_q")
    slope = (F.col("_nv") - F.col(value)) / (F.col("_ni") - F.col(index))
    return seg.select("*", F.explode(F.sequence("_a", "_b")).alias("_q")).select(
        *keys, q.alias(index), (F.col(value) + (q - F.col(index)) * slope).alias(value)
    )


def share_of_total(df: DataFrame, over: Sequence[str], value: str = "value") -> Column:
    """Each row's share of its group's total; NULL values are left out of the
    total and a zero or NULL total gives NULL."""
    total = F.sum(value).over(Window.partitionBy(*over))
    return F.try_divide(F.col(value), total)


def allocate_by_donor(totals: DataFrame, shares: DataFrame, on: Sequence[str] = ("year",)) -> DataFrame:
    """Spread totals over categories with another unit's shares of the same period.

    ``totals``: ``*on, total``; ``shares``: ``*on, section, share``. The share
    table is bounded by the category list times the periods.
    """
    return totals.join(shares, list(on)).withColumn("value", F.col("total") * F.col("share"))


def split_by_weight(panel: DataFrame, weights: DataFrame, keep: str, carve: str,
                    on_zero: float | None = 0.0, keys: Sequence[str] = ("geo", "year"),
                    section: str = "section", value: str = "value",
                    source: str | None = None) -> DataFrame:
    """Split the ``source`` category (default ``keep``) between ``keep`` and ``carve`` by weight.

    r = w(carve) / (w(keep) + w(carve)), or ``on_zero`` when the weights sum
    to 0; carve = v(source) x r, keep = v(source) x (1 - r); old ``keep`` and
    ``carve`` rows are discarded. ``weights``: ``*keys, section, weight``.
    """
    src_code = source or keep
    w = weights.groupBy(*keys).agg(
        F.max(F.when(F.col(section) == keep, F.col("weight"))).alias("_wk"),
        F.max(F.when(F.col(section) == carve, F.col("weight"))).alias("_wc"),
    )
    denom = F.col("_wk") + F.col("_wc")
    r = F.when(denom == 0, F.lit(on_zero).cast("double")).otherwise(F.try_divide(F.col("_wc"), denom))
    w = w.select(*keys, r.alias("_r"))
    rest = panel.where(~F.col(section).isin(keep, carve, src_code))
    src = panel.where(F.col(section) == src_code).join(w, list(keys), "left")
    kept = src.withColumn(section, F.lit(keep)).withColumn(
        value, F.col(value) * (1 - F.col("_r"))).drop("_r")
    carved = src.withColumn(section, F.lit(carve)).withColumn(
        value, F.col(value) * F.col("_r")).drop("_r")
    return rest.unionByName(kept).unionByName(carved)


def employment_panel(primary: DataFrame, alternative: DataFrame, size: float = 10.0) -> DataFrame:
    """Employees and firms per (geo, section, year) with a whole-country fallback.

    Gaps of the primary source are filled from the nearest year; a country
    with any gap left switches entirely to the alternative source, where zeros
    also count as gaps, filled the same way. A country that the alternative
    knows nothing about keeps its own values. What remains becomes 0; employees
    are rounded and firms derived. Both inputs are dense grids
    ``(geo, section, year, employees)`` with NULL gaps.
    """
    keys = ["geo", "section"]
    p = fill_nearest(primary, keys, "year", "employees")
    p = p.withColumn("_gap", F.max(F.col("employees").isNull().cast("int")).over(
        Window.partitionBy("geo")) == 1)
    alt = alternative.withColumn("employees", F.when(F.col("employees") != 0, F.col("employees")))
    a = fill_nearest(alt, keys, "year", "employees").select(
        "geo", "section", "year", F.col("employees").alias("_alt"))
    j = p.join(a, ["geo", "section", "year"], "left")
    j = j.withColumn("_gap", F.col("_gap") & (F.count("_alt").over(Window.partitionBy("geo")) > 0))
    chosen = j.select(
        "geo", "section", "year",
        F.when(F.col("_gap"), F.col("_alt")).otherwise(F.col("employees")).alias("employees"),
        F.when(F.col("_gap"), F.lit("alternative")).otherwise(F.lit("primary")).alias("source"),
    )
    return firms_from_employees(chosen, size=size)


def reallocate(panel: DataFrame, matrix: Sequence[tuple[str, str, float]],
               keys: Sequence[str] = ("geo", "year"), section: str = "section",
               value: str = "value") -> DataFrame:
    """Fixed transfers between categories: new(to) = sum of weight x v(from).

    Categories that appear as a source are fully redistributed by the matrix;
    a category that is only a target loses its old value; a NULL term gives
    NULL. Other categories pass unchanged.
    """
    sources = sorted({f for f, _, _ in matrix})
    targets = sorted({t for _, t, _ in matrix})
    touched = sorted(set(sources) | set(targets))
    pairs = F.array(*[F.struct(F.lit(f).alias("f"), F.lit(t).alias("t"), F.lit(float(wt)).alias("w"))
                      for f, t, wt in matrix])
    rest = panel.where(~F.col(section).isin(touched))
    other_cols = [c for c in panel.columns if c not in (*keys, section, value)]
    moved = (
        panel.where(F.col(section).isin(sources))
        .select(*keys, *other_cols, section, value, F.explode(pairs).alias("_m"))
        .where(F.col("_m.f") == F.col(section))
        .groupBy(*keys, *other_cols, F.col("_m.t").alias(section))
        .agg(F.count(F.col(value) * F.col("_m.w")).alias("_n"), F.count(F.lit(1)).alias("_k"),
             F.sum(F.col(value) * F.col("_m.w")).alias("_s"))
        .select(*keys, *other_cols, section,
                F.when(F.col("_n") == F.col("_k"), F.col("_s")).alias(value))
    )
    return rest.unionByName(moved.select(*rest.columns))


def override_series(base: DataFrame, patch: DataFrame, targets: DataFrame,
                    keys: Sequence[str] = ("geo", "variable")) -> DataFrame:
    """Replace the whole series of each target key by the patch rows, even when
    the patch has none for it. ``targets`` lists the replaced keys."""
    t = targets.select(*keys).distinct()
    kept = base.join(t, list(keys), "left_anti")
    return kept.unionByName(patch.join(t, list(keys), "left_semi").select(*base.columns))


def constant_series(targets: DataFrame, years: tuple[int, int], value: float = 0.0) -> DataFrame:
    """``(geo, variable, year, value)`` rows holding ``value`` in every year for each target."""
    return targets.select(
        "geo", "variable", F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("year"),
        F.lit(float(value)).alias("value"),
    )


def first_usable(candidates: DataFrame, keys: Sequence[str], priority: str = "priority",
                 usable: str = "usable") -> DataFrame:
    """Per key, keep the rows of the usable candidate source with the lowest priority."""
    w = Window.partitionBy(*keys)
    best = F.min(F.when(F.col(usable), F.col(priority))).over(w)
    return candidates.withColumn("_best", best).where(F.col(priority) == F.col("_best")).drop("_best")


__all__ = [
    "allocate_by_donor", "annual_to_quarterly", "constant_series", "employment_panel", "extend_linear",
    "extrapolate_last_year", "fill_nearest", "firms_from_employees", "first_usable",
    "merge_categories", "override_series", "reallocate", "safe_ratio", "share_of_total",
    "split_by_weight",
]
