"""Observation tables: typing, revision merging, quarantine and inventories.

An observation cell is every column from ``dataset`` to ``TIME_PERIOD``. A
refresh (snapshot) is a complete data set in which a cell can occur several
times: revisions with different values and update times, and exact copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calibra.codes import CELL_COLUMNS
from calibra.functions.names import clean_column_name
from calibra.functions.numeric import is_number_text, parse_number
from calibra.functions.periods import period_index, quarter_of, year_of


def observations_of(obs: DataFrame, snapshot: str | None = None) -> tuple[DataFrame, str]:
    """Rows of one snapshot; the latest snapshot when none is named.

    Fails when a named snapshot has no rows, so a typo never reads as an empty
    refresh. The existence test is a ``limit 1`` probe with the snapshot
    predicate pushed to the scan.
    """
    if snapshot is None:
        snapshot = obs.agg(F.max("snapshot")).first()[0]
        if snapshot is None:
            raise ValueError("the observation table holds no snapshot")
    rows = obs.where(F.col("snapshot") == snapshot)
    if rows.isEmpty():
        raise ValueError(f"snapshot {snapshot!r} does not exist")
    return rows, snapshot


def with_value(obs: DataFrame, name: str = "v") -> DataFrame:
    """Adds the landed text value read as a number (bad text is NULL)."""
    return obs.withColumn(name, parse_number("OBS_VALUE"))


def typed_observations(obs: DataFrame) -> DataFrame:
    """Every row with reserved column names renamed, a numeric value and period keys."""
    renamed = obs.withColumnsRenamed({c: clean_column_name(c) for c in obs.columns
                                      if clean_column_name(c) != c})
    dims = [c for c in renamed.columns if c not in ("OBS_VALUE",)]
    return renamed.select(
        *dims,
        parse_number("OBS_VALUE").alias("value"),
        year_of("TIME_PERIOD").alias("year"),
        quarter_of("TIME_PERIOD").alias("quarter"),
        period_index("TIME_PERIOD", "FREQ").alias("period_idx"),
    )


def _best() -> Column:
    """Ordering of revisions: latest update, then a present value, then the larger value."""
    return F.struct(
        F.col("last_update").alias("u"), F.col("v").isNotNull().alias("p"), F.col("v").alias("x")
    )


def latest_values(obs: DataFrame, keys: tuple[str, ...] = ("snapshot",) + CELL_COLUMNS,
                  versions_col: str | None = "versions") -> DataFrame:
    """One row per cell: the surviving revision's value ``v`` and ``last_update``.

    A single aggregate keyed by cell keeps ``max(struct(last_update, v is not
    NULL, v))`` and counts the cell's rows (``versions``). Filters on cell
    columns applied to the result are pushed below the aggregate to the scan.
    """
    src = obs if "v" in obs.columns else with_value(obs)
    aggs = [F.max(_best()).alias("_best")]
    if versions_col:
        aggs.append(F.count(F.lit(1)).alias(versions_col))
    out = src.groupBy(*keys).agg(*aggs)
    cols = [*keys, F.col("_best.x").alias("v"), F.col("_best.u").alias("last_update")]
    if versions_col:
        cols.append(versions_col)
    return out.select(*cols)


def revision_summary(obs: DataFrame) -> DataFrame:
    """Per snapshot and dataset: how many cells were revised and by how much.

    A cell's first revision is its earliest ``last_update`` (ties: a present
    value, then the smaller one); its surviving revision is the one the merge
    keeps. ``revised_cells`` have more than one row, ``changed_cells`` a first
    value different from the surviving one (NULL counts as a value), and the
    absolute revision is |surviving - first| over cells where both are numbers.
    One aggregate per cell and one per dataset, both combined map-side, so a
    cell or dataset holding a large share of the rows costs one partial row per
    task.
    """
    src = with_value(obs)
    first = F.struct(F.col("last_update").alias("u"), F.col("v").isNull().alias("missing"),
                     F.col("v").alias("x"))
    cells = src.groupBy(*cell_keys(obs)).agg(
        F.count(F.lit(1)).alias("versions"), F.min(first).alias("_first"), F.max(_best()).alias("_last"))
    a, b = F.col("_first.x"), F.col("_last.x")
    change = F.abs(b - a)
    return cells.groupBy("snapshot", "dataset").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("versions") > 1).alias("revised_cells"),
        F.count_if(~a.eqNullSafe(b)).alias("changed_cells"),
        F.avg(change).alias("mean_abs_revision"),
        F.max(change).alias("max_abs_revision"),
    )


def merge_current(current: DataFrame, keys: tuple[str, ...] = ("snapshot",) + CELL_COLUMNS,
                  sum_versions: bool = True) -> DataFrame:
    """Reduce several current-value sets (for example upsert batches) to one row per cell."""
    aggs = [F.max(_best()).alias("_best")]
    if sum_versions and "versions" in current.columns:
        aggs.append(F.sum("versions").alias("versions"))
    out = current.groupBy(*keys).agg(*aggs)
    cols = [*keys, F.col("_best.x").alias("v"), F.col("_best.u").alias("last_update")]
    if sum_versions and "versions" in current.columns:
        cols.append("versions")
    return out.select(*cols)


# Observation columns that are not dimensions of a cell.
NON_DIMENSION_COLUMNS = ("snapshot", "OBS_VALUE", "last_update", "v", "versions")


def cell_keys(obs: DataFrame) -> tuple[str, ...]:
    """Snapshot and cell of an observation: the standard dimensions plus any
    further dimension column a dataset carries (for example ``SEX``), so rows
    that differ in it stay apart and selectors can still test it."""
    extra = tuple(c for c in obs.columns if c not in CELL_COLUMNS and c not in NON_DIMENSION_COLUMNS)
    return ("snapshot",) + CELL_COLUMNS + extra


def current_values(obs: DataFrame, snapshot: str | None = None) -> DataFrame:
    """Current value per cell of one snapshot (the latest when none is named)."""
    rows, _ = observations_of(obs, snapshot)
    return latest_values(rows, keys=cell_keys(rows))


def period_ok() -> Column:
    """TIME_PERIOD is ``YYYY`` for annual rows or ``YYYY-Qn`` (n 1 to 4) for quarterly."""
    return (
        ((F.col("FREQ") == "A") & F.col("TIME_PERIOD").rlike(r"^[0-9]{4}$"))
        | ((F.col("FREQ") == "Q") & F.col("TIME_PERIOD").rlike(r"^[0-9]{4}-Q[1-4]$"))
    )


def quarantine_rows(obs: DataFrame) -> DataFrame:
    """Every row once with ``status`` (``clean`` or ``quarantined``) and ``reason``.

    Reasons, first that applies: ``value_text``, ``value_missing``,
    ``period_format``, ``exact_repeat`` (second and later copies of a fully
    identical row). Copies are counted per (row, input partition) first, so a
    group of copies holding a large share of the table is spread over the
    tasks that read it; a small window over those counts picks the one copy
    that stays clean.
    """
    cols = obs.columns
    salted = obs.withColumn("_part", F.spark_partition_id())
    counted = salted.groupBy(*cols, "_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*cols)
    keyed = counted.withColumn("_first", F.min("_part").over(w) == F.col("_part"))
    base_reason = (
        F.when(F.col("OBS_VALUE").isNotNull() & ~is_number_text("OBS_VALUE"), "value_text")
        .when(F.col("OBS_VALUE").isNull(), "value_missing")
        .when(~F.coalesce(period_ok(), F.lit(False)), "period_format")
    )
    keyed = keyed.withColumn("_reason", base_reason)
    bad_n = F.when(F.col("_reason").isNotNull(), F.col("_n")).otherwise(
        F.col("_n") - F.when(F.col("_first"), 1).otherwise(0)
    )
    good_n = F.col("_n") - bad_n
    reason = F.coalesce(F.col("_reason"), F.lit("exact_repeat"))

    def expand(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(1), n))

    split = keyed.select(*cols, F.explode(F.array(
        F.struct(F.lit("clean").alias("status"), F.lit(None).cast("string").alias("reason"),
                 good_n.alias("n")),
        F.struct(F.lit("quarantined").alias("status"), reason.alias("reason"), bad_n.alias("n")),
    )).alias("_g")).where(F.col("_g.n") > 0)
    return split.select(*cols, "_g.status", "_g.reason", expand(F.col("_g.n")).alias("_k")).drop("_k")


def quarantine(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``quarantine_rows`` as two frames: (clean rows, quarantined rows with ``reason``)."""
    rows = quarantine_rows(obs)
    return (rows.where(F.col("status") == "clean").drop("status", "reason"),
            rows.where(F.col("status") == "quarantined").drop("status"))


def snapshot_inventory(obs: DataFrame) -> DataFrame:
    """Per snapshot and dataset: rows, distinct cells, areas, period range, latest update."""
    cells = obs.groupBy("snapshot", *CELL_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"), F.max("last_update").alias("_u")
    )
    return cells.groupBy("snapshot", "dataset").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("REF_AREA").alias("areas"),
        F.min("TIME_PERIOD").alias("first_period"),
        F.max("TIME_PERIOD").alias("last_period"),
        F.max("_u").alias("latest_update"),
    )
