"""What changed between one refresh of the source data and the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calibra.functions.numeric import parse_number
from calibra.operators.revisions import cell_keys
from calibra.sources.tables import load


def compare_refreshes(observations: DataFrame) -> DataFrame:
    """Cells that each snapshot added, dropped or revised against the one before it.

    A repeated cell counts with its latest update, of equal ones the larger value. A
    window over each cell's snapshots finds the neighbours, so the table is read once.
    """
    keys = [k for k in cell_keys(observations) if k not in ("snapshot", "TIME_PERIOD")] + ["TIME_PERIOD"]
    value = parse_number("OBS_VALUE")
    order = F.struct("last_update", value.isNotNull().alias("known"), value.alias("v"))
    cells = observations.groupBy("snapshot", *keys).agg(F.max(order)["v"].alias("v"))
    names = observations.select("snapshot").distinct()
    ordered = Window.orderBy("snapshot")  # one row per refresh
    calendar = names.select(
        "snapshot", F.lag("snapshot").over(ordered).alias("previous"), F.lead("snapshot").over(ordered).alias("next")
    )
    of_cell = Window.partitionBy(*keys).orderBy("snapshot")
    placed = cells.join(F.broadcast(calendar), "snapshot").select(
        "*", F.lag(F.struct("snapshot", "v")).over(of_cell).alias("before"), F.lead("snapshot").over(of_cell).alias("after")
    )
    seen_before = F.col("before.snapshot").eqNullSafe(F.col("previous"))
    here = F.when(F.col("previous").isNotNull() & ~seen_before, F.struct(
        F.col("snapshot").alias("snapshot"), F.col("previous").alias("previous"), F.lit("added").alias("change"),
        F.lit(None).cast("double").alias("old"), F.col("v").alias("new"),
    )).when(F.col("previous").isNotNull() & ~F.col("before.v").eqNullSafe(F.col("v")), F.struct(
        F.col("snapshot").alias("snapshot"), F.col("previous").alias("previous"), F.lit("revised").alias("change"),
        F.col("before.v").alias("old"), F.col("v").alias("new"),
    ))
    gone = F.when(F.col("next").isNotNull() & ~F.col("after").eqNullSafe(F.col("next")), F.struct(
        F.col("next").alias("snapshot"), F.col("snapshot").alias("previous"), F.lit("dropped").alias("change"),
        F.col("v").alias("old"), F.lit(None).cast("double").alias("new"),
    ))
    changes = placed.select(*keys, F.explode(F.array_compact(F.array(here, gone))).alias("c"))
    return changes.select("c.snapshot", "c.previous", *keys, "c.change", "c.old", "c.new")


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the supplementary datasets that a refresh added, dropped or revised."""
    return compare_refreshes(load(spark, data_dir, "alt_observations"))


REFRESH_CHANGES_SQL = """
WITH typed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(OBS_VALUE), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                 THEN CAST(trim(OBS_VALUE) AS DOUBLE) END AS v
  FROM alt_observations
), cells AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (
    PARTITION BY snapshot, dataset, FREQ, REF_AREA, SECTOR, COUNTERPART_SECTOR, ACCOUNTING_ENTRY, TRANSACTION,
      INSTR_ASSET, ACTIVITY, EXPENDITURE, UNIT_MEASURE, PRICE_BASE, ADJUSTMENT, MATURITY, CURRENCY_DENOM,
      DEBT_BREAKDOWN, SEX, AGE, MEASURE, TRANSFORMATION, EXPEND_SOURCE, SPENDING_TYPE, PROGRAMME_TYPE, TIME_PERIOD
    ORDER BY last_update DESC, v DESC NULLS LAST) = 1
), pairs AS (
  SELECT snapshot AS later, lag(snapshot) OVER (ORDER BY snapshot) AS earlier
  FROM (SELECT DISTINCT snapshot FROM typed)
), news AS (SELECT c.*, p.earlier FROM cells c JOIN pairs p ON c.snapshot = p.later WHERE p.earlier IS NOT NULL),
olds AS (SELECT c.*, p.later FROM cells c JOIN pairs p ON c.snapshot = p.earlier)
SELECT coalesce(n.snapshot, o.later) AS snapshot, coalesce(n.earlier, o.snapshot) AS previous,
  dataset, FREQ, REF_AREA, SECTOR, COUNTERPART_SECTOR, ACCOUNTING_ENTRY, TRANSACTION, INSTR_ASSET, ACTIVITY,
  EXPENDITURE, UNIT_MEASURE, PRICE_BASE, ADJUSTMENT, MATURITY, CURRENCY_DENOM, DEBT_BREAKDOWN, SEX, AGE, MEASURE,
  TRANSFORMATION, EXPEND_SOURCE, SPENDING_TYPE, PROGRAMME_TYPE, TIME_PERIOD,
  CASE WHEN o.snapshot IS NULL THEN 'added' WHEN n.snapshot IS NULL THEN 'dropped' ELSE 'revised' END AS change,
  o.v AS old, n.v AS new
FROM news n FULL JOIN olds o USING (dataset, FREQ, REF_AREA, SECTOR, COUNTERPART_SECTOR, ACCOUNTING_ENTRY,
  TRANSACTION, INSTR_ASSET, ACTIVITY, EXPENDITURE, UNIT_MEASURE, PRICE_BASE, ADJUSTMENT, MATURITY, CURRENCY_DENOM,
  DEBT_BREAKDOWN, SEX, AGE, MEASURE, TRANSFORMATION, EXPEND_SOURCE, SPENDING_TYPE, PROGRAMME_TYPE, TIME_PERIOD)
WHERE (n.snapshot IS NULL OR o.snapshot IS NULL OR n.v IS DISTINCT FROM o.v)
  AND (n.snapshot IS NULL OR o.later IS NULL OR n.snapshot = o.later)
"""
