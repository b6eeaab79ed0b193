"""Scenario-analysis jobs over ``ensemble`` and ``ensemble_calendar``.

Every job except ``bad_seeds``, ``keep_variables`` and the calendar labels
works on the ensemble without failed runs, which is cleaned and written once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra.operators import ensemble as ops
from calibra.sources.ensemble import read_ensemble
from calibra.sources.store import stored
from calibra.sources.tables import load


def _ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "ensemble")


def _write_clean(ensemble: DataFrame, path: str) -> None:
    order = ("geo", "scenario", "variable")  # readers skip the fields they don't need
    ops.clean_ensemble(ensemble).sortWithinPartitions(*order).write.mode("errorifexists").partitionBy(
        "geo", "scenario").parquet(path)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned ensemble: written by the first job that needs it, read by all later ones."""
    return read_ensemble(spark, stored(_ensemble(spark, data_dir), "clean_ensemble", _write_clean))


def bad_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bad_seeds(_ensemble(spark, data_dir))


def clean_ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned ensemble partitioned by country and scenario; return it."""
    if out_dir is None:
        return _clean(spark, data_dir)
    _write_clean(_ensemble(spark, data_dir), out_dir)
    return read_ensemble(spark, out_dir)


def baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.baseline_deviation(_clean(spark, data_dir))


def ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ensemble_mean(_clean(spark, data_dir))


def ensemble_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ensemble_band(_clean(spark, data_dir))


def ensemble_band_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ensemble_band(_clean(spark, data_dir), exact=False)


def trade_share_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.trade_share_bands(_clean(spark, data_dir))


def cumulative_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cumulative_deviation(_clean(spark, data_dir))


def inflation_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.inflation_decomposition(_clean(spark, data_dir))


def sector_inflation_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sector_inflation_deviation(_clean(spark, data_dir))


def aggregate_inflation_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.aggregate_inflation_deviation(_clean(spark, data_dir))


def sector_inflation_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sector_inflation_frames(_clean(spark, data_dir))


def robust_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.robust_range(_clean(spark, data_dir))


def ensemble_quarter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.quarter_labels(load(spark, data_dir, "ensemble_calendar"))


def keep_variables(spark: SparkSession, data_dir: str, names: Sequence[str] = ops.KEPT_FIELDS) -> DataFrame:
    """Ensemble rows of the listed fields; listed names without rows are ignored."""
    return ops.keep_variables(_ensemble(spark, data_dir), names)


REPORT_COLUMNS = ("report", "geo", "scenario", "t", "label", "item", "value", "lower", "upper",
                  "offset", "seeds", "rank")


def scenario_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four result tables in one long table, told apart by ``report``."""
    tables = ops.scenario_report(_clean(spark, data_dir), load(spark, data_dir, "ensemble_calendar"))
    null_d, null_i, null_s = (F.lit(None).cast(t) for t in ("double", "int", "string"))
    trade = tables["trade_shares"].select(
        F.lit("trade_shares").alias("report"), F.col("importer").alias("geo"), "scenario", "t",
        "label", F.col("origin").alias("item"), F.col("mean").alias("value"), "lower", "upper",
        null_d.alias("offset"), F.lit(None).cast("bigint").alias("seeds"), null_i.alias("rank"))
    cumulative = tables["cumulative_effects"].select(
        F.lit("cumulative_effects").alias("report"), "geo", "scenario", null_i.alias("t"),
        null_s.alias("label"), F.col("variable").alias("item"), F.col("effect").alias("value"),
        null_d.alias("lower"), null_d.alias("upper"), null_d.alias("offset"), "seeds",
        null_i.alias("rank"))
    components = tables["inflation_components"].select(
        F.lit("inflation_components").alias("report"), "geo", "scenario", "t", "label",
        F.col("component").alias("item"), F.col("deviation").alias("value"),
        null_d.alias("lower"), null_d.alias("upper"), "offset",
        F.lit(None).cast("bigint").alias("seeds"), null_i.alias("rank"))
    sectors = tables["sector_inflation"].select(
        F.lit("sector_inflation").alias("report"), "geo", "scenario", "t", "label",
        F.col("industry").alias("item"), F.col("deviation").alias("value"),
        null_d.alias("lower"), null_d.alias("upper"), null_d.alias("offset"),
        F.lit(None).cast("bigint").alias("seeds"), "rank")
    return trade.unionByName(cumulative).unionByName(components).unionByName(sectors)


# SQL definitions (DuckDB) for the tests.

_BAD = """
bad AS (
  SELECT DISTINCT geo, seed FROM ensemble
  WHERE variable = 'nominal_gdp_quarterly'
    AND (value IS NULL OR isnan(value) OR value = 0 OR isinf(value))
), clean AS (
  SELECT e.* FROM ensemble e ANTI JOIN bad b USING (geo, seed)
)"""

_DEV = _BAD + """, dev AS (
  SELECT s.geo, s.scenario, s.seed, s.t, s.variable, s.industry, s.value - b.value AS deviation
  FROM clean s JOIN clean b
    ON s.geo = b.geo AND s.seed = b.seed AND s.t = b.t AND s.variable = b.variable
   AND s.industry IS NOT DISTINCT FROM b.industry AND b.scenario = 0
)"""

BAD_SEEDS_SQL = """
SELECT geo, seed, CASE min(p) WHEN 1 THEN 'missing' WHEN 2 THEN 'zero' ELSE 'infinite' END AS reason
FROM (
  SELECT geo, seed,
         CASE WHEN value IS NULL OR isnan(value) THEN 1 WHEN value = 0 THEN 2
              WHEN isinf(value) THEN 3 END AS p
  FROM ensemble WHERE variable = 'nominal_gdp_quarterly'
) WHERE p IS NOT NULL GROUP BY geo, seed
"""

CLEAN_ENSEMBLE_SQL = "WITH" + _BAD + " SELECT geo, scenario, seed, t, variable, industry, value FROM clean"

BASELINE_DEVIATION_SQL = "WITH" + _DEV + " SELECT * FROM dev"

ENSEMBLE_MEAN_SQL = "WITH" + _BAD + """
SELECT geo, scenario, variable, industry, t, COUNT(value) AS seeds, avg(value) AS mean
FROM clean GROUP BY ALL HAVING COUNT(value) > 0
"""

ENSEMBLE_BAND_SQL = "WITH" + _BAD + """
SELECT geo, scenario, variable, industry, t, COUNT(value) AS seeds, avg(value) AS mean,
       quantile_cont(value, 0.1) AS q10, quantile_cont(value, 0.9) AS q90,
       avg(value) - abs(quantile_cont(value, 0.1) - avg(value)) AS lower,
       avg(value) + abs(quantile_cont(value, 0.9) - avg(value)) AS upper
FROM clean GROUP BY ALL HAVING COUNT(value) > 0
"""

TRADE_SHARE_BANDS_SQL = "WITH" + _BAD + """, s AS (
  SELECT geo AS importer,
         upper(regexp_extract(variable, '^nominal_imports_from_([a-z]+)_tot_quarterly$', 1)) AS origin,
         scenario, t, value * 100 AS value
  FROM clean
  WHERE variable IN ('nominal_imports_from_usa_tot_quarterly', 'nominal_imports_from_can_tot_quarterly')
)
SELECT importer, origin, scenario, t, avg(value) AS mean,
       avg(value) - abs(quantile_cont(value, 0.1) - avg(value)) AS lower,
       avg(value) + abs(quantile_cont(value, 0.9) - avg(value)) AS upper
FROM s GROUP BY ALL HAVING COUNT(value) > 0
"""

CUMULATIVE_DEVIATION_SQL = "WITH" + _DEV + """, per_seed AS (
  SELECT geo, scenario, variable, seed, sum(100 * deviation) AS total
  FROM dev
  WHERE scenario <> 0 AND t BETWEEN 0 AND 7
    AND variable IN ('real_gdp_growth_quarterly', 'household_consumption_deflator_growth_quarterly')
  GROUP BY ALL HAVING COUNT(deviation) = 8
)
SELECT geo, scenario, variable, COUNT(*) AS seeds, avg(total) AS effect FROM per_seed GROUP BY ALL
"""

INFLATION_DECOMPOSITION_SQL = "WITH" + _BAD + """, comp(variable, component, ord) AS (
  VALUES ('infl_ppi_cpu_quarterly', 'cost_push', 0), ('infl_ppi_dpl_quarterly', 'demand_pull', 1),
         ('infl_ppi_exp_quarterly', 'expectations', 2), ('infl_ppi_rsd_quarterly', 'residual', 3),
         ('infl_ppi_quarterly', 'total', 4)
), m AS (
  SELECT geo, scenario, variable, t, avg(value) AS mean FROM clean
  WHERE t >= 1 AND variable IN (SELECT variable FROM comp) GROUP BY ALL
), d AS (
  SELECT s.geo, s.scenario, s.t, c.component, c.ord, 100 * (s.mean - b.mean) AS deviation
  FROM m s JOIN m b ON s.geo = b.geo AND s.variable = b.variable AND s.t = b.t AND b.scenario = 0
  JOIN comp c ON c.variable = s.variable
  WHERE s.scenario <> 0
)
SELECT geo, scenario, t, component, deviation,
       CASE WHEN component = 'total' OR deviation IS NULL THEN NULL
            ELSE coalesce(sum(deviation) OVER (
                   PARTITION BY geo, scenario, t, component = 'total', deviation >= 0
                   ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) END AS "offset"
FROM d
"""

_SEED_INFL = _BAD + """, i AS (
  SELECT geo, scenario, seed, industry, t,
         CASE WHEN lag(t) OVER w = t - 1 AND lag(value) OVER w <> 0
              THEN (value / lag(value) OVER w - 1) * 100 END AS infl
  FROM clean WHERE variable = '{field}'
  WINDOW w AS (PARTITION BY geo, scenario, seed, industry ORDER BY t)
), sd AS (
  SELECT s.geo, s.scenario, s.seed, s.industry, s.t, s.infl - b.infl AS deviation
  FROM i s JOIN i b ON s.geo = b.geo AND s.seed = b.seed AND s.t = b.t
   AND s.industry IS NOT DISTINCT FROM b.industry AND b.scenario = 0
  WHERE s.scenario <> 0 AND s.t >= 1
)"""

_RANKS = ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(sorted(ops.MODEL_SECTORS)))

SECTOR_INFLATION_DEVIATION_SQL = "WITH" + _SEED_INFL.format(field="deflator_ppi_fg") + f""",
r(industry, rank) AS (VALUES {_RANKS})
SELECT a.geo, a.scenario, a.industry, a.t, r.rank, a.deviation
FROM (SELECT geo, scenario, industry, t, avg(deviation) AS deviation FROM sd GROUP BY ALL) a
LEFT JOIN r USING (industry)
"""

AGGREGATE_INFLATION_DEVIATION_SQL = "WITH" + _SEED_INFL.format(field="deflator_ppi_f") + """,
a AS (SELECT geo, scenario, t, avg(deviation) AS deviation FROM sd GROUP BY ALL)
SELECT geo, scenario, t, deviation,
       max(CASE WHEN t = 1 THEN deviation END) OVER (PARTITION BY geo, scenario) AS first
FROM a
"""

ROBUST_RANGE_SQL = "WITH" + _SEED_INFL.format(field="deflator_ppi_fg") + """,
q AS (
  SELECT geo, scenario, t, quantile_cont(deviation, 0.1) AS lo, quantile_cont(deviation, 0.9) AS hi
  FROM sd GROUP BY ALL
  UNION ALL
  SELECT geo, scenario, NULL, quantile_cont(deviation, 0.1), quantile_cont(deviation, 0.9)
  FROM sd GROUP BY geo, scenario
)
SELECT geo, scenario, t, lo - 0.6 * (hi - lo) AS low, hi + 0.6 * (hi - lo) AS high FROM q
"""

SECTOR_INFLATION_FRAMES_SQL = f"""
WITH s AS ({SECTOR_INFLATION_DEVIATION_SQL}), a AS ({AGGREGATE_INFLATION_DEVIATION_SQL}), r AS ({ROBUST_RANGE_SQL}),
fixed(geo, scenario, x) AS (VALUES {", ".join(f"('{g}', {n}, {x})" for (g, n), x in ops.AXIS_LIMITS.items())})
SELECT s.geo, s.scenario, s.industry, s.t,
       CAST((8098 + s.t) // 4 AS VARCHAR) || ' Q' || CAST((8098 + s.t) % 4 + 1 AS VARCHAR) AS label, s.rank, s.deviation,
       a.deviation AS total, a.first AS first_total, coalesce(-x, r.low) AS low, coalesce(x, r.high) AS high
FROM s LEFT JOIN a USING (geo, scenario, t) LEFT JOIN r USING (geo, scenario, t) LEFT JOIN fixed USING (geo, scenario)
"""

ENSEMBLE_QUARTER_LABELS_SQL = """
SELECT t, d AS quarter_end, strftime(d, '%Y') || ' Q' || CAST(quarter(d) AS VARCHAR) AS label
FROM (SELECT t, CAST(DATE '1970-01-01' + CAST(quarters_num - 719529 AS INTEGER) AS DATE) AS d
      FROM ensemble_calendar)
"""

_KEPT = ", ".join(f"'{v}'" for v in ops.KEPT_FIELDS)
KEEP_VARIABLES_SQL = f"SELECT * FROM ensemble WHERE variable IN ({_KEPT})"
