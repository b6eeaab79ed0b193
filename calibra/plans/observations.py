"""Jobs over the landed observation table: typing, revisions, quarantine,
inventories, identifier rules and snapshot ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra.codes import CELL_COLUMNS, PYTHON_KEYWORDS, RESERVED_COLUMNS
from calibra.functions.names import clean_column_name, clean_table_name_col
from calibra.operators import revisions as rev
from calibra.session import fresh_dir
from calibra.sources import fs, landed
from calibra.sources import snapshot as snap
from calibra.sources.current import CurrentValues
from calibra.sources.tables import load


def typed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.typed_observations(load(spark, data_dir, "observations"))


def latest_revisions(spark: SparkSession, data_dir: str, snapshot: str | None = None,
                     table_path: str | None = None) -> DataFrame:
    """Upsert the snapshot's observations into a current-values table and return its view."""
    rows, _ = rev.observations_of(load(spark, data_dir, "observations"), snapshot)
    table = CurrentValues(spark, table_path or fresh_dir(spark, "current_values"))
    # the batch is numbered by its rows, so the same input replaces itself
    content = rows.agg(F.sum(F.pmod(F.xxhash64(*rows.columns), F.lit(10**9))).alias("n")).first().n or 0
    table.upsert(rows, batch_id=content % 10**12)
    return table.read()


def quarantine_bad_observations(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Write clean and quarantined rows in one pass, as the ``status=clean`` and
    ``status=quarantined`` partitions of one table; return the quarantined rows."""
    out = out_dir or fresh_dir(spark, "quarantine")
    rows = rev.quarantine_rows(load(spark, data_dir, "observations"))
    rows.hint("rebalance", "status").write.mode("errorifexists").partitionBy("status").parquet(out)
    cols = ["snapshot", "dataset", "REF_AREA", "TIME_PERIOD", "OBS_VALUE", "last_update", "reason"]
    bad = f"{out}/status=quarantined"
    if not fs.exists(spark, bad):
        # nothing was quarantined, so the partition was never written
        return spark.createDataFrame([], rows.select(*cols).schema)
    return spark.read.parquet(bad).select(*cols)


def snapshot_inventory(spark: SparkSession, data_dir: str,
                       snapshots: list[str] | None = None) -> DataFrame:
    obs = load(spark, data_dir, "observations")
    if snapshots is not None:
        for s in snapshots:
            rev.observations_of(obs, s)
        obs = obs.where(F.col("snapshot").isin(snapshots))
    return rev.snapshot_inventory(obs)


def land_files(spark: SparkSession, data_dir: str, root: str | None = None, snapshot: str = "landed") -> DataFrame:
    """Load the landed files into one table per dataset under a new snapshot; report on every file."""
    return landed.land_files(load(spark, data_dir, "landed_files"), root or fresh_dir(spark, "snapshots"), snapshot)


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cells each refresh revised per dataset, and by how much."""
    return rev.revision_summary(load(spark, data_dir, "observations"))


def sanitize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = load(spark, data_dir, "observations")
    tables = obs.select(F.col("dataset").alias("name")).distinct().select(
        F.lit("table").alias("kind"), "name", clean_table_name_col("name").alias("clean")
    )
    columns = spark.createDataFrame(
        [("column", c, clean_column_name(c)) for c in obs.columns], "kind string, name string, clean string"
    )
    return tables.unionByName(columns)


def ingest_snapshot(spark: SparkSession, data_dir: str, snapshot: str | None = None,
                    root: str | None = None) -> DataFrame:
    """Land one refresh under a new snapshot folder; return the status per dataset."""
    obs = load(spark, data_dir, "observations")
    _, snapshot = rev.observations_of(obs, snapshot)
    result = snap.ingest(obs, root or fresh_dir(spark, "snapshots"), snapshot)
    return result.status


# SQL definitions (DuckDB) for the tests.

_NUM = r"regexp_matches(trim(OBS_VALUE), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')"
_V = f"CASE WHEN {_NUM} THEN CAST(trim(OBS_VALUE) AS DOUBLE) END"
_CELL = ", ".join(CELL_COLUMNS)
_LATEST_SNAPSHOT = "(SELECT max(snapshot) FROM observations)"

TYPED_OBSERVATIONS_SQL = f"""
SELECT snapshot, dataset, FREQ, REF_AREA, SECTOR, COUNTERPART_SECTOR, ACCOUNTING_ENTRY,
       "TRANSACTION" AS _TRANSACTION, INSTR_ASSET, ACTIVITY, EXPENDITURE, UNIT_MEASURE, PRICE_BASE,
       ADJUSTMENT, MATURITY, CURRENCY_DENOM, DEBT_BREAKDOWN, TIME_PERIOD, last_update,
       {_V} AS value,
       TRY_CAST(substr(TIME_PERIOD, 1, 4) AS INTEGER) AS year,
       CASE WHEN regexp_matches(TIME_PERIOD, '^[0-9]{{4}}-Q[1-4]$')
            THEN CAST(substr(TIME_PERIOD, 7, 1) AS INTEGER) END AS quarter,
       CASE WHEN FREQ = 'A' THEN TRY_CAST(substr(TIME_PERIOD, 1, 4) AS INTEGER)
            WHEN FREQ = 'Q' THEN TRY_CAST(substr(TIME_PERIOD, 1, 4) AS INTEGER) * 4
                 + CASE WHEN regexp_matches(TIME_PERIOD, '^[0-9]{{4}}-Q[1-4]$')
                        THEN CAST(substr(TIME_PERIOD, 7, 1) AS INTEGER) END - 1 END AS period_idx
FROM observations
"""

CURRENT_VALUES_SQL = f"""
WITH t AS (
  SELECT *, {_V} AS v FROM observations WHERE snapshot = {_LATEST_SNAPSHOT}
), r AS (
  SELECT *, row_number() OVER (PARTITION BY {_CELL}
                               ORDER BY last_update DESC, v DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY {_CELL}) AS versions
  FROM t
)
SELECT snapshot, {_CELL}, v, last_update, versions FROM r WHERE rn = 1
"""

LATEST_REVISIONS_SQL = CURRENT_VALUES_SQL

QUARANTINE_BAD_OBSERVATIONS_SQL = f"""
WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot, {_CELL}, OBS_VALUE, last_update) AS copy
  FROM observations
)
SELECT snapshot, dataset, REF_AREA, TIME_PERIOD, OBS_VALUE, last_update,
       CASE WHEN OBS_VALUE IS NOT NULL AND NOT {_NUM} THEN 'value_text'
            WHEN OBS_VALUE IS NULL THEN 'value_missing'
            WHEN NOT ((FREQ = 'A' AND regexp_matches(TIME_PERIOD, '^[0-9]{{4}}$'))
                   OR (FREQ = 'Q' AND regexp_matches(TIME_PERIOD, '^[0-9]{{4}}-Q[1-4]$')))
                 THEN 'period_format'
            WHEN copy > 1 THEN 'exact_repeat' END AS reason
FROM t
WHERE reason IS NOT NULL
"""

SNAPSHOT_INVENTORY_SQL = f"""
SELECT snapshot, dataset, COUNT(*) AS rows,
       COUNT(DISTINCT ({_CELL})) AS cells,
       COUNT(DISTINCT REF_AREA) AS areas,
       min(TIME_PERIOD) AS first_period, max(TIME_PERIOD) AS last_period,
       max(last_update) AS latest_update
FROM observations GROUP BY snapshot, dataset
"""

_RESERVED = ", ".join(f"'{c}'" for c in RESERVED_COLUMNS)
_KEYWORDS = ", ".join(f"'{k}'" for k in PYTHON_KEYWORDS)

SANITIZE_NAMES_SQL = f"""
WITH d AS (SELECT DISTINCT dataset AS name FROM observations),
s1 AS (SELECT name, regexp_replace(name, '[^\\p{{L}}\\p{{Nd}}_]', '_', 'g') AS c FROM d),
s2 AS (SELECT name, CASE WHEN regexp_matches(c, '^\\p{{Nd}}') THEN '_' || c ELSE c END AS c FROM s1)
SELECT 'table' AS kind, name, CASE WHEN c IN ({_KEYWORDS}) THEN c || '_' ELSE c END AS clean FROM s2
UNION ALL
SELECT 'column' AS kind, column_name AS name,
       CASE WHEN upper(column_name) IN ({_RESERVED}) THEN '_' || column_name ELSE column_name END
FROM (DESCRIBE observations)
"""

INGEST_SNAPSHOT_SQL = f"""
SELECT dataset, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE OBS_VALUE IS NOT NULL AND NOT {_NUM}) AS bad_value,
       COUNT(*) FILTER (WHERE OBS_VALUE IS NULL) AS missing_value,
       'saved' AS status
FROM observations WHERE snapshot = {_LATEST_SNAPSHOT}
GROUP BY dataset
"""

REVISION_SUMMARY_SQL = f"""
WITH t AS (
  SELECT *, {_V} AS v FROM observations
), r AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot, {_CELL}
                               ORDER BY last_update ASC, v ASC NULLS LAST) AS rn_first,
            row_number() OVER (PARTITION BY snapshot, {_CELL}
                               ORDER BY last_update DESC, v DESC NULLS LAST) AS rn_last,
            count(*) OVER (PARTITION BY snapshot, {_CELL}) AS versions
  FROM t
), cells AS (
  SELECT snapshot, dataset, max(versions) AS versions,
         max(CASE WHEN rn_first = 1 THEN v END) AS first_v,
         max(CASE WHEN rn_last = 1 THEN v END) AS last_v
  FROM r GROUP BY snapshot, {_CELL}
)
SELECT snapshot, dataset, count(*) AS cells,
       count(*) FILTER (WHERE versions > 1) AS revised_cells,
       count(*) FILTER (WHERE first_v IS DISTINCT FROM last_v) AS changed_cells,
       avg(abs(last_v - first_v)) AS mean_abs_revision,
       max(abs(last_v - first_v)) AS max_abs_revision
FROM cells GROUP BY snapshot, dataset
"""
