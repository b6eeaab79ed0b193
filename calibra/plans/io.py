"""Input-output flow jobs over ``io_flows`` and ``country_codes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calibra.codes import FINAL_TAXES, FINAL_USES, INDUSTRIES, VALUE_ADDED
from calibra.operators import flows as ops
from calibra.operators import supply_chain
from calibra.sources.dimensions import member_codes
from calibra.sources.tables import load


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    return load(spark, data_dir, "io_flows"), member_codes(load(spark, data_dir, "country_codes"))


def io_intermediate(spark: SparkSession, data_dir: str) -> DataFrame:
    flows, members = _inputs(spark, data_dir)
    return ops.io_intermediate(flows, members)


def io_final_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    flows, members = _inputs(spark, data_dir)
    return ops.io_final_demand(flows, members)


def io_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    flows, members = _inputs(spark, data_dir)
    return ops.io_exports(flows, members)


def io_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    flows, members = _inputs(spark, data_dir)
    return ops.io_imports(flows, members)


def io_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    flows, members = _inputs(spark, data_dir)
    return ops.io_value_added(flows, members)


def io_final_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    flows, members = _inputs(spark, data_dir)
    return ops.io_final_taxes(flows, members)


def io_cube_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    flows, members = _inputs(spark, data_dir)
    return ops.io_cube_dense(flows, members)


def io_output_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    flows, members = _inputs(spark, data_dir)
    return ops.io_output_balance(flows, members)


def tariff_cost_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the studied tariffs raise each industry's costs, directly and through its suppliers."""
    flows, members = _inputs(spark, data_dir)
    return supply_chain.tariff_cost_push(flows, members)


def io_technical_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    flows, members = _inputs(spark, data_dir)
    return ops.io_technical_coefficients(flows, members)


def io_flows_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.io_flows_quality(load(spark, data_dir, "io_flows"))


# SQL definitions (DuckDB, tables registered as views under their names), used
# by the tests to check the jobs above. Sums run as decimals, cast last.

def _in_list(codes) -> str:
    return ", ".join(f"'{c}'" for c in codes)


_YEARS = _in_list(str(y) for y in range(2010, 2023))
_INDUSTRIES = _in_list(INDUSTRIES)
_MEMBERS = "(SELECT geo FROM country_codes)"


def _case(col: str, mapping: dict[str, str]) -> str:
    arms = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {col} {arms} END"


IO_INTERMEDIATE_SQL = f"""
SELECT CAST(TIME_PERIOD AS INTEGER) AS year,
       CASE WHEN c_orig IN {_MEMBERS} THEN c_orig ELSE 'ROW' END AS origin,
       c_dest AS destination, ind_ava, ind_use,
       CAST(SUM(CAST(OBS_VALUE AS DECIMAL(38, 10))) AS DOUBLE) AS interm_consumption
FROM io_flows
WHERE TIME_PERIOD IN ({_YEARS}) AND c_orig IS NOT NULL AND c_orig <> 'DOM'
  AND c_dest IN {_MEMBERS} AND ind_ava IN ({_INDUSTRIES}) AND ind_use IN ({_INDUSTRIES})
GROUP BY ALL
"""

IO_FINAL_DEMAND_SQL = f"""
SELECT CAST(TIME_PERIOD AS INTEGER) AS year,
       {_case('ind_use', FINAL_USES)} AS variable,
       CASE WHEN c_orig IN {_MEMBERS} THEN c_orig ELSE 'ROW' END AS origin,
       c_dest AS destination, ind_ava,
       CAST(SUM(CAST(OBS_VALUE AS DECIMAL(38, 10))) AS DOUBLE) AS value
FROM io_flows
WHERE TIME_PERIOD IN ({_YEARS}) AND c_orig IS NOT NULL AND c_orig <> 'DOM'
  AND c_dest IN {_MEMBERS} AND ind_ava IN ({_INDUSTRIES})
  AND ind_use IN ({_in_list(FINAL_USES)})
GROUP BY ALL
"""

IO_EXPORTS_SQL = f"""
SELECT CAST(TIME_PERIOD AS INTEGER) AS year, c_orig AS origin, ind_ava,
       CAST(SUM(CAST(OBS_VALUE AS DECIMAL(38, 10))) AS DOUBLE) AS exports
FROM io_flows
WHERE TIME_PERIOD IN ({_YEARS}) AND c_orig IN {_MEMBERS} AND c_dest NOT IN {_MEMBERS}
  AND ind_ava IN ({_INDUSTRIES})
GROUP BY ALL
"""

IO_IMPORTS_SQL = f"""
SELECT CAST(TIME_PERIOD AS INTEGER) AS year, c_dest AS destination, ind_ava,
       CAST(SUM(CAST(OBS_VALUE AS DECIMAL(38, 10))) AS DOUBLE) AS imports
FROM io_flows
WHERE TIME_PERIOD IN ({_YEARS}) AND c_dest IN {_MEMBERS} AND c_orig IS NOT NULL
  AND c_orig NOT IN {_MEMBERS} AND c_orig <> 'DOM' AND ind_ava IN ({_INDUSTRIES})
GROUP BY ALL
"""

IO_VALUE_ADDED_SQL = f"""
SELECT CAST(TIME_PERIOD AS INTEGER) AS year,
       {_case('ind_ava', VALUE_ADDED)} AS variable,
       c_dest AS country, ind_use,
       CAST(SUM(CAST(OBS_VALUE AS DECIMAL(38, 10))) AS DOUBLE) AS value
FROM io_flows
WHERE TIME_PERIOD IN ({_YEARS}) AND c_orig = 'DOM' AND c_dest IN {_MEMBERS}
  AND ind_use IN ({_INDUSTRIES}) AND ind_ava IN ({_in_list(VALUE_ADDED)})
GROUP BY ALL
"""

IO_FINAL_TAXES_SQL = f"""
SELECT CAST(TIME_PERIOD AS INTEGER) AS year,
       {_case('ind_use', FINAL_TAXES)} AS variable,
       c_dest AS country,
       CAST(SUM(CAST(OBS_VALUE AS DECIMAL(38, 10))) AS DOUBLE) AS value
FROM io_flows
WHERE TIME_PERIOD IN ({_YEARS}) AND c_orig = 'DOM' AND ind_ava = 'D21X31'
  AND c_dest IN {_MEMBERS} AND ind_use IN ({_in_list(FINAL_TAXES)})
GROUP BY ALL
UNION ALL
SELECT CAST(y AS INTEGER) AS year, 'taxes_products_export' AS variable, geo AS country,
       CAST(0 AS DOUBLE) AS value
FROM country_codes, range(2010, 2023) AS r(y)
"""

IO_FLOWS_QUALITY_SQL = """
WITH counts AS (
  SELECT TIME_PERIOD, shard, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE c_orig IS NULL) AS null_origin,
         COUNT(*) FILTER (WHERE OBS_VALUE IS NULL) AS null_value,
         COUNT(*) FILTER (WHERE (c_orig IS NOT NULL AND c_orig <> upper(trim(c_orig)))
                             OR (c_dest IS NOT NULL AND c_dest <> upper(trim(c_dest)))) AS odd_code,
         COUNT(*) FILTER (WHERE OBS_VALUE < 0) AS negative
  FROM io_flows GROUP BY ALL
), dist AS (
  SELECT TIME_PERIOD, shard, COUNT(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM io_flows) GROUP BY ALL
)
SELECT c.TIME_PERIOD, c.shard, c.rows, c.null_origin, c.null_value, c.odd_code,
       c.rows - d.distinct_rows AS repeats, c.negative
FROM counts c JOIN dist d USING (TIME_PERIOD, shard)
"""

IO_OUTPUT_BALANCE_SQL = f"""
WITH f AS (SELECT * FROM io_flows WHERE TIME_PERIOD IN ({_YEARS})),
s AS (
  SELECT CAST(TIME_PERIOD AS INTEGER) AS year, c_orig AS country, ind_ava AS industry,
         CAST(SUM(CAST(OBS_VALUE AS DECIMAL(38, 10))) AS DOUBLE) AS output_sales
  FROM f WHERE c_orig IN {_MEMBERS} AND ind_ava IN ({_INDUSTRIES}) GROUP BY ALL
), c AS (
  SELECT CAST(TIME_PERIOD AS INTEGER) AS year, c_dest AS country, ind_use AS industry,
         CAST(SUM(CAST(OBS_VALUE AS DECIMAL(38, 10))) AS DOUBLE) AS output_costs
  FROM f WHERE c_dest IN {_MEMBERS} AND ind_use IN ({_INDUSTRIES}) AND c_orig IS NOT NULL GROUP BY ALL
)
SELECT year, country, industry, s.output_sales, c.output_costs, s.output_sales - c.output_costs AS gap
FROM s FULL JOIN c USING (year, country, industry)
"""

IO_TECHNICAL_COEFFICIENTS_SQL = f"""
WITH i AS ({IO_INTERMEDIATE_SQL}),
t AS (
  SELECT CAST(TIME_PERIOD AS INTEGER) AS year, c_dest AS destination, ind_use,
         CAST(SUM(CAST(OBS_VALUE AS DECIMAL(38, 10))) AS DOUBLE) AS output
  FROM io_flows
  WHERE TIME_PERIOD IN ({_YEARS}) AND c_dest IN {_MEMBERS} AND ind_use IN ({_INDUSTRIES})
    AND c_orig IS NOT NULL
  GROUP BY ALL
)
SELECT i.year, i.origin, i.destination, i.ind_ava, i.ind_use, i.interm_consumption, t.output,
       CASE WHEN t.output <> 0 THEN i.interm_consumption / t.output END AS coefficient
FROM i LEFT JOIN t USING (year, destination, ind_use)
"""
