"""Physical-plan properties: work stays in the JVM, windows are partitioned,
many series come from one scan and filters reach the Parquet reader."""

from __future__ import annotations

import re

import pytest

from calibra.plans import bundles, io, national, observations, scenario

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "MapInArrow", "PythonUDF")

JOBS = [
    io.io_intermediate, io.io_final_demand, io.io_cube_dense, io.io_flows_quality,
    io.io_technical_coefficients, observations.typed_observations, observations.snapshot_inventory,
    national.population_series, national.expenditure_deflators, national.combined_series,
    national.series_coverage, national.ordered_series, national.industry_panel,
    national.fill_gaps_nearest, national.employment_panel, national.benefit_series,
    national.annual_to_quarterly, national.exchange_rates, national.annual_series_select,
    scenario.baseline_deviation, scenario.ensemble_band, scenario.sector_inflation_deviation,
    scenario.inflation_decomposition, scenario.robust_range, scenario.scenario_report,
    bundles.estimation_bundle, bundles.ar1_estimation,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_partitioned_windows(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


def test_annual_series_come_from_one_scan(spark, sf0001):
    plan = plan_of(national.annual_series_select(spark, sf0001))
    assert len(re.findall(r"FileScan parquet", plan)) == 1


def test_series_filters_reach_the_scan(spark, sf0001):
    plan = formatted_plan(national.population_series(spark, sf0001))
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    assert "EqualTo(dataset,TABLE3)" in pushed and "EqualTo(TRANSACTION,POP)" in pushed


def test_flow_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(io.io_exports(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "shard" not in schema
