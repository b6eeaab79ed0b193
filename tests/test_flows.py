"""Input-output flow aggregates against SQL definitions and worked examples."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from calibra.operators import flows as ops
from calibra.plans import io as jobs

from helpers import matches_sql, rows_of, same_rows

CASES = [
    (jobs.io_intermediate, jobs.IO_INTERMEDIATE_SQL),
    (jobs.io_final_demand, jobs.IO_FINAL_DEMAND_SQL),
    (jobs.io_exports, jobs.IO_EXPORTS_SQL),
    (jobs.io_imports, jobs.IO_IMPORTS_SQL),
    (jobs.io_value_added, jobs.IO_VALUE_ADDED_SQL),
    (jobs.io_final_taxes, jobs.IO_FINAL_TAXES_SQL),
    (jobs.io_flows_quality, jobs.IO_FLOWS_QUALITY_SQL),
    (jobs.io_output_balance, jobs.IO_OUTPUT_BALANCE_SQL),
    (jobs.io_technical_coefficients, jobs.IO_TECHNICAL_COEFFICIENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_definition(spark, sf001, job, sql):
    matches_sql(job(spark, sf001), sf001, sql)


def _flows(spark, rows):
    return spark.createDataFrame(
        [Row(TIME_PERIOD=r[0], c_orig=r[1], ind_ava=r[2], c_dest=r[3], ind_use=r[4],
             OBS_VALUE=r[5], shard=1) for r in rows],
        "TIME_PERIOD string, c_orig string, ind_ava string, c_dest string, ind_use string, "
        "OBS_VALUE double, shard int",
    )


def test_worked_example_pooling(spark):
    members = ["AUT", "USA"]
    f = _flows(spark, [
        ("2015", "AUT", "F", "USA", "F", 10.0),
        ("2015", "CHN", "F", "USA", "F", 3.0),
        ("2015", "BRA", "F", "USA", "F", 4.0),
        ("2015", "AUT", "F", "CHN", "F", 5.0),
        ("2015", None, "F", "USA", "F", 9.0),
        ("2015", "usa", "F", "USA", "F", 1.0),   # odd case is not a member
        ("2009", "AUT", "F", "USA", "F", 100.0),  # outside the window
        ("2015", "CHN", "F", "USA", "F", None),
    ])
    inter = rows_of(ops.io_intermediate(f, members).select("origin", "interm_consumption"))
    same_rows(inter, [("AUT", 10.0), ("ROW", 8.0)])
    same_rows(rows_of(ops.io_exports(f, members).select("origin", "exports")), [("AUT", 5.0)])
    same_rows(rows_of(ops.io_imports(f, members).select("destination", "imports")), [("USA", 8.0)])


def test_all_null_group_is_null(spark):
    f = _flows(spark, [("2015", "AUT", "F", "USA", "F", None)])
    assert rows_of(ops.io_intermediate(f, ["AUT", "USA"]).select("interm_consumption")) == [(None,)]


def test_imports_reconcile_with_row_pool(spark, sf001):
    """Imports equal the ROW rows of intermediate plus final demand when uses are
    only industries and the five final-demand codes."""
    flows = spark.read.parquet(f"{sf001}/io_flows.parquet")
    members = [r.geo for r in spark.read.parquet(f"{sf001}/country_codes.parquet").collect()]
    from calibra.codes import FINAL_USES, INDUSTRIES
    from pyspark.sql import functions as F
    f = flows.where(F.col("ind_use").isin(list(INDUSTRIES) + list(FINAL_USES)))
    imp = ops.io_imports(f, members)
    inter = ops.io_intermediate(f, members).where("origin = 'ROW'").groupBy(
        "year", "destination", "ind_ava").agg(F.sum("interm_consumption").alias("v"))
    fin = ops.io_final_demand(f, members).where("origin = 'ROW'").groupBy(
        "year", "destination", "ind_ava").agg(F.sum("value").alias("v"))
    both = inter.unionByName(fin).groupBy("year", "destination", "ind_ava").agg(
        F.sum("v").alias("imports"))
    same_rows(rows_of(imp), rows_of(both), rel=1e-7, abs_=1e-6)


def test_dense_cube_counts_and_values(spark, sf0001):
    cube = jobs.io_cube_dense(spark, sf0001)
    assert cube.count() == 31 * 30 * 64 * 64 * 13
    sparse = jobs.io_intermediate(spark, sf0001)
    joined = cube.join(sparse, ["year", "origin", "destination", "ind_ava", "ind_use"])
    assert joined.where("NOT (value <=> interm_consumption)").count() == 0
    assert joined.count() == sparse.count()
    from pyspark.sql import functions as F
    absent = cube.join(sparse, ["year", "origin", "destination", "ind_ava", "ind_use"], "left_anti")
    assert absent.where(F.col("value") != 0).count() == 0
    first = cube.where("origin_pos = 30 AND ind_ava_pos = 0 AND ind_use_pos = 63").select(
        "origin", "ind_ava", "ind_use").distinct().collect()
    assert [tuple(r) for r in first] == [("ROW", "A01", "U")]


def test_output_balance_example(spark):
    members = ["AUT", "USA"]
    f = _flows(spark, [
        ("2015", "AUT", "F", "USA", "C16", 10.0),     # AUT F sells to USA C16
        ("2015", "AUT", "F", "CHN", "P3_S14", 5.0),   # AUT F sells to a non-member household
        ("2015", "CHN", "B", "USA", "C16", 3.0),      # USA C16 buys from a non-member
        ("2015", "DOM", "D1", "USA", "C16", 7.0),     # USA C16 pays wages
    ])
    got = {(r.country, r.industry): (r.output_sales, r.output_costs)
           for r in ops.io_output_balance(f, members).collect()}
    assert got == {("AUT", "F"): (15.0, None), ("USA", "C16"): (None, 20.0)}
    coef = {(r.origin, r.ind_ava): r.coefficient for r in ops.io_technical_coefficients(f, members).collect()}
    assert coef == {("AUT", "F"): 0.5, ("ROW", "B"): 0.15}


def test_io_outputs_equal_the_six_aggregates(spark, sf001):
    flows = spark.read.parquet(sf001 + "/io_flows.parquet")
    codes = [r.geo for r in spark.read.parquet(sf001 + "/country_codes.parquet").collect()]
    none = F.lit(None).cast("string")

    def long(df, variable, geo, counterpart=None, industry=None, use=None, value="value"):
        def c(x):
            return F.col(x) if x else none

        var = F.lit(variable) if variable != "variable" else F.col("variable")
        return df.select(var.alias("variable"), c(geo).alias("geo"), c(counterpart).alias("counterpart"),
                         c(industry).alias("industry"), c(use).alias("use"), "year",
                         F.col(value).alias("value"))

    want = (
        long(ops.io_intermediate(flows, codes), "interm_consumption", "destination", "origin",
             "ind_ava", "ind_use", "interm_consumption")
        .unionByName(long(ops.io_final_demand(flows, codes), "variable", "destination", "origin", "ind_ava"))
        .unionByName(long(ops.io_exports(flows, codes), "exports", "origin", industry="ind_ava",
                          value="exports"))
        .unionByName(long(ops.io_imports(flows, codes), "imports", "destination", industry="ind_ava",
                          value="imports"))
        .unionByName(long(ops.io_value_added(flows, codes), "variable", "country", industry="ind_use"))
        .unionByName(long(ops.io_final_taxes(flows, codes), "variable", "country"))
    )
    got = ops.io_outputs(flows, codes)
    assert got.columns == list(ops.IO_OUTPUT_COLUMNS)
    same_rows(rows_of(got), rows_of(want), rel=0.0, abs_=0.0)


def _odd_rows(spark):
    """Made-up flows with repeats, NULLs, NaN and both zeros."""
    rows = [("2015", "AUT", "F", "USA", "F", 1.0)] * 60 + [("2015", "AUT", "F", "USA", "F", 2.0)] * 3
    rows += [("2015", None, "F", "USA", "F", None)] * 2 + [("2016", " aut", "F", "USA", "F", -1.0)]
    rows += [("2016", "AUT", "F", "USA", "F", v) for v in (0.0, -0.0, math.nan, math.nan)]
    return _flows(spark, rows)


def test_rows_are_dealt_out_before_copies_are_counted(spark):
    plan = ops.io_flows_quality(_odd_rows(spark))._jdf.queryExecution().sparkPlan().toString()
    first_step = plan.rindex("HashAggregate")
    assert "REPARTITION_BY_NUM" in plan[first_step:]


@pytest.mark.parametrize("rows_per_part", [500_000, 50])
def test_copies_are_counted_whether_rare_or_frequent(spark, monkeypatch, rows_per_part):
    monkeypatch.setattr(ops, "ROWS_PER_PART", rows_per_part)
    flows = _odd_rows(spark)
    got = sorted(r["n"] for r in ops.count_copies(flows, "n").collect())
    assert got == sorted(r["count"] for r in flows.groupBy(*flows.columns).count().collect()) == [1, 2, 2, 2, 3, 60]
    quality = {r.TIME_PERIOD: r for r in ops.io_flows_quality(flows).collect()}
    assert tuple(quality["2015"])[2:] == (65, 2, 2, 0, 62, 0)
    assert tuple(quality["2016"])[2:] == (5, 0, 0, 1, 2, 1)


def test_copies_of_no_rows(spark):
    assert ops.count_copies(_flows(spark, []), "n").count() == 0


def test_io_outputs_copy_no_flow(spark):
    """Only the fixed export taxes are generated; a flow is summed as it is read."""
    plan = ops.io_outputs(_odd_rows(spark), ["AUT", "USA"])._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Generate explode") == 1
