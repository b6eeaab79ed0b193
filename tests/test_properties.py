"""Properties: results ignore row order and partition counts, and pooling
origins into ROW conserves totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from calibra.codes import DOMESTIC, INDUSTRIES
from calibra.operators import flows as fl
from calibra.operators import quantiles as qt
from calibra.operators import revisions as rev

from helpers import rows_of, same_rows


def _members(spark, d):
    return [r.geo for r in spark.read.parquet(d + "/country_codes.parquet").collect()]


def _shuffled(df):
    """The same rows in a random order over a different number of partitions."""
    return df.orderBy(F.rand(11)).repartition(7, F.rand(5))


def _both_ways(spark, build, table, d):
    src = spark.read.parquet(f"{d}/{table}.parquet")
    first = rows_of(build(src))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = rows_of(build(_shuffled(src)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    return first, second


@pytest.mark.parametrize("name", ["io_intermediate", "io_outputs"])
def test_flow_sums_ignore_order_and_partitions(spark, sf001, name):
    codes = _members(spark, sf001)
    op = getattr(fl, name)
    first, second = _both_ways(spark, lambda f: op(f, codes), "io_flows", sf001)
    # sums of doubles differ in the last bits when rows come in another order
    same_rows(second, first, rel=1e-12, abs_=1e-9)


@pytest.mark.parametrize("op", [rev.latest_values, rev.revision_summary],
                         ids=["latest_values", "revision_summary"])
def test_revision_results_ignore_order_and_partitions(spark, sf001, op):
    first, second = _both_ways(spark, op, "observations", sf001)
    same_rows(second, first, rel=1e-12, abs_=1e-12)


def test_exact_quantiles_ignore_order_and_partitions(spark, sf001):
    keys = ["geo", "scenario", "variable", "industry", "t"]
    first, second = _both_ways(
        spark, lambda e: qt.exact_quantiles(e, keys, "value", (0.1, 0.9)), "ensemble", sf001)
    same_rows(second, first, rel=1e-12, abs_=1e-12)


def test_pooling_conserves_totals(spark, sf001):
    codes = _members(spark, sf001)
    flows = spark.read.parquet(sf001 + "/io_flows.parquet")
    pooled = (fl.io_intermediate(flows, codes)
              .groupBy("year", "destination").agg(F.sum("interm_consumption").alias("total")))
    rows = fl.calibration_window(flows).where(
        F.col("c_orig").isNotNull() & (F.col("c_orig") != DOMESTIC) & F.col("c_dest").isin(codes)
        & F.col("ind_ava").isin(list(INDUSTRIES)) & F.col("ind_use").isin(list(INDUSTRIES)))
    direct = rows.groupBy("year", F.col("c_dest").alias("destination")).agg(
        F.sum("OBS_VALUE").alias("total"))
    assert pooled.count() > 0
    same_rows(rows_of(pooled), rows_of(direct), rel=1e-9, abs_=1e-6)
    # the pooled ROW origin is present, so the check covers the bucketing
    assert fl.io_intermediate(flows, codes).where(F.col("origin") == "ROW").count() > 0
