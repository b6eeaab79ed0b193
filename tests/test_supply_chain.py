"""Supply-chain effects against dense matrices."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from calibra.operators import supply_chain
from calibra.operators.flows import io_intermediate, io_value_added
from calibra.plans.io import tariff_cost_push
from calibra.sources.dimensions import member_codes


@pytest.fixture(scope="module")
def tables(spark, sf001):
    members = member_codes(spark.read.parquet(f"{sf001}/country_codes.parquet"))
    return spark.read.parquet(f"{sf001}/io_flows.parquet"), members


def dense(flows, members, year):
    """Weights and costs as arrays over (country, industry); flows of non-members only count as cost."""
    inputs = io_intermediate(flows, members, (year, year)).na.fill(0.0).collect()
    added = io_value_added(flows, members, (year, year)).na.fill(0.0).collect()
    users = sorted({(r.destination, r.ind_use) for r in inputs} | {(r.country, r.ind_use) for r in added})
    place = {u: i for i, u in enumerate(users)}
    matrix, cost = np.zeros((len(users), len(users))), np.zeros(len(users))
    for r in inputs:
        user = place[r.destination, r.ind_use]
        cost[user] += r.interm_consumption
        if (r.origin, r.ind_ava) in place:
            matrix[user, place[r.origin, r.ind_ava]] += r.interm_consumption
    for r in added:
        cost[place[r.country, r.ind_use]] += r.value
    bought = defaultdict(list)
    for r in inputs:
        bought[r.destination, r.ind_use].append((r.origin, r.interm_consumption))
    return users, np.divide(matrix, cost[:, None], where=cost[:, None] > 0, out=np.zeros_like(matrix)), cost, bought


def test_thirty_rounds_match_dense_products(spark, sf001, tables):
    flows, members = tables
    users, weights, cost, bought = dense(flows, members, 2022)
    got = {(r.scenario, r.country, r.industry): (r.direct, r.total) for r in tariff_cost_push(spark, sf001).collect()}
    assert len(got) == 2 * (cost > 0).sum()
    for scenario, rates in supply_chain.TARIFFS.items():
        taxed = np.array([sum(v * rates.get((u[0], origin), 0.0) for origin, v in bought[u]) for u in users])
        direct = np.divide(taxed, cost, where=cost > 0, out=np.zeros_like(cost))
        change = np.zeros(len(users))
        for _ in range(30):
            change = weights @ change + direct
        for i, (c, u) in enumerate(users):
            if cost[i] > 0:
                assert got[scenario, c, u] == pytest.approx((100 * direct[i], 100 * change[i]), rel=1e-9, abs=1e-12)
    assert max(total for _, total in got.values()) > 0


def test_doubled_flows_change_nothing(tables):
    flows, members = tables
    some = flows.where(F.col("c_dest").isin("USA", "CAN", "MEX"))
    one = supply_chain.tariff_cost_push(some, members, rounds=3)
    two = supply_chain.tariff_cost_push(some.withColumn("OBS_VALUE", F.col("OBS_VALUE") * 2), members, rounds=3)
    rows = lambda df: {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()}
    a, b = rows(one), rows(two)
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], rel=1e-9) for k in a)


def test_worked_example(spark):
    """A USA industry buys for 20 of 100 from CAN, which buys for 10 of 100 from it; numbers made up for the test."""
    rows = [("CAN", "B", "USA", "F", 20.0), ("USA", "F", "CAN", "B", 10.0), ("XXX", "B", "USA", "F", 30.0),
            ("DOM", "B2A3G", "USA", "F", 50.0), ("DOM", "D1", "CAN", "B", 90.0), ("DOM", "D1", "CAN", "G45", 5.0),
            ("USA", "F", "CAN", "F", -5.0), ("CAN", "B", "USA", "F", None)]
    flows = spark.createDataFrame([("2022", *r) for r in rows],
                                  "TIME_PERIOD string, c_orig string, ind_ava string, c_dest string, ind_use string, OBS_VALUE double")
    got = {(r.scenario, r.country, r.industry): (round(r.direct, 9), round(r.total, 9))
           for r in supply_chain.tariff_cost_push(flows, ["CAN", "USA"], rounds=2).collect()}
    assert got == {
        (1, "USA", "F"): (5.0, 5.0), (1, "CAN", "B"): (0.0, 0.5), (1, "CAN", "G45"): (0.0, 0.0),
        (2, "USA", "F"): (5.0, 5.5), (2, "CAN", "B"): (2.5, 3.0), (2, "CAN", "G45"): (0.0, 0.0),
    }
