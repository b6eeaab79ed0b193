"""Exact quantiles by rank against Spark's in-memory percentile."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from calibra.operators import quantiles as qt

PROBS = (0.1, 0.9, 0.5, 0.0, 1.0, 0.37)


def _groups(spark):
    rnd = random.Random(7)
    rows = []
    # a large group of spread values with repeats and a NULL
    rows += [("a", "x", round(rnd.gauss(0, 10), 1)) for _ in range(3000)] + [("a", "x", None)]
    # a hot value: most of the group is the same number
    rows += [("b", "x", 0.0)] * 1900 + [("b", "x", float(i)) for i in range(-50, 50)]
    # a NULL key is a group of its own
    rows += [("c", None, rnd.uniform(-1, 1)) for _ in range(1500)]
    # a NaN sorts above every number
    rows += [("d", "x", float(i % 97)) for i in range(400)] + [("d", "x", float("nan"))]
    # groups smaller than the accuracy are ranked in full
    rows += [("e", "x", v) for v in (1.0, 2.0, 3.0, 10.0)] + [("f", "x", 5.0)]
    rows += [("g", "x", None)]
    return spark.createDataFrame(rows, "g string, k string, v double")


@pytest.mark.parametrize("accuracy", [100, 10000])
def test_exact_quantiles_equal_percentile(spark, accuracy):
    df = _groups(spark)
    got = {(r.g, r.k): r for r in qt.exact_quantiles(df, ["g", "k"], "v", PROBS, accuracy).collect()}
    want = {(r.g, r.k): r for r in df.groupBy("g", "k").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"),
        F.percentile("v", list(PROBS)).alias("q")).where("n > 0").collect()}
    assert got.keys() == want.keys()
    assert ("g", "x") not in got
    for key, w in want.items():
        g = got[key]
        assert g.n == w.n
        if w.mean != w.mean:
            assert g.mean != g.mean
        else:
            assert g.mean == pytest.approx(w.mean, rel=1e-12, abs=1e-12)
        for a, b in zip(g.q, w.q):
            if b != b:
                assert a != a, (key, g.q, w.q)
            else:
                assert a == pytest.approx(b, rel=1e-12, abs=1e-12), (key, g.q, w.q)


def test_worked_examples(spark):
    df = spark.createDataFrame([("e", v) for v in (1.0, 2.0, 3.0, 10.0)]
                               + [("z", 0.0)] * 10 + [("z", 110.0)], "g string, v double")
    got = {r.g: r.q for r in qt.exact_quantiles(df, ["g"], "v", (0.1, 0.9)).collect()}
    assert got["e"] == pytest.approx([1.3, 7.9])
    assert got["z"] == pytest.approx([0.0, 0.0])


def test_accuracy_grows_to_keep_brackets_small(spark, monkeypatch):
    # with a tiny bracket bound the sketch accuracy must rise; results stay exact
    monkeypatch.setattr(qt, "MAX_BRACKET_VALUES", 50)
    df = _groups(spark)
    got = {(r.g, r.k): r.q for r in qt.exact_quantiles(df, ["g", "k"], "v", (0.1, 0.9), 100).collect()}
    want = {(r.g, r.k): r.q for r in df.groupBy("g", "k").agg(
        F.percentile("v", [0.1, 0.9]).alias("q")).where("q IS NOT NULL").collect()}
    assert got.keys() == want.keys()
    for key, w in want.items():
        for a, b in zip(got[key], w):
            assert (a != a and b != b) or a == pytest.approx(b, rel=1e-12, abs=1e-12), (key, got[key], w)


def test_shuffle_join_beyond_the_broadcast_bound(spark, monkeypatch):
    df = _groups(spark)
    want = {(r.g, r.k): r.q for r in qt.exact_quantiles(df, ["g", "k"], "v", (0.1, 0.9), 100).collect()}
    monkeypatch.setattr(qt, "MAX_BROADCAST_GROUPS", 0)
    got = {(r.g, r.k): r.q for r in qt.exact_quantiles(df, ["g", "k"], "v", (0.1, 0.9), 100).collect()}
    assert got.keys() == want.keys()
    for key, w in want.items():
        for a, b in zip(got[key], w):
            assert (a != a and b != b) or a == b, (key, got[key], w)
