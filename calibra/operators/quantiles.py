"""Exact quantiles of very large groups without holding a group in one task.

Spark's ``percentile`` merges every distinct value of a group into one
aggregation buffer, so a group's memory grows with its size. Here a quantile
is found by rank instead:

1. one mergeable aggregate per group gives the count, the mean and, from the
   quantile sketch, two values that bracket the wanted rank (the sketch's rank
   error is at most n / accuracy, and the bracket is ``margin`` times wider);
2. one aggregate counts the values below each bracket and counts the values
   inside it by distinct value; both combine map-side, so a hot group costs one
   small partial result per task;
3. a window over the few distinct values inside each bracket finds the values
   at ranks k and k + 1, between which the quantile is interpolated.

Groups with fewer than ``accuracy`` values are ranked in full (all their values
form the bracket), which holds at most that many values; when every group is
that small, one ``percentile`` aggregate does the work. For very large groups
the sketch accuracy rises with the largest group, so no bracket holds more
than ``MAX_BRACKET_VALUES`` values. The result equals
``percentile``: linear interpolation at position p x (n - 1), NaN above every
number.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Most groups whose statistics are broadcast to the rows; beyond it the rows
# are joined to them with a shuffle.
MAX_BROADCAST_GROUPS = 200_000

# Most values a bracket may hold (they are ranked in one task); the sketch
# accuracy is raised for very large groups so that brackets stay this small.
MAX_BRACKET_VALUES = 1_000_000


def null_safe_join(rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner",
                   broadcast: bool = False) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (a NULL industry is a key value)."""
    r, g = rows.alias("_r"), groups.alias("_g")
    if broadcast:
        g = F.broadcast(g)
    cond = [F.col(f"_r.{k}").eqNullSafe(F.col(f"_g.{k}")) for k in keys]
    extra = [c for c in groups.columns if c not in keys]
    return r.join(g, cond, how).select("_r.*", *[F.col(f"_g.{c}") for c in extra])


def group_sizes(df: DataFrame, keys: Sequence[str], value: str) -> tuple[int, int]:
    """Number of groups with a non-NULL value and the largest group's value count."""
    size = (df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count(F.lit(1)).alias("groups"), F.max("n").alias("largest")).first())
    return size.groups, size.largest or 0


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    accuracy: int = 10000, margin: int = 10) -> DataFrame:
    """Per group with a non-NULL value: ``keys``, ``n``, ``mean`` and ``q``, the
    exact quantiles at ``probs`` (an array in the order of ``probs``)."""
    probs = [float(p) for p in probs]
    v = F.col(value)
    vals = df.where(v.isNotNull()).select(*keys, v.alias("_v"))
    groups, largest = group_sizes(df, keys, value)
    if largest < accuracy:
        # Every group holds fewer than ``accuracy`` values, so Spark's percentile
        # keeps at most that many per group: one aggregate is enough.
        return vals.groupBy(*keys).agg(
            F.count("_v").alias("n"), F.avg("_v").alias("mean"),
            F.percentile("_v", probs).alias("q"))
    accuracy = max(accuracy, math.ceil(2 * margin * largest / MAX_BRACKET_VALUES))
    delta = margin / accuracy
    levels = [x for p in probs for x in (max(0.0, p - delta), min(1.0, p + delta))]
    stats = vals.groupBy(*keys).agg(
        F.count("_v").alias("n"), F.avg("_v").alias("mean"),
        F.percentile_approx("_v", levels, accuracy).alias("_qa"))

    # Each value is placed, for every probability, below, inside or above its bracket.
    ranked_in_full = F.col("n") < accuracy
    few = groups <= MAX_BROADCAST_GROUPS
    tagged = null_safe_join(vals, stats, keys, broadcast=few)
    per_prob = tagged.select(*keys, "n", "mean", "_v", F.posexplode(F.array(*[
        F.struct(F.when(~ranked_in_full, F.col("_qa")[2 * i]).alias("lo"),
                 F.when(~ranked_in_full, F.col("_qa")[2 * i + 1]).alias("hi"))
        for i in range(len(probs))])).alias("_i", "_b"))
    lo, hi, x = F.col("_b.lo"), F.col("_b.hi"), F.col("_v")
    side = (F.when(lo.isNull(), 0).when(x < lo, -1).when(x > hi, 1).otherwise(0))
    counts = per_prob.groupBy(*keys, "n", "mean", "_i", side.alias("_side"),
                              F.when(side == 0, x).alias("_x")).agg(F.count(F.lit(1)).alias("_c"))

    # Ranks covered by each distinct value inside the bracket: it starts after
    # the values below the bracket and the smaller values inside it.
    w_group = Window.partitionBy(*keys, "_i")
    below = F.sum(F.when(F.col("_side") == -1, F.col("_c")).otherwise(0)).over(w_group)
    w_sorted = w_group.orderBy("_x").rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.coalesce(F.sum("_c").over(w_sorted), F.lit(0))
    spans = (counts.select("*", below.alias("_below"))
             .where(F.col("_side") == 0)
             .select(*keys, "n", "mean", "_i", "_x", "_c", (F.col("_below") + smaller).alias("_start")))

    def covers(rank):
        return (F.col("_start") <= rank) & (rank < F.col("_start") + F.col("_c"))

    p = F.array(*[F.lit(q) for q in probs])[F.col("_i")]
    pos = p * (F.col("n") - 1)
    k = F.floor(pos)
    k1 = F.least(k + 1, F.col("n") - 1)
    picked = spans.groupBy(*keys, "n", "mean", "_i").agg(
        F.max(F.when(covers(k), F.col("_x"))).alias("_xk"),
        F.max(F.when(covers(k1), F.col("_x"))).alias("_xk1"))
    picked = picked.select("*", pos.alias("_pos"))
    frac = F.col("_pos") - F.floor(F.col("_pos"))
    q = F.when(frac == 0, F.col("_xk")).otherwise((1 - frac) * F.col("_xk") + frac * F.col("_xk1"))
    per_group = picked.groupBy(*keys, "n", "mean").agg(
        F.sort_array(F.collect_list(F.struct("_i", q.alias("q")))).alias("_qs"))
    return per_group.select(*keys, "n", "mean", F.col("_qs.q").alias("q"))
