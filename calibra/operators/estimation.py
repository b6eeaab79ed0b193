"""Persistence (AR(1)) estimates of quarterly series for model calibration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def growth(df: DataFrame, keys: Sequence[str], order: str = "period_idx",
           value: str = "value") -> DataFrame:
    """Log growth from the previous period; NULL unless the previous period is
    the adjacent one and both levels are positive."""
    w = Window.partitionBy(*keys).orderBy(order)
    pos = F.when(F.col(value) > 0, F.log(F.col(value)))
    return df.select(*keys, order, pos.alias("_l")).select(
        *keys, order,
        F.when(F.lag(order).over(w) == F.col(order) - 1, F.col("_l") - F.lag("_l").over(w)).alias("y"),
    )


def ar1(df: DataFrame, keys: Sequence[str], order: str = "period_idx", value: str = "y") -> DataFrame:
    """OLS of y(t) on y(t-1) per series: rho, intercept, residual sd and n pairs.

    Built from ``covar_samp`` and ``var_samp`` aggregates, so each series is
    one hash-aggregate group with a fixed-size buffer.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    pairs = df.select(
        *keys,
        F.when(F.lag(order).over(w) == F.col(order) - 1, F.lag(value).over(w)).alias("_x"),
        F.col(value).alias("_y"),
    ).where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    stats = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("_x", "_y").alias("_cxy"),
        F.var_samp("_x").alias("_vx"),
        F.var_samp("_y").alias("_vy"),
        F.avg("_x").alias("_mx"),
        F.avg("_y").alias("_my"),
    )
    rho = F.try_divide(F.col("_cxy"), F.col("_vx"))
    resid_var = F.try_divide((F.col("n") - 1) * (F.col("_vy") - rho * F.col("_cxy")), F.col("n") - 2)
    return stats.select(
        *keys, "n", rho.alias("rho"), (F.col("_my") - rho * F.col("_mx")).alias("intercept"),
        F.sqrt(F.greatest(resid_var, F.lit(0.0))).alias("sigma"),
    )
