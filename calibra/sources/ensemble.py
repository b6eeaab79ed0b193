"""Reading Monte Carlo ensembles stored per country and scenario."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENSEMBLE_SCHEMA = ("geo string, scenario int, seed bigint, t int, variable string, "
                   "industry string, value double")


def read_ensemble(spark: SparkSession, path: str, geos: Sequence[str] | None = None,
                  scenarios: Sequence[int] | None = None) -> DataFrame:
    """Ensemble written partitioned by ``geo`` and ``scenario``; the chosen
    countries and scenarios prune partitions at the scan."""
    df = spark.read.schema(ENSEMBLE_SCHEMA).parquet(path)
    if geos is not None:
        df = df.where(F.col("geo").isin(list(geos)))
    if scenarios is not None:
        df = df.where(F.col("scenario").isin(list(scenarios)))
    return df.select("geo", "scenario", "seed", "t", "variable", "industry", "value")


def ensemble_from_wide(df: DataFrame, ids: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """One column per economy-wide field to long rows (``variable``, ``value``, NULL industry)."""
    long = df.unpivot(list(ids), list(fields), "variable", "value")
    return long.withColumn("industry", F.lit(None).cast("string")).withColumn(
        "value", F.col("value").cast("double"))


def ensemble_from_arrays(df: DataFrame, ids: Sequence[str], field: str, axis: str = "seed",
                         first: int = 0) -> DataFrame:
    """A field stored as an array along ``axis`` (for example one value per
    seed) to one row per element, the position becoming the axis value."""
    return df.select(*ids, F.posexplode(field).alias("_pos", "value")).select(
        *ids, (F.col("_pos") + first).cast("bigint").alias(axis), F.col("value").cast("double"))
