"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calibra.sources import fs


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a folder of Parquet tables (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether the folder has table ``name``; for sources that only add to others."""
    return fs.exists(spark, table_path(data_dir, name))


def load_all(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: load(spark, data_dir, n) for n in names}
