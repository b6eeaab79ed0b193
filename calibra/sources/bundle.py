"""Calibration bundles written as Parquet tables partitioned by variable."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_bundle(bundle: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a long bundle partitioned by ``variable`` so readers prune to the fields they use."""
    bundle.write.mode(mode).partitionBy("variable").parquet(path)
    return path
