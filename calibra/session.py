"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; a cluster launcher may override any of them.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

WAREHOUSE_CONF = "calibra.warehouse.dir"


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the recommended runtime settings that are not yet set by the launcher."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; it must be set."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Root for tables the jobs write: ``calibra.warehouse.dir``, else under the checkpoint folder."""
    path = spark.conf.get(WAREHOUSE_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/calibra"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job that writes tables."""
    return f"{warehouse_dir(spark)}/{name}/{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as a new table in the shared folder and return the table.

    Like ``cut_lineage``, but as compressed columns: for large intermediates that several
    steps read in part.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder, so lost executors
    recompute from the saved rows instead of the whole upstream plan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint an intermediate that feeds many branches of a large plan."""
    return cut_lineage(df)
