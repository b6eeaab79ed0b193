"""Snapshots: each refresh lands as a new folder holding one table per dataset.

Layout: ``<root>/<snapshot>/table=<name>/`` Parquet, where ``name`` is the
dataset id made a valid identifier. A snapshot folder is written once; reads
are pinned to one snapshot and fail when it is absent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calibra.functions.names import clean_column_name, clean_table_name_col
from calibra.functions.numeric import is_number_text, parse_number
from calibra.sources import fs


def save_table(df: DataFrame, path: str) -> bool:
    """Replace the table at ``path``; empty input is skipped and leaves an older table in place."""
    if df.isEmpty():
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def land(obs: DataFrame) -> DataFrame:
    """Typed landing form: reserved column names prefixed, ``OBS_VALUE`` as a double,
    plus the table name the dataset is stored under."""
    renamed = obs.withColumnsRenamed(
        {c: clean_column_name(c) for c in obs.columns if clean_column_name(c) != c}
    )
    names = table_names(obs.select("dataset").distinct())
    return renamed.withColumn("OBS_VALUE", parse_number("OBS_VALUE")).join(F.broadcast(names), "dataset")


def table_names(datasets: DataFrame) -> DataFrame:
    """(dataset, table), one row per dataset id.

    The table is named by the id made a valid identifier. Where several ids give the same
    name, the later ones in text order get a number. A name that ends like a numbered one is
    numbered too, so no two datasets share a table.
    """
    named = datasets.select("dataset", clean_table_name_col("dataset").alias("table"))
    place = F.row_number().over(Window.partitionBy("table").orderBy("dataset"))
    return named.withColumn("_n", place).select(
        "dataset", F.when((F.col("_n") == 1) & ~F.col("table").rlike("__[0-9]+$"), F.col("table")).otherwise(F.concat_ws("__", "table", "_n")).alias("table")
    )


def dataset_stats(obs: DataFrame) -> DataFrame:
    """Rows, unreadable values and missing values per dataset, in one aggregate."""
    return obs.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("OBS_VALUE").isNotNull() & ~is_number_text("OBS_VALUE"), 1))
        .alias("bad_value"),
        F.count(F.when(F.col("OBS_VALUE").isNull(), 1)).alias("missing_value"),
    )


@dataclass
class IngestResult:
    path: str
    status: DataFrame


def ingest(obs: DataFrame, root: str, snapshot: str) -> IngestResult:
    """Land every dataset of ``snapshot`` as its own table under ``<root>/<snapshot>``.

    The common path is one distributed write partitioned by table. If that job
    fails, datasets are retried one by one so a failure in one dataset does
    not stop the others; those that still fail get status ``failed``.
    Refuses a snapshot folder that already exists.
    """
    spark = obs.sparkSession
    target = f"{root.rstrip('/')}/{snapshot}"
    if fs.exists(spark, target):
        raise FileExistsError(f"snapshot {snapshot!r} already exists under {root}")
    rows = obs.where(F.col("snapshot") == snapshot)
    landed = land(rows)
    failed: list[str] = []
    try:
        landed.hint("rebalance", "table").write.mode("errorifexists").partitionBy("table").parquet(target)
    except Exception:
        datasets = [r.dataset for r in rows.select("dataset").distinct().collect()]
        for ds in datasets:
            one = landed.where(F.col("dataset") == ds)
            try:
                name = one.select("table").first()[0]
                save_table(one.drop("table"), f"{target}/table={name}")
            except Exception:
                failed.append(ds)
    stats = dataset_stats(rows)
    status = F.when(F.col("dataset").isin(failed), "failed").when(F.col("rows") > 0, "saved")
    return IngestResult(target, stats.withColumn("status", status.otherwise("skipped")))


def read_snapshot(spark: SparkSession, root: str, snapshot: str,
                  table: str | None = None) -> DataFrame:
    """One table of a snapshot, or all of them with a ``table`` column."""
    base = f"{root.rstrip('/')}/{snapshot}"
    if not fs.exists(spark, base):
        raise FileNotFoundError(f"snapshot {snapshot!r} does not exist under {root}")
    if table is None:
        return spark.read.parquet(base)
    path = f"{base}/table={table}"
    if not fs.exists(spark, path):
        raise FileNotFoundError(f"table {table!r} is not in snapshot {snapshot!r}")
    return spark.read.parquet(path)


def list_tables(spark: SparkSession, root: str, snapshot: str) -> list[str]:
    base = f"{root.rstrip('/')}/{snapshot}"
    if not fs.exists(spark, base):
        raise FileNotFoundError(f"snapshot {snapshot!r} does not exist under {root}")
    return [d.split("=", 1)[1] for d in fs.list_dirs(spark, base) if d.startswith("table=")]


def list_snapshots(spark: SparkSession, root: str) -> list[str]:
    return fs.list_dirs(spark, root)
