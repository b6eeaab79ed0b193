"""Union of the landed input-output shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calibra.session import fresh_dir
from calibra.sources.shards import write_united
from calibra.sources.tables import load

FLOW_SCHEMA = ("c_orig string, ind_ava string, c_dest string, ind_use string, OBS_VALUE double, "
               "TIME_PERIOD string")
SHARDS = (1, 2, 3)


def union_shards(spark: SparkSession, data_dir: str, allow_partial: bool = False,
                 out_dir: str | None = None) -> DataFrame:
    """Unite shards 1 to 3 of ``io_flows`` and write the result partitioned by year."""
    out = out_dir or f"{fresh_dir(spark, 'io_flows_united')}/table"
    write_united(load(spark, data_dir, "io_flows"), out, SHARDS, "TIME_PERIOD", allow_partial=allow_partial)
    return spark.read.schema(FLOW_SCHEMA).parquet(out).select(
        "TIME_PERIOD", "c_orig", "ind_ava", "c_dest", "ind_use", "OBS_VALUE")


UNION_SHARDS_SQL = """
SELECT TIME_PERIOD, c_orig, ind_ava, c_dest, ind_use, OBS_VALUE FROM io_flows WHERE shard IN (1, 2, 3)
"""
