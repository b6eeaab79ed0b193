"""Landed shards of the input-output flows and their union."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from calibra.session import fresh_dir
from calibra.sources import fs


class PartialUnionError(RuntimeError):
    """Raised when a shard is empty and a partial union was not allowed."""


def write_united(rows: DataFrame, path: str, expected: Sequence[int], partition: str,
                 column: str = "shard", allow_partial: bool = False) -> None:
    """Write the rows of all expected shards as one table, without the shard column, in one pass.

    The rows of each shard are counted while they are written. The table appears at ``path``
    only if no row is of another shard and, unless ``allow_partial``, every shard has rows;
    it is discarded otherwise.
    """
    spark = rows.sparkSession
    if fs.exists(spark, path):
        raise FileExistsError(path)
    seen = Observation()
    counts = [F.count_if(F.col(column) == k).alias(f"rows_{k}") for k in expected]
    other = F.count_if(~F.coalesce(F.col(column).isin(list(expected)), F.lit(False))).alias("other")
    counted = rows.observe(seen, other, *counts).drop(column)
    fresh = fresh_dir(spark, "united_shards")
    counted.hint("rebalance", partition).write.partitionBy(partition).parquet(fresh)
    # Spark may skip the counting of a table without rows, which then has no partition
    found = seen.get if fs.list_dirs(spark, fresh) else {}
    empty = [k for k in expected if not found.get(f"rows_{k}")]
    if found.get("other") or len(empty) == len(expected) or (empty and not allow_partial):
        fs.discard(spark, fresh)
        raise PartialUnionError(f"shards without rows: {empty}; rows of other shards: {found.get('other', 0)}")
    fs.rename(spark, fresh, path)


def union_shards(shards: Mapping[int, DataFrame], allow_partial: bool = False) -> DataFrame:
    """UNION ALL of the shards, columns matched by name, repeats kept.

    An empty shard makes the union fail unless ``allow_partial`` is set, in
    which case the shards with rows are united. Emptiness is a ``limit 1``
    probe per shard.
    """
    present, empty = [], []
    for key in sorted(shards):
        (empty if shards[key].isEmpty() else present).append(key)
    if empty and not allow_partial:
        raise PartialUnionError(f"shards without rows: {empty}; pass allow_partial=True to unite the rest")
    if not present:
        raise PartialUnionError("no shard has rows")
    out = shards[present[0]]
    for key in present[1:]:
        out = out.unionByName(shards[key])
    return out
