"""A current-values table keyed by statistical cell, updated by upserts.

Each upsert writes its reduced rows as one batch folder
(``<path>/batches/<batch id>``); rewriting a batch id replaces that batch, so
replaying a batch after a failure neither loses nor doubles cells. Reading
reduces the finished batches by the revision order (latest update, present
value, larger value); a batch whose write broke off is left out until it is
written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calibra.operators.revisions import cell_keys, latest_values, merge_current
from calibra.sources import fs


class CurrentValues:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _batch_path(self, batch_id: int | str) -> str:
        return f"{self.path}/batches/{int(batch_id):012d}"

    def batches(self) -> list[str]:
        """Finished batches, in order of their ids."""
        found = fs.list_dirs(self.spark, f"{self.path}/batches")
        return [b for b in found if fs.exists(self.spark, f"{self.path}/batches/{b}/_SUCCESS")]

    def upsert(self, rows: DataFrame, batch_id: int | str) -> None:
        """Merge observation rows (raw ``OBS_VALUE`` or typed ``v``) into the table."""
        reduced = latest_values(rows, cell_keys(rows))
        reduced.write.mode("overwrite").parquet(self._batch_path(batch_id))

    def read(self) -> DataFrame:
        """One row per cell: the surviving value, update time and total versions."""
        paths = [self._batch_path(b) for b in self.batches()]
        if not paths:
            raise FileNotFoundError(f"no current-values table at {self.path}")
        rows = self.spark.read.option("mergeSchema", True).parquet(*paths)
        return rows if len(paths) == 1 else merge_current(rows, cell_keys(rows))
