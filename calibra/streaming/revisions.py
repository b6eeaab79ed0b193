"""Keep a current-values table up to date while observation files arrive.

The file stream's checkpoint records which files each micro-batch read. Every
micro-batch is reduced to one row per cell and written as batch folder
``<table>/batches/<batch id>``; a batch replayed after a restart rewrites the
same folder from the same files, so no cell is lost or doubled. Readers
reduce all batches with the revision order, so a revision that arrives after
a newer one for its cell never replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from calibra.codes import CELL_COLUMNS
from calibra.sources.current import CurrentValues

STREAM_COLUMNS = ("snapshot", "dataset", "REF_AREA", "FREQ") + tuple(
    c for c in CELL_COLUMNS if c not in ("dataset", "REF_AREA", "FREQ")) + ("v", "last_update")


def start_current_values_stream(spark: SparkSession, source: str, table_path: str,
                                checkpoint_location: str, schema: StructType,
                                snapshot: str | None = None, max_files_per_trigger: int | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Start the stream from Parquet files under ``source`` (a folder or glob).

    ``available_now`` processes what has arrived and stops; otherwise the
    query keeps running with the default trigger.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)
    if snapshot is not None:
        rows = rows.where(F.col("snapshot") == snapshot)
    table = CurrentValues(spark, table_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    writer = rows.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current_values(spark: SparkSession, table_path: str, snapshot: str | None = None) -> DataFrame:
    """The table's view: one row per cell with its surviving value and update time."""
    view = CurrentValues(spark, table_path).read()
    if snapshot is not None:
        view = view.where(F.col("snapshot") == snapshot)
    return view.select(*STREAM_COLUMNS)
