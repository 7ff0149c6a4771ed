"""Shared stream runner: a file source with an explicit schema and an exactly-once sink.

State is stored in saved tables instead of Spark's state store. These jobs accept arbitrarily late
data, so a watermark cannot bound the state. Table-backed state uses no executor memory and can be
queried at any time.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stowline.sources.tables import Table
from stowline.storage.locations import Location
from stowline.storage.saved_tables import SavedTables
from stowline.storage.workspace import scratch_scope

BatchHandler = Callable[[SavedTables, DataFrame], None]


def start_stream(
    spark: SparkSession,
    table: Table,
    source: str,
    path: str,
    handle: BatchHandler,
    *,
    every: str | None = None,
    files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Stream the table's Parquet files from ``source`` and pass each micro-batch to ``handle``.

    ``handle`` updates the saved tables at ``path``. Its changes are committed atomically with the
    batch ID, so committed batches that Spark replays after a restart are skipped. ``every`` sets
    the trigger interval, such as ``"1 minute"``; by default the stream processes all available
    files and stops.
    """

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        saved = SavedTables(batch_df.sparkSession, path)
        if batch_id > saved.notes.get("last_batch", -1):
            handle(saved, _repartition_batch(batch_df, table))
            saved.commit(last_batch=batch_id)

    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = reader.parquet(_to_glob_pattern(spark, source)).writeStream.foreachBatch(
        process_batch
    )
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{path}/_checkpoint")
        .start()
    )


def _to_glob_pattern(spark: SparkSession, source: str) -> str:
    """Convert a single-file path to a glob, since the file source only accepts directories and glob patterns."""
    folder, separator, filename = str(source).rpartition("/")
    return (
        f"{folder}{separator}{{{filename}}}"
        if Location(spark, source).is_file()
        else str(source)
    )


def _repartition_batch(batch_df: DataFrame, table: Table) -> DataFrame:
    """Repartition small batches so that parsing parallelism is not limited by the number of input files."""
    parallelism = batch_df.sparkSession.sparkContext.defaultParallelism
    return (
        batch_df.repartition(parallelism, *table.key)
        if batch_df.rdd.getNumPartitions() < parallelism
        else batch_df
    )
