"""Shared helpers for streaming jobs: reading an inbox folder and starting a checkpointed query."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from querywake.schemas import INPUT_SCHEMAS
from querywake.sources.filesystem import FileSystem, join_path
from querywake.sources.warehouse import Warehouse

# A backlog is processed in micro-batches of about this size rather than all at once.
MAX_BATCH_BYTES = 64 * 1024**3


def get_inbox_folder(warehouse: Warehouse, table_name: str) -> str:
    """Return the landing folder for a table's new files. Producers must deliver complete, uniquely named files."""
    return join_path(warehouse.root, "inbox", table_name)


def read_inbox_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the declared schema of ``table_name``."""
    # The folder may not exist yet if the job starts before the first file arrives.
    FileSystem(spark).make_folder(folder)
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(folder)


def start_job(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    apply_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each batch's new or updated rows to ``apply_batch``, resuming from its checkpoint.

    With an ``interval`` such as ``"1 minute"`` it runs indefinitely; otherwise it processes available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(apply_batch)
        .option("checkpointLocation", warehouse.progress_path(name))
        .trigger(**trigger)
        .start()
    )
