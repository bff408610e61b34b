"""Incremental updates to the daily summary mart from a stream of queries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from querywake.plans import specs
from querywake.plans.incremental import recompute_summary_dates
from querywake.sources.inputs import Tables
from querywake.sources.warehouse import Warehouse
from querywake.streaming.runner import start_job


def start(
    queries: DataFrame, warehouse: Warehouse, log: Tables, interval: str | None = None
) -> StreamingQuery:
    """Summarize ``queries``, using the users, sessions and clicks available in ``log`` when each batch arrives.

    Clicks that arrive after their query are picked up by the nightly or the incremental job.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_batch(warehouse, log.reopened(), batch_df, batch_id)

    return start_job("daily_summary", queries, warehouse, process_batch, interval)


def apply_batch(
    warehouse: Warehouse, log: Tables, queries: DataFrame, batch_id: int
) -> None:
    """Append the batch, then recompute the full summary for each date that it contains.

    Each date also includes its searches from ``log``. A search present in both ``log`` and the stream is counted once.
    """
    streamed_query_log = warehouse.batch_log(specs.STREAMED_QUERIES)
    date_partitions = streamed_query_log.append(queries, batch_id)
    recompute_summary_dates(
        log, warehouse, [date.fromisoformat(day) for day in date_partitions]
    )
    streamed_query_log.fold(date_partitions, sparing=batch_id)
