"""The zero-result rate over a one-hour sliding window, updated as searches arrive.

There are only 96 windows per day, so Spark's built-in state store can keep all of them open for late data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from querywake.operators.zero_results import zero_result_windows
from querywake.schemas import DOUBLE, LONG, TIMESTAMP, build_schema
from querywake.session import copy_to_new_session
from querywake.sources.layout import TableSpec, partition_by_timestamp_month
from querywake.sources.warehouse import Warehouse
from querywake.streaming.runner import start_job

# Each state partition is checkpointed after every batch. Windows are few and pre-aggregated, so a few partitions suffice.
STATE_PARTITIONS = 4

WINDOWS = TableSpec(
    "zero_result_windows",
    build_schema(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        total_queries=LONG,
        zero_result_queries=LONG,
        zero_result_rate=DOUBLE,
    ),
    keys=("window_start",),
    partitioning=partition_by_timestamp_month("window_start", "window_month"),
    sort_by=("window_start",),
)


def start(
    queries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts the windows updated by each batch."""

    def upsert_windows(updated_windows: DataFrame, batch_id: int) -> None:
        warehouse.table(WINDOWS).upsert(updated_windows)

    # The number of state partitions comes from the session config, so use a separate session to not affect other jobs.
    isolated_queries = copy_to_new_session(
        queries, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    )
    return start_job(
        "zero_result_monitor",
        zero_result_windows(isolated_queries),
        warehouse,
        upsert_windows,
        interval,
    )
