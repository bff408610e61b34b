"""Streaming ingestion of the collector's feed into a table with the latest version of each query."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from querywake.operators.cleaning import (
    validate_required_columns,
    filter_rejected_rows,
    filter_valid_rows,
)
from querywake.operators.feed import query_versions
from querywake.operators.generic.ranking import first_per_group
from querywake.schemas import LONG, QUERY_FEED, build_schema
from querywake.sources.layout import TableSpec, partition_by_id_range
from querywake.sources.warehouse import Warehouse
from querywake.streaming.runner import start_job

_QUERY_ID_PARTITIONING = partition_by_id_range("query_id", "id_bucket")

# All events are retained so that redeliveries can be deduplicated no matter how late they arrive.
EVENTS = TableSpec(
    "stream_feed_events",
    QUERY_FEED,
    partitioning=_QUERY_ID_PARTITIONING,
    sort_by=("query_id",),
)


def _get_latest_state(changes: DataFrame) -> DataFrame:
    """Return the latest row for each query. Version counts never decrease, so it is the one with the highest count."""
    return first_per_group(changes, ["query_id"], [F.desc("versions")])


LATEST_QUERIES = TableSpec(
    "latest_queries",
    StructType([*QUERY_FEED, *build_schema(versions=LONG)]),
    keys=("query_id",),
    partitioning=_QUERY_ID_PARTITIONING,
    sort_by=("query_id",),
    combine=_get_latest_state,
)


def start(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    return start_job(
        "feed_ingest", feed, warehouse, partial(apply_batch, warehouse), interval
    )


def read_latest_queries(warehouse: Warehouse) -> DataFrame:
    """Return the latest version of each query."""
    return warehouse.batch_log(LATEST_QUERIES).read_combined()


def apply_batch(warehouse: Warehouse, feed: DataFrame, batch_id: int) -> None:
    """Append the batch's valid events and recompute the latest version of the affected queries."""
    validated_df = validate_required_columns(feed, "query_id")
    warehouse.quarantine(
        LATEST_QUERIES.name, filter_rejected_rows(validated_df), batch_id
    )
    event_log = warehouse.batch_log(EVENTS)
    latest_query_log = warehouse.batch_log(LATEST_QUERIES)
    buckets = event_log.append(filter_valid_rows(validated_df).distinct(), batch_id)
    latest_query_log.append(
        query_versions(event_log.history_of(batch_id, buckets, "query_id")),
        batch_id,
        buckets,
    )
    for batch_log in (event_log, latest_query_log):
        batch_log.fold(buckets, sparing=batch_id)
