"""Streaming attribution of clicks to queries, to identify abandoned searches."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from querywake.operators.clicks import attribute_clicks
from querywake.operators.generic.ranking import first_per_group
from querywake.schemas import BOOLEAN, INT, LONG, TIMESTAMP, build_schema
from querywake.sources.layout import TableSpec, partition_by_id_range
from querywake.sources.warehouse import Warehouse
from querywake.streaming.runner import start_job

_QUERY_ID_PARTITIONING = partition_by_id_range("query_id", "id_bucket")

# Queries and clicks share one log so that they can be joined whichever arrives first. Only clicks have a click_id.
EVENTS = TableSpec(
    "stream_search_events",
    build_schema(
        query_id=LONG,
        submitted_at=TIMESTAMP,
        result_count=INT,
        click_id=LONG,
        clicked_at=TIMESTAMP,
    ),
    partitioning=_QUERY_ID_PARTITIONING,
    sort_by=("query_id",),
)


def _get_latest_attribution(changes: DataFrame) -> DataFrame:
    """Return the latest row for each query. Click counts never decrease, so it is the one with the highest count."""
    return first_per_group(changes, ["query_id"], [F.desc("click_count")])


ATTRIBUTED_QUERIES = TableSpec(
    "attributed_queries",
    build_schema(
        query_id=LONG,
        submitted_at=TIMESTAMP,
        click_count=LONG,
        first_click_at=TIMESTAMP,
        is_abandoned=BOOLEAN,
    ),
    keys=("query_id",),
    partitioning=_QUERY_ID_PARTITIONING,
    sort_by=("query_id",),
    combine=_get_latest_attribution,
)


def start(
    queries: DataFrame,
    clicks: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    events = queries.unionByName(clicks, allowMissingColumns=True).select(
        *EVENTS.schema.names
    )
    return start_job(
        "click_attribution",
        events,
        warehouse,
        partial(apply_batch, warehouse),
        interval,
    )


def read_attributed_queries(warehouse: Warehouse) -> DataFrame:
    """Return the current attribution, one row per query."""
    return warehouse.batch_log(ATTRIBUTED_QUERIES).read_combined()


def apply_batch(warehouse: Warehouse, events: DataFrame, batch_id: int) -> None:
    """Append the batch and recompute attribution for the affected queries only. Redelivered rows are deduplicated."""
    event_log = warehouse.batch_log(EVENTS)
    attribution_log = warehouse.batch_log(ATTRIBUTED_QUERIES)
    buckets = event_log.append(events.distinct(), batch_id)
    history = event_log.history_of(batch_id, buckets, "query_id")
    is_click = F.col("click_id").isNotNull()
    queries = first_per_group(
        history.filter(~is_click), ["query_id"], ["submitted_at", "result_count"]
    )
    attribution_log.append(
        attribute_clicks(queries, history.filter(is_click)), batch_id, buckets
    )
    for batch_log in (event_log, attribution_log):
        batch_log.fold(buckets, sparing=batch_id)
