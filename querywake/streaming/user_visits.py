"""Incremental sessionization of a stream of queries into user visits.

A new query can extend a visit, and a late one can merge two. Visits are therefore stored as a changelog: each batch
retracts the visits that it supersedes and inserts their replacements. Retracted visits are dropped as batches are
merged, :func:`read_visits` nets out the remaining changes, and compacting the table leaves exactly one row per visit.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from querywake.functions.dates import utc_date
from querywake.operators.generic.joins import lookup_join
from querywake.operators.visits import VISIT_GAP, build_activity_spans, merge_spans
from querywake.schemas import INT, LONG, TIMESTAMP, build_schema
from querywake.sources.layout import TableSpec, partition_by_timestamp_day
from querywake.sources.scratch import temporary_table
from querywake.sources.warehouse import Warehouse
from querywake.streaming.runner import start_job

_VISIT_SCHEMA = build_schema(
    user_id=LONG,
    visit_start=TIMESTAMP,
    visit_end=TIMESTAMP,
    query_count=LONG,
    zero_result_queries=LONG,
)


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    """Sum the changes for each visit, dropping visits whose insertions and retractions cancel out."""
    totals = changes.groupBy(*_VISIT_SCHEMA.names).agg(
        F.sum("change").cast("int").alias("change")
    )
    return totals.filter(F.col("change") != 0)


# ``change`` is 1 for an insertion and -1 for a retraction. Partitioning by end date keeps open visits in the
# most recent partitions, no matter how long ago they started.
VISIT_CHANGES = TableSpec(
    "user_visit_changes",
    StructType([*_VISIT_SCHEMA, *build_schema(change=INT)]),
    partitioning=partition_by_timestamp_day("visit_end", "end_date"),
    sort_by=("user_id",),
    combine=_compute_net_changes,
)


def start(
    queries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    return start_job(
        "user_visits", queries, warehouse, partial(apply_batch, warehouse), interval
    )


def read_visits(warehouse: Warehouse) -> DataFrame:
    """Return the current state of all visits, including those that may still be open."""
    return _compute_net_changes(warehouse.batch_log(VISIT_CHANGES).read()).drop(
        "change"
    )


def apply_batch(warehouse: Warehouse, queries: DataFrame, batch_id: int) -> None:
    """Merge the batch's activity spans with the existing visits that they could affect, and append the net changes.

    Output from a previous attempt at this batch is ignored and overwritten, so retries do not double count.
    """
    changelog = warehouse.batch_log(VISIT_CHANGES)
    changelog.recover()
    with temporary_table(build_activity_spans(queries)) as spans:
        lookback_start = F.min("visit_start") - VISIT_GAP
        (min_date,) = spans.agg(utc_date(lookback_start)).first()
        date_partitions = [
            day for day in changelog.partitions() if min_date and day >= str(min_date)
        ]
        recent_changes = changelog.read_without(batch_id, date_partitions)
        lookback_by_user = spans.groupBy("user_id").agg(lookback_start.alias("reach"))
        existing_visits = _compute_net_changes(
            lookup_join(recent_changes, lookback_by_user, "user_id").filter(
                F.col("visit_end") >= F.col("reach")
            )
        ).drop("change")

        merged_visits = merge_spans(spans.unionByName(existing_visits))
        changes = merged_visits.withColumn("change", F.lit(1)).unionByName(
            existing_visits.withColumn("change", F.lit(-1))
        )
        changelog.append(_compute_net_changes(changes), batch_id, date_partitions)
    changelog.fold(date_partitions, sparing=batch_id)
