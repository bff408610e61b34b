"""A live leaderboard of each day's most searched query texts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from querywake.functions.dates import utc_date
from querywake.operators.generic.joins import lookup_join
from querywake.operators.generic.ranking import top_per_group
from querywake.schemas import DATE, INT, LONG, STRING, build_schema
from querywake.sources.layout import (
    TableSpec,
    partition_by_date,
    partition_by_date_month,
)
from querywake.sources.warehouse import Warehouse
from querywake.streaming.runner import start_job

LEADERBOARD_SIZE = 10

_GROUP_KEYS = ["query_date", "query_text_normalized"]


def _sum_search_volume(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_GROUP_KEYS).agg(
        F.sum("search_volume").alias("search_volume")
    )


# Counts are kept for every query text, since a low-ranked one may still reach the day's top ten later.
TEXT_COUNTS = TableSpec(
    "stream_text_counts",
    build_schema(query_date=DATE, query_text_normalized=STRING, search_volume=LONG),
    partitioning=partition_by_date("query_date"),
    combine=_sum_search_volume,
)

LEADERBOARD = TableSpec(
    "daily_leaderboard",
    build_schema(
        query_date=DATE, place=INT, query_text_normalized=STRING, search_volume=LONG
    ),
    keys=("query_date", "place"),
    partitioning=partition_by_date_month("query_date", "query_month"),
    sort_by=("query_date", "place"),
)


def start(
    queries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    return start_job(
        "top_queries", queries, warehouse, partial(apply_batch, warehouse), interval
    )


def apply_batch(warehouse: Warehouse, queries: DataFrame, batch_id: int) -> None:
    """Append the batch's counts and rank its texts against each date's current top N. No other text can move up."""
    count_log = warehouse.batch_log(TEXT_COUNTS)
    leaderboard = warehouse.table(LEADERBOARD)
    searches = queries.withColumns(
        {"query_date": utc_date("submitted_at"), "search_volume": F.lit(1)}
    )
    date_partitions = count_log.append(
        _sum_search_volume(searches), batch_id, count_log.partitions_for(searches)
    )

    updated_totals = _sum_search_volume(
        lookup_join(
            count_log.read(date_partitions),
            count_log.read_batch(batch_id, date_partitions),
            _GROUP_KEYS,
            "left_semi",
        )
    )
    dates = [date.fromisoformat(day) for day in date_partitions]
    current_top_n = (
        leaderboard.read({day.replace(day=1) for day in dates})
        .filter(F.col("query_date").isin(dates))
        .drop("place")
    )
    candidates = (
        updated_totals.unionByName(current_top_n)
        .groupBy(*_GROUP_KEYS)
        .agg(F.max("search_volume").alias("search_volume"))
    )
    leaderboard.upsert(
        top_per_group(
            candidates,
            ["query_date"],
            [F.desc("search_volume"), "query_text_normalized"],
            LEADERBOARD_SIZE,
        )
    )
    count_log.fold(date_partitions, sparing=batch_id)
