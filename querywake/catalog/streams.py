"""Streaming jobs, run by replaying the stored log in arrival order with a restart between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from querywake.catalog.defaults import create_warehouse
from querywake.operators.generic.shapes import cast_to_simple_types
from querywake.plans.specs import DAILY_SUMMARY
from querywake.sources.inputs import read_tables
from querywake.streaming import (
    click_attribution,
    daily_summary,
    feed_ingest,
    top_queries,
    user_visits,
    zero_result_monitor,
)
from querywake.streaming.replay import replay


def stream_feed_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the raw feed into a table that holds the latest version of each query."""
    warehouse = create_warehouse(spark, output)
    replay(
        feed_ingest.start,
        {"query_feed": read_tables(spark, source).query_feed},
        warehouse,
    )
    warehouse.batch_log(feed_ingest.LATEST_QUERIES).compact()
    return feed_ingest.read_latest_queries(warehouse).select(
        "query_id",
        "event_id",
        "session_id",
        "user_id",
        "query_text",
        "submitted_at",
        "received_at",
        "versions",
    )


def stream_daily_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the queries into the daily mart, updating days that receive late-arriving rows."""
    tables = read_tables(spark, source)
    warehouse = create_warehouse(spark, output)
    start_stream = partial(
        daily_summary.start, log=tables.replacing(queries=tables.queries.limit(0))
    )
    replay(start_stream, {"queries": tables.queries}, warehouse)
    return cast_to_simple_types(warehouse.table(DAILY_SUMMARY).read()).select(
        "summary_date",
        "total_queries",
        "unique_users",
        "unique_sessions",
        "zero_result_queries",
        "total_clicks",
        "p95_response_time_ms",
    )


def stream_zero_result_monitor(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the query stream's zero-result rate over one-hour sliding windows."""
    warehouse = create_warehouse(spark, output)
    replay(
        zero_result_monitor.start,
        {"queries": read_tables(spark, source).queries},
        warehouse,
    )
    return warehouse.table(zero_result_monitor.WINDOWS).read()


def stream_click_attribution(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Join the click stream to the query stream and flag abandoned searches."""
    tables = read_tables(spark, source)
    warehouse = create_warehouse(spark, output)
    replay(
        click_attribution.start,
        {"queries": tables.queries, "click_events": tables.click_events},
        warehouse,
    )
    warehouse.batch_log(click_attribution.ATTRIBUTED_QUERIES).compact()
    return click_attribution.read_attributed_queries(warehouse)


def stream_user_visits(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Sessionize each user's query stream into visits, splitting on inactivity gaps."""
    warehouse = create_warehouse(spark, output)
    replay(
        user_visits.start, {"queries": read_tables(spark, source).queries}, warehouse
    )
    return user_visits.read_visits(warehouse)


def stream_top_queries(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the queries into a daily leaderboard of the top ten query texts by search volume."""
    warehouse = create_warehouse(spark, output)
    replay(
        top_queries.start, {"queries": read_tables(spark, source).queries}, warehouse
    )
    return warehouse.table(top_queries.LEADERBOARD).read()
