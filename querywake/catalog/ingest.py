"""Warehouse ingestion, storage layout and export jobs."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querywake.catalog.defaults import (
    SECOND_BATCH_AT,
    resolve_output_dir,
    create_warehouse,
)
from querywake.functions.dates import timestamp_literal
from querywake.plans import buckets, extracts, feed, load, specs, terms
from querywake.sources.inputs import read_tables


def load_search_log(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reload the five log tables, enforcing schemas and foreign keys, and count loaded and rejected rows."""
    return load.load_log(read_tables(spark, source), create_warehouse(spark, output))


def table_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count of each of the five log tables."""
    return load.log_row_counts(read_tables(spark, source))


def ingest_top_terms(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Normalize, deduplicate, key and write the top terms from an external service."""
    return terms.ingest_top_terms(
        read_tables(spark, source).top_terms, create_warehouse(spark, output)
    )


def append_feed_by_month(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    second_batch_at: datetime = SECOND_BATCH_AT,
) -> DataFrame:
    """Archive the raw feed in two batches, retry the second, and summarize the archive by month."""
    events_df = read_tables(spark, source).query_feed
    warehouse = create_warehouse(spark, output)
    in_first_batch = F.col("received_at") < timestamp_literal(second_batch_at)
    batches = {
        1: events_df.filter(in_first_batch),
        2: events_df.filter(~in_first_batch),
    }
    for batch_id in (1, 2, 2):
        feed.append_feed(batches[batch_id], warehouse, batch_id)
    return feed.archive_by_month(warehouse)


def upsert_feed_into_queries(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Seed the queries table, upsert the feed's new and corrected queries, and return each row's merge action."""
    tables = read_tables(spark, source)
    warehouse = create_warehouse(spark, output)
    queries_table = warehouse.table(specs.QUERIES)
    queries_table.create_if_absent(tables.queries)
    merge_actions_df = feed.merge_feed(tables.query_feed, warehouse, batch_id=1)
    return (
        queries_table.read()
        .select(
            "query_id",
            "session_id",
            "user_id",
            "submitted_at",
            "result_count",
            "response_time_ms",
        )
        .join(merge_actions_df, "query_id", "left")
        .fillna("kept", ["merge_action"])
    )


def merge_feed_deliveries(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed in three batches, replay the first, and return each query with the event that took precedence."""
    tables = read_tables(spark, source)
    warehouse = create_warehouse(spark, output)
    queries_table = warehouse.table(specs.QUERIES)
    queries_table.create_if_absent(tables.queries)
    for batch_id in (0, 1, 2, 0):
        feed.merge_feed(
            tables.query_feed.filter(F.pmod("event_id", F.lit(3)) == batch_id),
            warehouse,
            batch_id,
        )
    return (
        queries_table.read()
        .select(
            "query_id",
            "session_id",
            "user_id",
            "submitted_at",
            "result_count",
            "response_time_ms",
        )
        .join(
            feed.read_winners(warehouse).select("query_id", "event_id"),
            "query_id",
            "left",
        )
    )


def compact_raw_events(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Archive the raw feed with one batch per arrival date, compact small files, and summarize each month."""
    warehouse = create_warehouse(spark, output)
    feed.archive_history(read_tables(spark, source).query_feed, warehouse)
    return feed.compact_archive(warehouse)


def write_queries_by_day(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the queries partitioned by day and clustered by query text, and summarize each partition."""
    warehouse = create_warehouse(spark, output)
    extracts.write_queries_by_day(read_tables(spark, source).queries, warehouse)
    return extracts.describe_query_partitions(warehouse)


def bucket_search_log(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the log to a catalog database, bucketed by ID to reduce shuffles in reports, and return row counts."""
    database = f"search_log_{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {output}').hex}"
    return load.log_row_counts(
        buckets.write_bucketed_log(
            read_tables(spark, source), create_warehouse(spark, output), database
        )
    )


def ctr_extract(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a narrow, time-ordered extract of the searches that returned results."""
    return extracts.store_ctr_extract(
        read_tables(spark, source).queries, create_warehouse(spark, output)
    )


def zero_result_extract(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write an extract of zero-result searches for monitoring."""
    return extracts.store_zero_result_extract(
        read_tables(spark, source).queries, create_warehouse(spark, output)
    )


def queries_csv_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the query log to CSV and read it back losslessly."""
    return extracts.export_queries_csv(
        read_tables(spark, source).queries, resolve_output_dir(spark, output)
    )
