"""Raw data cleaning, enrichment and quality checks, plus warehouse health monitoring."""

from pyspark.sql import DataFrame, SparkSession

from querywake.catalog.defaults import create_warehouse
from querywake.operators import arrivals, feed, quality, sessions, statements, terms
from querywake.plans import cleaning, statistics
from querywake.sources.inputs import read_tables


def normalize_queries(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct feed event with its normalized query text."""
    events_df = (
        read_tables(spark, source)
        .query_feed.select("event_id", "query_text")
        .distinct()
    )
    return feed.normalize_queries(events_df)


def sequence_queries(spark: SparkSession, source: str) -> DataFrame:
    """Number the feed's queries within each session and link each to the previous query."""
    queries_df = feed.placeable_queries(read_tables(spark, source).query_feed)
    return feed.sequence_queries(
        queries_df.select("query_id", "session_id", "submitted_at")
    )


def link_reformulations(spark: SparkSession, source: str) -> DataFrame:
    """Identify feed queries that reformulate the previous search."""
    return feed.link_reformulations(
        feed.placeable_queries(read_tables(spark, source).query_feed)
    )


def flag_last_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Flag clicks made on the final search of their session."""
    tables = read_tables(spark, source)
    flagged_df = sessions.flag_last_clicks(tables.click_events, tables.queries)
    return flagged_df.select("click_id", "query_id", "session_id", "is_last_click")


def clean_query_feed(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the latest valid event per query, quarantine the rest, and return each event's status."""
    status_df = cleaning.clean_query_feed(
        read_tables(spark, source), create_warehouse(spark, output)
    )
    return status_df.select("event_id", "query_id", "status", *feed.NUMBER_COLUMNS)


def clean_sessions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish valid sessions, quarantine the rest, and return each session's status."""
    status_df = cleaning.clean_sessions(
        read_tables(spark, source), create_warehouse(spark, output)
    )
    return status_df.select(
        "session_id", "user_id", "platform", "session_source", "status"
    )


def clean_click_events(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish deduplicated valid clicks, quarantine the rest, and return each click's occurrence count and status."""
    status_df = cleaning.clean_click_events(
        read_tables(spark, source), create_warehouse(spark, output)
    )
    return status_df.select("click_id", "copies", "status")


def column_tests(spark: SparkSession, source: str) -> DataFrame:
    """Report violations of the log's not-null, uniqueness, accepted-value and length constraints."""
    return quality.run_column_tests(read_tables(spark, source))


def foreign_key_tests(spark: SparkSession, source: str) -> DataFrame:
    """Report violations of the eight foreign keys between the log tables."""
    return quality.run_foreign_key_tests(read_tables(spark, source))


def arrival_delays(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the count and lag of late-arriving records per day."""
    return arrivals.arrival_delays(read_tables(spark, source))


def profile_log_columns(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write column statistics for the four large log tables: nulls, distinct values, skew and text length."""
    return statistics.refresh_statistics(
        read_tables(spark, source), create_warehouse(spark, output)
    )


def term_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each tracked term's popularity score from its daily interest series."""
    tables = read_tables(spark, source)
    return terms.term_scores(tables.tracked_terms, tables.term_interest)


def weighted_term_pool(spark: SparkSession, source: str) -> DataFrame:
    """Build a weighted pool of tracked terms by repeating each according to its popularity score."""
    return terms.expand_by_score(term_scores(spark, source))


def slowest_statements(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten warehouse statements by execution time."""
    return statements.slowest_statements(read_tables(spark, source).statement_stats)
