"""Session depth, abandonment and outcome metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querywake.functions.arithmetic import percent, ratio, safe_divide, sum_as_decimal
from querywake.functions.dates import micros_between
from querywake.operators.clicks import (
    deduplicate_clicks,
    with_click_count,
    with_clicked_flag,
)
from querywake.operators.generic.joins import lookup_join

_MICROS_PER_SECOND = 1_000_000


def session_depths(queries: DataFrame) -> DataFrame:
    """Return ``depth`` per session with queries: the maximum position, since positions can have gaps or duplicates."""
    return queries.groupBy("session_id").agg(F.max("query_position").alias("depth"))


def session_stats(
    sessions: DataFrame, queries: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Return query and click counts, depth and first and last query time per session, including empty sessions."""
    queries_with_clicks = with_click_count(queries, clicks, "query_id")
    return _with_query_stats(
        sessions.select("session_id"),
        queries_with_clicks,
        click_count=F.sum("click_count"),
    )


def session_funnel(
    sessions: DataFrame, queries: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Return the session count, abandonment and mean duration, grouped by the number of queries in a session.

    A session is abandoned if it has no clicks. If a group has none abandoned, the count and rate are null, not 0.
    """
    duration_micros = micros_between("first_query_at", "last_query_at")
    avg_duration_secs = ratio(
        sum_as_decimal(duration_micros),
        F.count(duration_micros) * _MICROS_PER_SECOND,
        2,
    )
    abandoned_count = F.sum(F.when(F.col("clicked_queries") == 0, 1))
    return (
        _with_click_outcome(sessions, queries, clicks)
        .groupBy(F.col("query_count").alias("queries_in_session"))
        .agg(
            F.count("*").alias("session_count"),
            abandoned_count.alias("abandoned_sessions"),
            percent(abandoned_count, F.count("*"), 2).alias("abandonment_rate_pct"),
            avg_duration_secs.alias("avg_session_duration_secs"),
        )
        .orderBy("queries_in_session")
    )


def session_outcomes_by_source(
    sessions: DataFrame, queries: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Return session counts, queries per session and click success rate for each traffic source and platform.

    Both ratios cover only sessions with at least one query, and are null if there are none.
    """
    searching_count = F.count_if(F.col("query_count") > 0)
    successful_count = F.count_if(F.col("clicked_queries") > 0)
    return (
        _with_click_outcome(sessions, queries, clicks)
        .groupBy("session_source", "platform")
        .agg(
            F.count("*").alias("session_count"),
            searching_count.alias("searching_sessions"),
            successful_count.alias("successful_sessions"),
            safe_divide(F.sum("query_count"), searching_count).alias(
                "queries_per_session"
            ),
            safe_divide(successful_count, searching_count).alias("success_rate"),
        )
    )


def flag_last_clicks(clicks: DataFrame, queries: DataFrame) -> DataFrame:
    """Deduplicate clicks and add the query's ``session_id`` and an ``is_last_click`` flag.

    The flag is true for every click on the session's final query. Both columns are null for a click
    with no matching query.
    """
    query_positions = queries.select("query_id", "session_id", "query_position")
    enriched_clicks = lookup_join(
        deduplicate_clicks(clicks), query_positions, "query_id", "left"
    )
    return (
        lookup_join(enriched_clicks, session_depths(queries), "session_id", "left")
        .withColumn("is_last_click", F.col("query_position") == F.col("depth"))
        .drop("query_position", "depth")
    )


def _with_click_outcome(
    sessions: DataFrame, queries: DataFrame, clicks: DataFrame
) -> DataFrame:
    return _with_query_stats(
        sessions,
        with_clicked_flag(queries, clicks, "query_id"),
        clicked_queries=F.count_if("clicked"),
    )


def _with_query_stats(
    sessions: DataFrame, queries: DataFrame, **count_exprs: Column
) -> DataFrame:
    """Add query statistics to each session. Queries are pre-aggregated so that the join is one-to-one."""
    query_stats = queries.groupBy("session_id").agg(
        F.count("*").alias("query_count"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max("query_position").alias("max_depth"),
        F.min("submitted_at").alias("first_query_at"),
        F.max("submitted_at").alias("last_query_at"),
    )
    return sessions.join(query_stats, "session_id", "left").fillna(
        0, ["query_count", *count_exprs]
    )
