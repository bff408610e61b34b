"""The seven datasets behind the dashboard.

They differ from the corresponding reports: percentages are rounded to one decimal, and click rates count
clicks rather than clicked searches, so they can exceed 100.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querywake.functions.arithmetic import percent
from querywake.functions.outcomes import (
    DASHBOARD_DWELL_LABELS,
    has_zero_results,
    has_results,
)
from querywake.operators.clicks import (
    clicks_per_dwell_bucket,
    with_click_count,
    with_clicked_flag,
)
from querywake.operators.generic.joins import lookup_join
from querywake.operators.periods import filter_last_n_days
from querywake.operators.positions import position_bias
from querywake.operators.sessions import session_depths
from querywake.operators.volume import daily_volume


def leaderboard_sort_order() -> list[Column]:
    """Return the sort order: search count descending, with ties broken by query text and category."""
    return [
        F.desc("searches"),
        F.asc("query_text_normalized"),
        F.asc_nulls_last("query_category"),
    ]


def top_queries(queries: DataFrame, clicks: DataFrame, k: int = 10) -> DataFrame:
    """Return the all-time top ``k`` (query text, category) pairs by search count, with clicks per 100 searches.

    The top ``k`` pairs are computed first and broadcast, so only their searches are joined with the clicks.
    """
    group_keys = ["query_text_normalized", "query_category"]
    top_pairs = (
        queries.groupBy(*group_keys)
        .agg(F.count("*").alias("searches"))
        .orderBy(*leaderboard_sort_order())
        .limit(k)
    )
    top_searches = lookup_join(
        queries.select("query_id", *group_keys), F.broadcast(top_pairs), group_keys
    )
    return (
        with_click_count(top_searches, clicks, "query_id")
        .groupBy(*group_keys, "searches")
        .agg(percent(F.sum("click_count"), "searches", 1).alias("ctr_pct"))
        .select("query_text_normalized", "searches", "ctr_pct", "query_category")
        .orderBy(*leaderboard_sort_order())
        .limit(k)
    )


def daily_search_metrics(
    queries: DataFrame, as_of: datetime, days: int = 30, until: datetime | None = None
) -> DataFrame:
    """Return daily search volume and zero-result percentage for the last ``days`` days, oldest first."""
    return (
        daily_volume(filter_last_n_days(queries, as_of, days, until))
        .select(
            F.col("query_date").alias("day"),
            F.col("total_queries").alias("queries"),
            percent("zero_result_queries", "total_queries", 1).alias("zero_pct"),
        )
        .orderBy("day")
    )


def ctr_by_position(results: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return impressions, clicks and clicks per 100 impressions for each result position, ascending."""
    return position_bias(results, clicks).select(
        F.col("result_position").alias("position"),
        F.col("times_shown").alias("shown"),
        F.col("total_clicks").alias("clicks"),
        percent("total_clicks", "times_shown", 1).alias("ctr_pct"),
    )


def dwell_time_histogram(clicks: DataFrame) -> DataFrame:
    """Count clicks per dwell bucket, ordered from the no-return bucket to the longest dwell times."""
    buckets = clicks_per_dwell_bucket(clicks, DASHBOARD_DWELL_LABELS)
    return buckets.orderBy("bucket_no").select(F.col("label").alias("bucket"), "clicks")


def session_depth_histogram(queries: DataFrame) -> DataFrame:
    """Count sessions per search depth, in ascending order of depth. Sessions without searches are excluded."""
    return (
        session_depths(queries)
        .groupBy("depth")
        .agg(F.count("*").alias("sessions"))
        .orderBy("depth")
    )


def searches_by_device(queries: DataFrame, users: DataFrame) -> DataFrame:
    """Count searches by the user's device type, highest volume first."""
    return (
        queries.groupBy("user_id")
        .agg(F.count("*").alias("queries"))
        .join(users, "user_id")
        .groupBy("device_type")
        .agg(F.sum("queries").alias("queries"))
        .orderBy(F.desc("queries"), F.asc_nulls_last("device_type"))
    )


def headline_kpis(
    queries: DataFrame, clicks: DataFrame, per_query: bool = False
) -> DataFrame:
    """Return one row with the four headline KPIs: search volume, CTR, zero-result rate and abandonment rate.

    By default each search is weighted by its click count (minimum 1), so the total can exceed the number
    of searches. With ``per_query`` every search counts once. Abandonment only considers searches with results.
    """
    if per_query:
        query_clicks = with_clicked_flag(queries, clicks, "query_id").withColumn(
            "click_count", F.col("clicked").cast("long")
        )
    else:
        query_clicks = with_click_count(queries, clicks, "query_id")

    def weighted_count_if(condition: Column) -> Column:
        return F.coalesce(
            F.sum(F.when(condition, F.greatest("click_count", F.lit(1)))), F.lit(0)
        )

    weighted_total = weighted_count_if(F.lit(True))
    abandoned_count = F.count_if(has_results() & (F.col("click_count") == 0))
    return query_clicks.agg(
        weighted_total.alias("total_queries"),
        percent(F.sum("click_count"), F.count("*"), 1).alias("overall_ctr"),
        percent(weighted_count_if(has_zero_results()), weighted_total, 1).alias(
            "zero_result_rate"
        ),
        percent(abandoned_count, weighted_count_if(has_results()), 1).alias(
            "abandonment_rate"
        ),
    )
