"""Search volume metrics by query text, date and hour."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querywake.functions.arithmetic import ratio, safe_divide, integer_divide
from querywake.functions.dates import utc_date, utc_hour, utc_week_start
from querywake.functions.outcomes import has_zero_results
from querywake.operators.generic.ranking import top_per_group, top_k_with_rank
from querywake.operators.generic.series import fill_missing_days, rolling_metric
from querywake.operators.generic.statistics import profile_groups
from querywake.operators.periods import filter_last_n_days
from querywake.sources.scratch import materialize


def daily_volume(queries: DataFrame, *group_cols: str) -> DataFrame:
    """Count total and zero-result queries per ``group_cols`` and ``query_date``, omitting dates without queries."""
    return queries.groupBy(
        *group_cols, utc_date("submitted_at").alias("query_date")
    ).agg(
        F.count("*").alias("total_queries"),
        F.count_if(has_zero_results()).alias("zero_result_queries"),
    )


def top_queries(
    queries: DataFrame,
    as_of: datetime,
    days: int = 7,
    k: int = 25,
    until: datetime | None = None,
) -> DataFrame:
    """Return the top ``k`` query texts by volume in the last ``days`` days, with mean result count and latency."""
    query_stats = (
        filter_last_n_days(queries, as_of, days, until)
        .groupBy(F.col("query_text_normalized").alias("query"))
        .agg(
            F.count("*").alias("search_volume"),
            F.avg("result_count").alias("avg_results_shown"),
            ratio(F.sum("response_time_ms"), F.count("response_time_ms"), 0).alias(
                "avg_latency_ms"
            ),
        )
    )
    return top_k_with_rank(query_stats, "search_volume", "query", k, "popularity_rank")


def rising_queries(queries: DataFrame, k: int = 25) -> DataFrame:
    """Return the top ``k`` query texts per calendar week by week-over-week increase in search volume."""
    text_col = "query_text_normalized"
    week_col = "week_start"
    weekly_volume = queries.groupBy(
        text_col, utc_week_start("submitted_at").alias(week_col)
    ).agg(F.count("*").alias("search_volume"))
    text_window = Window.partitionBy(text_col).orderBy(week_col)
    searched_last_week = F.lag(week_col).over(text_window) == F.date_sub(week_col, 7)
    previous_volume = F.when(
        searched_last_week, F.lag("search_volume").over(text_window)
    ).otherwise(0)
    weekly_growth = (
        weekly_volume.withColumn("previous_volume", previous_volume)
        .withColumn("growth", F.col("search_volume") - F.col("previous_volume"))
        .filter(F.col("growth") > 0)
    )
    return top_per_group(
        weekly_growth, [week_col], [F.desc("growth"), text_col], k
    ).select(week_col, "place", text_col, "search_volume", "previous_volume", "growth")


def volume_by_hour(queries: DataFrame) -> DataFrame:
    """Return query count, distinct users and median latency for all 168 hours of the week (Monday = 1)."""
    group_cols = ["weekday", "hour_of_day"]
    queries_with_hour = queries.withColumns(
        {
            "weekday": F.weekday(utc_date("submitted_at")) + 1,
            "hour_of_day": utc_hour("submitted_at"),
        }
    )
    hourly_stats = profile_groups(
        queries_with_hour,
        group_cols,
        totals={"total_queries": F.lit(True)},
        distinct={"unique_users": "user_id"},
        quantile_of="response_time_ms",
        fraction=0.5,
    )
    all_hours = queries.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        (integer_divide("id", 24) + 1).cast("int").alias("weekday"),
        (F.col("id") % 24).cast("int").alias("hour_of_day"),
    )
    return (
        all_hours.join(hourly_stats, group_cols, "left")
        .fillna(0, ["total_queries", "unique_users"])
        .withColumnRenamed("quantile", "median_response_time_ms")
    )


def rolling_daily_metrics(queries: DataFrame) -> DataFrame:
    """Return a gap-filled daily series per category, with trailing seven-day volume and zero-result rate.

    The daily counts are materialized so that one scan of the log provides both the counts and the date range.
    """
    group_cols = ["query_category"]
    daily_counts = fill_missing_days(
        materialize(daily_volume(queries, *group_cols)), "query_date", group_cols
    )
    volume_7d = rolling_metric("total_queries", "query_date", 7, by=group_cols)
    zero_results_7d = rolling_metric(
        "zero_result_queries", "query_date", 7, by=group_cols
    )
    return daily_counts.withColumns(
        {
            "queries_7d": volume_7d,
            "zero_result_rate_7d": safe_divide(zero_results_7d, volume_7d),
        }
    )
