"""Audience reports: cohort retention, active users and search KPIs by segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querywake.functions.arithmetic import percent
from querywake.functions.dates import (
    HOUR,
    time_bucket,
    utc_date,
    utc_midnight,
    utc_week_start,
)
from querywake.functions.outcomes import has_zero_results, has_results
from querywake.operators.clicks import with_clicked_flag
from querywake.operators.generic.joins import lookup_join
from querywake.operators.generic.ranking import top_k_with_rank
from querywake.operators.generic.series import (
    date_spine_per_group,
    rolling_distinct_count,
)
from querywake.sources.scratch import materialize

# Output columns of the active-user report and their window lengths in days.
ACTIVITY_WINDOWS = {"users_1d": 1, "users_7d": 7, "users_30d": 30}


def cohort_retention(
    users: DataFrame, queries: DataFrame, full_cohort: bool = False
) -> DataFrame:
    """Group users into cohorts by first-seen week and count those who searched in each week from then on.

    With ``full_cohort`` the denominator is the whole cohort, which gives the standard retention
    curve. Otherwise ``cohort_size`` counts only the users in that row, so the rate is 100, and
    users who never searched form a row with a null week offset and a rate of 0.
    """
    cohorts = users.select(
        "user_id", utc_week_start("first_seen_at").alias("cohort_week")
    )
    activity = queries.select(
        F.col("user_id").alias("searcher"), utc_week_start("submitted_at").alias("week")
    )
    join_condition = (F.col("user_id") == F.col("searcher")) & (
        F.col("week") >= F.col("cohort_week")
    )
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = (
        cohorts.join(
            activity.distinct(), join_condition, "inner" if full_cohort else "left"
        )
        .groupBy("cohort_week", week_offset.alias("weeks_since_cohort"))
        .agg(
            F.count("*").alias("cohort_size"),
            F.count("searcher").alias("retained_users"),
        )
    )
    if full_cohort:
        cohort_sizes = cohorts.groupBy("cohort_week").agg(
            F.count("*").alias("cohort_size")
        )
        counts = counts.drop("cohort_size").join(cohort_sizes, "cohort_week")
    return counts.select(
        utc_midnight("cohort_week").alias("cohort_week"),
        "weeks_since_cohort",
        "cohort_size",
        "retained_users",
        percent("retained_users", "cohort_size", 2).alias("retention_rate_pct"),
    ).orderBy("cohort_week", F.asc_nulls_last("weeks_since_cohort"))


def rolling_active_users(queries: DataFrame) -> DataFrame:
    """Count exact daily, weekly and monthly active users for every date in the log's range, including inactive dates.

    Materializes the counts so that the log is scanned only once for both the counts and the date spine.
    """
    date_col = "activity_date"
    activity = queries.select("user_id", utc_date("submitted_at").alias(date_col))
    counts = materialize(
        rolling_distinct_count(activity, "user_id", date_col, ACTIVITY_WINDOWS)
    )
    return (
        date_spine_per_group(counts.filter(F.col("users_1d") > 0), date_col)
        .join(counts, date_col, "left")
        .fillna(0)
    )


def busiest_users(queries: DataFrame, clicks: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` users by query count, with metrics for detecting bots and shared IDs.

    Human users are active a few hours a day, search a few times an hour, and click. Other traffic distorts every rate.
    """
    per_user = (
        with_clicked_flag(queries, clicks, "query_id")
        .groupBy("user_id", time_bucket("submitted_at", HOUR))
        .agg(
            F.count("*").alias("searches"),
            F.count_if("clicked").alias("clicked_searches"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("searches").alias("total_queries"),
            F.count("*").alias("active_hours"),
            F.max("searches").alias("peak_hourly_queries"),
            (F.sum("clicked_searches") / F.sum("searches")).alias("ctr"),
        )
    )
    return top_k_with_rank(per_user, "total_queries", "user_id", k, "volume_rank")


def kpis_by_segment(
    users: DataFrame, sessions: DataFrame, queries: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Compute search KPIs for every combination of country, device and platform, including all subtotals.

    ``grouping_level`` is a bitmask of the rolled-up dimensions: country (4), device (2) and platform (1). Each user
    has one country and one device, so distinct user counts are additive across those two dimensions, and only the
    small pre-aggregated segment table needs to be cubed rather than the full log.
    """
    count_exprs = {
        "total_queries": F.count("*"),
        "clicked_queries": F.count_if("clicked"),
        "failed_queries": F.count_if(has_zero_results()),
        "abandoned_queries": F.count_if(has_results() & ~F.col("clicked")),
    }
    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]

    flagged_queries = with_clicked_flag(queries, clicks, "query_id")
    per_user = (
        lookup_join(
            flagged_queries, sessions.select("session_id", "platform"), "session_id"
        )
        .groupingSets([["user_id", "platform"], ["user_id"]], "user_id", "platform")
        .agg(
            F.grouping("platform").alias("any_platform"),
            *(c.alias(name) for name, c in count_exprs.items())
        )
    )
    platform_cols = ["platform", "any_platform"]
    segments = (
        lookup_join(
            per_user, users.select("user_id", "country_code", "device_type"), "user_id"
        )
        .groupBy("country_code", "device_type", *platform_cols)
        .agg(F.count("*").alias("unique_users"), *sum_exprs)
    )
    grouping_sets = [
        ["country_code", "device_type"],
        ["country_code"],
        ["device_type"],
        [],
    ]
    grouping_level = (
        4 * F.grouping("country_code")
        + 2 * F.grouping("device_type")
        + F.col("any_platform")
    )
    return (
        segments.groupingSets(
            [[*cols, *platform_cols] for cols in grouping_sets],
            "country_code",
            "device_type",
            *platform_cols
        )
        .agg(
            grouping_level.cast("int").alias("grouping_level"),
            F.sum("unique_users").alias("unique_users"),
            *sum_exprs
        )
        .select(
            "grouping_level",
            "country_code",
            "device_type",
            "platform",
            "total_queries",
            "unique_users",
            (F.col("clicked_queries") / F.col("total_queries")).alias("ctr"),
            (F.col("failed_queries") / F.col("total_queries")).alias(
                "zero_result_rate"
            ),
            (F.col("abandoned_queries") / F.col("total_queries")).alias(
                "abandonment_rate"
            ),
        )
    )
