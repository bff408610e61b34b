"""Zero-result query metrics: rates, spike detection and user recovery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querywake.functions.arithmetic import percent
from querywake.functions.outcomes import has_zero_results
from querywake.operators.clicks import with_clicked_flag
from querywake.operators.generic.id_sets import with_membership_flag
from querywake.operators.generic.joins import lookup_join
from querywake.operators.generic.series import rolling_metric
from querywake.operators.volume import daily_volume

# Tolerance that prevents floating-point error from flagging a rate equal to the threshold as a spike.
_SPIKE_EPSILON = 1e-12


def zero_result_daily(queries: DataFrame) -> DataFrame:
    """Return the daily percentage of zero-result queries, newest first. An increase suggests search index gaps."""
    return (
        daily_volume(queries)
        .withColumn(
            "zero_result_rate_pct", percent("zero_result_queries", "total_queries", 2)
        )
        .orderBy(F.desc("query_date"))
    )


def zero_result_spikes(
    daily_counts: DataFrame, days: int = 7, factor: float = 1.5
) -> DataFrame:
    """Return the dates whose zero-result rate exceeds ``factor`` times the mean of the preceding ``days`` days.

    ``daily_counts`` must have one row per ``query_date``, with ``total_queries`` and ``zero_result_queries``.
    """
    baseline = rolling_metric(
        "zero_result_rate", "query_date", days, F.avg, include_current=False
    )
    return (
        daily_counts.withColumn(
            "zero_result_rate", F.col("zero_result_queries") / F.col("total_queries")
        )
        .withColumn("baseline_rate", baseline)
        .filter(
            F.col("zero_result_rate") - factor * F.col("baseline_rate") > _SPIKE_EPSILON
        )
        .select("query_date", "total_queries", "zero_result_rate", "baseline_rate")
    )


def zero_result_windows(
    queries: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Return the zero-result rate for each non-empty sliding window. Supports batch and streaming input."""
    return (
        queries.groupBy(F.window("submitted_at", window_duration, slide_duration))
        .agg(
            F.count("*").alias("total_queries"),
            F.count_if(has_zero_results()).alias("zero_result_queries"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "total_queries",
            "zero_result_queries",
            (F.col("zero_result_queries") / F.col("total_queries")).alias(
                "zero_result_rate"
            ),
        )
    )


def zero_result_recovery(queries: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return reformulation and recovery metrics for each query text that has returned zero results.

    A zero-result query counts as recovered if a later query in the same session received a click. Comparing
    against the timestamp of the session's last clicked query avoids a pairwise self-join within each session.
    """
    last_clicked_by_session = (
        with_clicked_flag(queries, clicks, "query_id")
        .filter("clicked")
        .groupBy("session_id")
        .agg(F.max("submitted_at").alias("last_success_at"))
    )
    parent_id = F.col("parent_query_id")
    reformulated_ids = queries.filter(parent_id != F.col("query_id")).select(
        parent_id.alias("query_id")
    )
    zero_result_queries = with_membership_flag(
        queries.filter(has_zero_results()),
        reformulated_ids,
        "query_id",
        "was_rephrased",
    )
    zero_result_stats = (
        lookup_join(zero_result_queries, last_clicked_by_session, "session_id", "left")
        .groupBy("query_text_normalized")
        .agg(
            F.count("*").alias("failed_queries"),
            F.count_distinct("user_id").alias("affected_users"),
            F.count_if("was_rephrased").alias("reformulated"),
            F.count_if(F.col("last_success_at") > F.col("submitted_at")).alias(
                "recovered"
            ),
        )
    )
    return (
        queries.groupBy("query_text_normalized")
        .agg(F.count("*").alias("total_queries"))
        .join(zero_result_stats, "query_text_normalized")
        .withColumn("recovery_rate", F.col("recovered") / F.col("failed_queries"))
    )
