"""Position bias: how click-through rate (CTR) declines with result rank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querywake.functions.arithmetic import percent, ratio, safe_divide, sum_as_decimal
from querywake.operators.clicks import deduplicate_clicks, with_click_count
from querywake.operators.generic.joins import lookup_join

# Default position model parameters: the CTR at rank 1 and its exponential decay per rank.
BASE_CTR = 0.42
CTR_DECAY = 0.4


def position_bias(results: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return impressions, deduplicated clicks, CTR percentage and mean dwell time per rank, sorted by rank."""
    clicks_per_result = (
        deduplicate_clicks(clicks)
        .groupBy("result_id")
        .agg(
            F.count("*").alias("click_count"),
            F.sum("dwell_time_ms").alias("dwell_ms"),
            F.count("dwell_time_ms").alias("timed_clicks"),
        )
    )
    total_clicks = F.coalesce(F.sum("click_count"), F.lit(0))
    return (
        results.join(clicks_per_result, "result_id", "left")
        .groupBy(F.col("rank").alias("result_position"))
        .agg(
            F.count("*").alias("times_shown"),
            total_clicks.alias("total_clicks"),
            percent(total_clicks, F.count("*"), 2).alias("ctr_pct"),
            ratio(sum_as_decimal("dwell_ms"), F.sum("timed_clicks") * 1000, 1).alias(
                "avg_dwell_secs"
            ),
        )
        .orderBy("result_position")
    )


def expected_ctr(
    position_stats: DataFrame, base: float = BASE_CTR, decay: float = CTR_DECAY
) -> DataFrame:
    """Compare the clicks in :func:`position_bias` with the model ``base * exp(-decay * (rank - 1))``."""
    return (
        position_stats.select("result_position", "times_shown", "total_clicks")
        .withColumn(
            "expected_ctr", base * F.exp(-decay * (F.col("result_position") - 1.0))
        )
        .withColumn("expected_clicks", F.col("expected_ctr") * F.col("times_shown"))
        .withColumn("click_lift", safe_divide("total_clicks", "expected_clicks"))
    )


def ctr_by_position_and_category(
    queries: DataFrame, results: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Return the CTR percentage for each query category, result type and rank."""
    impressions = with_click_count(results, clicks, "result_id")
    return (
        lookup_join(
            impressions, queries.select("query_id", "query_category"), "query_id"
        )
        .groupBy(
            "query_category", "result_type", F.col("rank").alias("result_position")
        )
        .agg(
            F.count("*").alias("times_shown"),
            F.sum("click_count").alias("total_clicks"),
            F.count_if(F.col("click_count") > 0).alias("clicked_results"),
        )
        .withColumn("ctr_pct", percent("total_clicks", "times_shown", 2))
    )


def click_lift(results: DataFrame, clicks: DataFrame, group_col: str) -> DataFrame:
    """Return the ratio of actual to expected clicks per ``group_col`` value, based on each rank's average CTR.

    This corrects for position bias: a lift of 1 is average, regardless of where the results were ranked.
    """
    group_rank_counts = (
        with_click_count(results, clicks, "result_id")
        .groupBy(group_col, "rank")
        .agg(F.count("*").alias("shown"), F.sum("click_count").alias("clicks"))
    )
    ctr_by_rank = group_rank_counts.groupBy("rank").agg(
        (F.sum("clicks") / F.sum("shown")).alias("rank_rate")
    )
    expected_clicks = F.sum(F.col("shown") * F.col("rank_rate"))
    return (
        lookup_join(group_rank_counts, ctr_by_rank, "rank")
        .groupBy(group_col)
        .agg(
            F.sum("shown").alias("impressions"),
            F.sum("clicks").alias("total_clicks"),
            expected_clicks.alias("expected_clicks"),
            safe_divide(F.sum("clicks"), expected_clicks).alias("click_lift"),
            (F.sum(F.col("shown") * F.col("rank")) / F.sum("shown")).alias("avg_rank"),
        )
    )


def relevance_click_lift(results: DataFrame, clicks: DataFrame) -> DataFrame:
    """Compute :func:`click_lift` per 0.1-wide relevance score bucket. Lift rises with the score if it is predictive."""
    bucketed = results.withColumn("score_from", F.floor("relevance_score", 1))
    return click_lift(bucketed, clicks, "score_from").orderBy(
        F.asc_nulls_last("score_from")
    )
