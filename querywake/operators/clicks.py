"""Click aggregations. Reports join these instead of raw clicks, so that every join is one-to-one."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querywake.functions.arithmetic import percent
from querywake.functions.columns import is_true
from querywake.functions.dates import MICROSECOND, micros_between
from querywake.functions.outcomes import REPORT_DWELL_LABELS, dwell_bucket, has_results
from querywake.operators.generic.id_sets import (
    with_membership_flag,
    compute_partial_id_counts,
)
from querywake.operators.generic.joins import lookup_join

# Maximum delay between a search and a click attributed to it.
ATTRIBUTION_WINDOW = timedelta(minutes=30)

# Column metadata key that marks ``click_id`` as already deduplicated.
_DEDUPLICATED_MARKER = "each_once"


def deduplicate_clicks(clicks: DataFrame) -> DataFrame:
    """Deduplicate clicks by ``click_id``. Redeliveries are exact duplicates, so any one of them can be kept."""
    return (
        clicks
        if clicks.schema["click_id"].metadata.get(_DEDUPLICATED_MARKER)
        else clicks.dropDuplicates(["click_id"])
    )


def mark_deduplicated(clicks: DataFrame) -> DataFrame:
    """Mark clicks as already deduplicated, saving a shuffle in each report. Do not append rows to the result."""
    return clicks.withMetadata("click_id", {_DEDUPLICATED_MARKER: True})


def clicks_per_query(clicks: DataFrame) -> DataFrame:
    """Return the distinct click count and the mean and maximum non-null dwell time for each clicked query."""
    return (
        deduplicate_clicks(clicks)
        .groupBy("query_id")
        .agg(
            F.count("*").alias("click_count"),
            F.avg("dwell_time_ms").alias("avg_dwell_ms"),
            F.max("dwell_time_ms").alias("max_dwell_ms"),
        )
    )


def with_click_count(df: DataFrame, clicks: DataFrame, key: str) -> DataFrame:
    """Add ``click_count``, the number of distinct clicks per query or result. ``key`` is the id column of ``df``."""
    counts = (
        deduplicate_clicks(clicks).groupBy(key).agg(F.count("*").alias("click_count"))
    )
    return df.join(counts, key, "left").fillna(0, ["click_count"])


def with_clicked_flag(df: DataFrame, clicks: DataFrame, key: str) -> DataFrame:
    """Add ``clicked``: whether the query or result has any click. Much cheaper than counting clicks."""
    return with_membership_flag(df, clicks, key, "clicked")


def attribute_clicks(
    queries: DataFrame, clicks: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return each query's distinct click count and first click time within ``window``, plus an abandonment flag."""
    query_times = queries.select("query_id", "submitted_at")
    delay_micros = micros_between("submitted_at", "clicked_at")
    attributed_clicks = (
        lookup_join(
            deduplicate_clicks(clicks).select("query_id", "clicked_at"),
            query_times,
            "query_id",
        )
        .filter(delay_micros.between(0, window // MICROSECOND))
        .groupBy("query_id")
        .agg(
            F.count("*").alias("click_count"),
            F.min("clicked_at").alias("first_click_at"),
        )
    )
    return queries.join(attributed_clicks, "query_id", "left").select(
        "query_id",
        "submitted_at",
        F.coalesce("click_count", F.lit(0)).alias("click_count"),
        "first_click_at",
        is_true(has_results() & F.col("click_count").isNull()).alias("is_abandoned"),
    )


def clicks_per_dwell_bucket(clicks: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return ``bucket_no``, ``label`` and the number of distinct ``clicks`` for each non-empty dwell bucket."""
    return (
        compute_partial_id_counts(clicks, "click_id", dwell_bucket().alias("bucket_no"))
        .groupBy("bucket_no")
        .agg(F.sum("distinct_ids").alias("clicks"))
        .withColumn("label", F.get(F.lit(list(labels)), F.col("bucket_no")))
    )


def dwell_distribution(clicks: DataFrame) -> DataFrame:
    """Return the count and percentage of clicks per dwell bucket. Long dwell times indicate satisfied users."""
    total_clicks = F.sum("clicks").over(Window.partitionBy())
    return (
        clicks_per_dwell_bucket(clicks, REPORT_DWELL_LABELS)
        .withColumn("pct_of_clicks", percent("clicks", total_clicks, 2))
        .orderBy("bucket_no")
        .select(
            F.col("label").alias("dwell_bucket"),
            F.col("clicks").alias("click_count"),
            "pct_of_clicks",
        )
    )
