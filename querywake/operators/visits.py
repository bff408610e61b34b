"""Sessionize each user's queries into visits by inactivity gap, ignoring the logged session ids."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querywake.functions.dates import MICROSECOND, micros_between, time_bucket
from querywake.functions.outcomes import has_zero_results

# Inactivity longer than this starts a new visit.
VISIT_GAP = timedelta(minutes=30)


def build_activity_spans(queries: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Pre-aggregate each user's queries into time buckets of length ``gap``, using the visit schema.

    Queries in the same bucket always belong to the same visit. Pre-aggregating limits skew: even a bot
    produces at most one row per bucket.
    """
    return (
        queries.groupBy("user_id", time_bucket("submitted_at", gap).alias("_slot"))
        .agg(
            F.min("submitted_at").alias("visit_start"),
            F.max("submitted_at").alias("visit_end"),
            F.count("*").alias("query_count"),
            F.count_if(has_zero_results()).alias("zero_result_queries"),
        )
        .drop("_slot")
    )


def merge_spans(spans: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Merge each user's spans into visits where they overlap or are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
    prev_max_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = micros_between(prev_max_end, "visit_start")
    return (
        spans.withColumn("_after_break", idle_micros > gap // MICROSECOND)
        .withColumn("_visit", F.count_if("_after_break").over(user_window))
        .groupBy("user_id", "_visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("query_count").alias("query_count"),
            F.sum("zero_result_queries").alias("zero_result_queries"),
        )
        .drop("_visit")
    )


def sessionize_visits(queries: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Return one row per visit, with its start and end time and its total and zero-result query counts."""
    return merge_spans(build_activity_spans(queries, gap), gap)
