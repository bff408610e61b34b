"""Approximate aggregations using mergeable sketches, for logs where exact distinct counts are too expensive.

Each task shuffles one small sketch per group instead of every distinct value.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querywake.functions.columns import ColumnOrName
from querywake.functions.dates import utc_date
from querywake.operators.generic.joins import lookup_join

# HyperLogLog with 2 ** 14 registers: 16 KiB at most, and a standard error of 0.8%.
HLL_PRECISION = 14

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_LATENCY_QUANTILES = {
    "approx_p50_ms": 0.5,
    "approx_p95_ms": 0.95,
    "approx_p99_ms": 0.99,
}

# Global sketches are merged in two stages: across this many tasks first, then in a single final task.
MERGE_TASKS = 256


def build_hll_sketch(column: ColumnOrName) -> Column:
    """Return an aggregate expression that builds a HyperLogLog sketch of an integer column."""
    return F.hll_sketch_agg(column, HLL_PRECISION)


def estimate_distinct_count(column: ColumnOrName) -> Column:
    return F.hll_sketch_estimate(build_hll_sketch(column))


def approx_daily_summary(queries: DataFrame) -> DataFrame:
    """Return the exact query count and approximate distinct users, sessions and latency percentiles per date."""
    percentiles = F.percentile_approx(
        "response_time_ms", list(_LATENCY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return queries.groupBy(utc_date("submitted_at").alias("summary_date")).agg(
        F.count("*").alias("total_queries"),
        estimate_distinct_count("user_id").alias("approx_users"),
        estimate_distinct_count("session_id").alias("approx_sessions"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(_LATENCY_QUANTILES)
        ),
    )


def daily_user_sketches(queries: DataFrame) -> DataFrame:
    """Return the query count and an HLL sketch of users per date, which can be rolled up to any longer period."""
    return queries.groupBy(utc_date("submitted_at").alias("summary_date")).agg(
        F.count("*").alias("total_queries"),
        build_hll_sketch("user_id").alias("user_sketch"),
    )


def approx_users_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up the daily sketches to weekly, monthly and overall query counts and approximate distinct users."""
    period_by_grain = F.create_map(
        *(
            expr
            for grain in ("week", "month")
            for expr in (F.lit(grain), F.trunc("summary_date", grain))
        ),
        F.lit("all"),
        F.lit(None),
    )
    return (
        daily_sketches.select("*", F.explode(period_by_grain).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("summary_date")).alias("period_start"),
            F.sum("total_queries").alias("total_queries"),
            F.hll_sketch_estimate(F.hll_union_agg("user_sketch")).alias("approx_users"),
        )
        .drop("period")
    )


def frequent_queries(queries: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the most frequent query texts (heavy hitters) in one pass, with a fixed number of counters per task.

    Every text with at least ``min_share`` of all queries is reported, and none with less than half of
    that. The bounds are deterministic: with ``c`` counters, the count error of a Misra-Gries sketch is below
    ``3.5 / c`` of the row count, which here is under a fifth of ``min_share``.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = F.lit(10 * top_k)
    partial_sketches = (
        queries.withColumn("merger", F.spark_partition_id() % MERGE_TASKS)
        .groupBy("merger")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("query_text_normalized"), num_counters
            ).alias("sketch"),
            F.count("*").alias("searches"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail with no sketches to combine.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("searches").alias("searches"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    return (
        merged_sketch.select("searches", F.inline(top_items))
        .filter(F.col("count") >= 0.75 * min_share * F.col("searches"))
        .select(
            F.col("item").alias("query_text_normalized"),
            F.col("count").alias("approx_volume"),
        )
    )


def domain_reach(queries: DataFrame, results: DataFrame) -> DataFrame:
    """Return impressions and approximate distinct users, query texts and URLs per domain."""
    # Hashing before the join keeps long strings out of the shuffle and ensures the empty string is counted.
    hashed_queries = queries.select(
        "query_id", "user_id", F.xxhash64("query_text_normalized").alias("text")
    )
    impressions = results.dropna(subset=["domain"]).select(
        "query_id", "domain", F.xxhash64("url").alias("url")
    )
    return (
        lookup_join(impressions, hashed_queries, "query_id")
        .groupBy("domain")
        .agg(
            F.count("*").alias("impressions"),
            estimate_distinct_count("user_id").alias("approx_users"),
            estimate_distinct_count("text").alias("approx_texts"),
            estimate_distinct_count("url").alias("approx_urls"),
        )
    )
