"""Tests that compare sketch-based approximations with exact results."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from querywake.catalog import estimates, preparation
from querywake.operators import sketches
from tests.compare import collect_rows, run_sql
from tests.logs import NOON


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def zip_sorted_rows(estimated, exact):
    return zip(
        sorted(collect_rows(estimated)), sorted(collect_rows(exact)), strict=True
    )


def close(estimate, truth):
    return abs(estimate - truth) <= max(0.05 * truth, 2)


def test_daily_summary(spark, folder):
    exact = run_sql(
        folder,
        """SELECT submitted_at::DATE, count(*), count(DISTINCT user_id), count(DISTINCT session_id),
                  list(response_time_ms) FILTER (response_time_ms IS NOT NULL)
           FROM queries GROUP BY ALL""",
    )
    for actual, (day, total, users, sessions, latencies) in zip_sorted_rows(
        estimates.approx_daily_summary(spark, folder), exact
    ):
        assert actual[:2] == (day, total)
        assert close(actual[2], users) and close(actual[3], sessions)
        for probability, quantile in zip((0.5, 0.95, 0.99), actual[4:], strict=True):
            if not latencies:
                assert quantile is None
                continue
            assert quantile in latencies
            assert (
                sum(value < quantile for value in latencies)
                <= (probability + 0.005) * len(latencies) + 1
            )
            assert (
                sum(value <= quantile for value in latencies)
                >= (probability - 0.005) * len(latencies) - 1
            )


def test_period_users(spark, folder):
    exact = run_sql(
        folder,
        """SELECT grain, date_trunc(grain, submitted_at)::DATE, count(*), count(DISTINCT user_id)
           FROM (SELECT *, unnest(['week', 'month']) AS grain FROM queries) GROUP BY ALL
           UNION ALL
           SELECT 'all', min(submitted_at)::DATE, count(*), count(DISTINCT user_id)
           FROM queries HAVING count(*) > 0""",
    )
    for actual, expected in zip_sorted_rows(
        estimates.approx_period_users(spark, folder), exact
    ):
        assert actual[:3] == expected[:3] and close(actual[3], expected[3])


def test_domain_reach(spark, folder):
    exact = run_sql(
        folder,
        """SELECT domain, count(*), count(DISTINCT user_id), count(DISTINCT query_text_normalized),
                  count(DISTINCT url)
           FROM search_results JOIN queries USING (query_id) WHERE domain IS NOT NULL GROUP BY ALL""",
    )
    for actual, expected in zip_sorted_rows(
        estimates.approx_domain_reach(spark, folder), exact
    ):
        assert actual[:2] == expected[:2] and all(map(close, actual[2:], expected[2:]))


def assert_heavy_hitters_found(estimated_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {
        text for text, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimated_counts)
    for text, estimate in estimated_counts.items():
        assert (
            exact_counts[text] >= 0.001 * total
            and abs(estimate - exact_counts[text]) <= 0.001 * total
        )


def test_frequent_queries(spark, folder):
    exact_counts = collect_rows(
        run_sql(
            folder, "SELECT query_text_normalized, count(*) FROM queries GROUP BY ALL"
        )
    )
    assert_heavy_hitters_found(
        dict(collect_rows(estimates.approx_frequent_queries(spark, folder))),
        dict(exact_counts),
    )


@pytest.mark.parametrize("partitions", [1, 300])
def test_detects_borderline_heavy_hitters_among_many_rare_queries(spark, partitions):
    row_id = F.col("id")
    text = (
        F.when(row_id < 600, "early")
        .when(row_id % 400 == 0, "")
        .when(row_id % 1100 == 1, "too rare")
        .otherwise(row_id.cast("string"))
    )
    queries = spark.range(0, 300_000, numPartitions=partitions).select(
        text.alias("query_text_normalized")
    )
    exact_counts = dict(collect_rows(queries.groupBy("query_text_normalized").count()))
    assert_heavy_hitters_found(
        dict(collect_rows(sketches.frequent_queries(queries))), exact_counts
    )


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    queries = spark.range(1_000_000).select(
        F.col("id").alias("user_id"), F.lit(NOON).alias("submitted_at")
    )
    daily_sketches = sketches.daily_user_sketches(queries)
    assert len(daily_sketches.first().user_sketch) < 17_000
    assert all(
        close(row.approx_users, 1_000_000)
        for row in sketches.approx_users_by_period(daily_sketches).collect()
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_column_statistics_are_exact_or_within_error_bounds(spark, request, tables):
    folder = request.getfixturevalue(f"{tables}_folder")
    statistics = collect_rows(preparation.profile_log_columns(spark, folder))
    assert len(statistics) == 34
    for table, column, *counts, distinct_count, top_count, avg_length in statistics:
        values = pq.read_table(f"{folder}/{table}.parquet", columns=[column])[
            column
        ].to_pylist()
        value_counts = Counter(value for value in values if value is not None)
        lengths = [len(value) for value in values if isinstance(value, str)]
        assert counts == [len(values), values.count(None)]
        assert distinct_count == pytest.approx(len(value_counts), rel=0.05, abs=2)
        assert top_count == pytest.approx(
            max(value_counts.values(), default=0), abs=0.01 * len(values)
        )
        assert avg_length == (
            pytest.approx(sum(lengths) / len(lengths)) if lengths else None
        )
