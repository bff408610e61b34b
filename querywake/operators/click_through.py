"""Click-through rate (CTR) metrics. CTR is the share of searches with results that got at least one click."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querywake.functions.arithmetic import percent, ratio
from querywake.functions.columns import ColumnOrName, first_match
from querywake.functions.dates import micros_between, utc_date
from querywake.functions.outcomes import has_results
from querywake.operators.clicks import deduplicate_clicks, with_clicked_flag
from querywake.operators.generic.id_ranges import build_id_range_filters
from querywake.operators.generic.joins import lookup_join
from querywake.operators.generic.statistics import median_of_counts
from querywake.operators.periods import filter_last_n_days
from querywake.sources.scratch import materialize

# Lower bounds of the response time bands, on a doubling scale.
LATENCY_BANDS_MS = (0, 100, 200, 400, 800, 1600, 3200)


def ctr_by_query(
    queries: DataFrame, clicks: DataFrame, min_queries: int = 2
) -> DataFrame:
    """Return the CTR percentage of each query text with at least ``min_queries`` searches, highest volume first."""
    return (
        _count_clicked_queries(queries, clicks, "query_text_normalized")
        .filter(F.col("total_queries") >= min_queries)
        .withColumn("ctr_percent", percent("clicked_queries", "total_queries", 2))
        .withColumnRenamed("clicked_queries", "queries_with_clicks")
        .orderBy(
            F.desc("total_queries"), F.desc("ctr_percent"), "query_text_normalized"
        )
    )


def recent_ctr(
    queries: DataFrame,
    clicks: DataFrame,
    as_of: datetime,
    days: int = 30,
    until: datetime | None = None,
) -> DataFrame:
    """Compute :func:`ctr_by_query` over the last ``days`` days, including query texts searched only once.

    Clicks count regardless of their timestamp, so they are pruned by query id range. The ranges are computed eagerly.
    """
    recent_queries = filter_last_n_days(queries, as_of, days, until)
    return ctr_by_query(
        recent_queries,
        clicks.filter(build_id_range_filters(recent_queries, "query_id")["query_id"]),
        min_queries=1,
    )


def daily_ctr(queries: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return the CTR per date and query text, as a fraction."""
    query_date = utc_date("submitted_at").alias("query_date")
    counts = _count_clicked_queries(
        queries, clicks, query_date, "query_text_normalized"
    )
    return counts.withColumn("ctr", ratio("clicked_queries", "total_queries", 4))


def abandonment_by_latency(
    queries: DataFrame, clicks: DataFrame, bands: Sequence[int] = LATENCY_BANDS_MS
) -> DataFrame:
    """Return the abandonment rate per latency band: the share of searches with results that got no click.

    ``bands`` are the lower bounds. Searches whose response time is null or below all bounds get a null band.
    """
    band = first_match(
        (bound, F.col("response_time_ms") >= bound)
        for bound in sorted(bands, reverse=True)
    )
    abandoned_count = F.col("total_queries") - F.col("clicked_queries")
    return (
        _count_clicked_queries(queries, clicks, band.alias("latency_from_ms"))
        .withColumns(
            {
                "abandoned_queries": abandoned_count,
                "abandonment_rate": abandoned_count / F.col("total_queries"),
            }
        )
        .drop("clicked_queries")
        .orderBy(F.asc_nulls_last("latency_from_ms"))
    )


def _count_clicked_queries(
    queries: DataFrame, clicks: DataFrame, *group_keys: ColumnOrName
) -> DataFrame:
    return (
        with_clicked_flag(queries.filter(has_results()), clicks, "query_id")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("total_queries"),
            F.count_if("clicked").alias("clicked_queries"),
        )
    )


def first_clicks(
    queries: DataFrame, results: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Return each clicked query's ``submitted_at``, with the ``clicked_at`` and ``rank`` of its earliest click.

    Clicks are ignored if they precede the query or are not on one of its own results.
    """
    impressions = results.filter(F.col("rank") >= 1).select(
        "result_id", F.col("query_id").alias("shown_for"), "rank"
    )
    matched_clicks = lookup_join(
        deduplicate_clicks(clicks), impressions, "result_id"
    ).filter(F.equal_null("query_id", "shown_for"))
    return (
        lookup_join(
            matched_clicks, queries.select("query_id", "submitted_at"), "query_id"
        )
        .filter(F.col("clicked_at") >= F.col("submitted_at"))
        .groupBy("query_id", "submitted_at")
        .agg(F.min(F.struct("clicked_at", "click_id", "rank")).alias("first"))
        .select("query_id", "submitted_at", "first.clicked_at", "first.rank")
    )


def first_click_quality(
    queries: DataFrame, results: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Return daily ranking quality metrics: mean reciprocal rank and median time to first click.

    Materializes the time-to-click histogram so that the joins run only once for both the counts and the median.
    """
    queries_with_results = queries.filter(has_results())
    query_date = utc_date("submitted_at").alias("query_date")
    time_to_click_histogram = materialize(
        first_clicks(queries_with_results, results, clicks)
        .groupBy(
            query_date,
            micros_between("submitted_at", "clicked_at").alias("wait_micros"),
        )
        .agg(
            F.count("*").alias("queries"),
            F.sum(1 / F.col("rank")).alias("reciprocal_ranks"),
        )
    )
    daily_click_totals = time_to_click_histogram.groupBy("query_date").agg(
        F.sum("queries").alias("clicked_queries"),
        F.sum("reciprocal_ranks").alias("reciprocal_ranks"),
    )
    medians = median_of_counts(
        time_to_click_histogram, ["query_date"], "wait_micros", "queries"
    )
    return (
        queries_with_results.groupBy(query_date)
        .agg(F.count("*").alias("total_queries"))
        .join(daily_click_totals, "query_date", "left")
        .join(medians, "query_date", "left")
        .fillna(0, ["clicked_queries", "reciprocal_ranks"])
        .select(
            "query_date",
            "total_queries",
            "clicked_queries",
            (F.col("reciprocal_ranks") / F.col("total_queries")).alias(
                "mean_reciprocal_rank"
            ),
            (F.col("median") / 1e6).alias("median_secs_to_click"),
        )
    )
