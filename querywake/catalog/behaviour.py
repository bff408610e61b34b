"""Reports on user search and click behaviour."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from querywake.catalog.defaults import AS_OF, resolve_output_dir
from querywake.operators import (
    audience,
    click_through,
    clicks,
    intents,
    positions,
    quality,
    reformulations,
    sessions,
    sites,
    spelling,
    terms,
    visits,
    volume,
    zero_results,
)
from querywake.operators.generic.shapes import cast_to_simple_types
from querywake.plans.reports import write_reports
from querywake.sources.inputs import read_tables


def analytics_reports_run(
    spark: SparkSession, source: str, output: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the eight main behaviour reports and return their row counts."""
    reports = write_reports(
        read_tables(spark, source), resolve_output_dir(spark, output), as_of
    )
    return quality.table_counts(reports, "report")


def ctr_by_query(spark: SparkSession, source: str) -> DataFrame:
    """Compute the click-through rate of each query text searched more than once."""
    tables = read_tables(spark, source)
    return cast_to_simple_types(
        click_through.ctr_by_query(tables.queries, tables.click_events)
    )


def recent_ctr(spark: SparkSession, source: str, as_of: datetime = AS_OF) -> DataFrame:
    """Compute the click-through rate per query text over the last 30 days."""
    tables = read_tables(spark, source)
    return cast_to_simple_types(
        click_through.recent_ctr(tables.queries, tables.click_events, as_of)
    )


def clicks_per_query(spark: SparkSession, source: str) -> DataFrame:
    """Compute the click count and the mean and maximum dwell time of each clicked search."""
    return clicks.clicks_per_query(read_tables(spark, source).click_events)


def first_click_quality(spark: SparkSession, source: str) -> DataFrame:
    """Summarize first-click position and time to first click per day."""
    tables = read_tables(spark, source)
    return click_through.first_click_quality(
        tables.queries, tables.search_results, tables.click_events
    )


def abandonment_by_latency(spark: SparkSession, source: str) -> DataFrame:
    """Compute the abandonment rate by search response latency."""
    tables = read_tables(spark, source)
    return click_through.abandonment_by_latency(tables.queries, tables.click_events)


def dwell_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distribution of clicks across dwell-time buckets, from bounce to deep read."""
    return cast_to_simple_types(
        clicks.dwell_distribution(read_tables(spark, source).click_events)
    )


def top_queries(spark: SparkSession, source: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the top 25 query texts by search volume over the last seven days."""
    return cast_to_simple_types(
        volume.top_queries(read_tables(spark, source).queries, as_of)
    )


def rising_queries(spark: SparkSession, source: str) -> DataFrame:
    """Return the 25 query texts with the largest increase in search volume each week."""
    return volume.rising_queries(read_tables(spark, source).queries)


def volume_by_hour(spark: SparkSession, source: str) -> DataFrame:
    """Compute search count, user count and median latency by weekday and hour."""
    return volume.volume_by_hour(read_tables(spark, source).queries)


def rolling_daily_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Build a gap-filled daily series per category, with rolling seven-day volume and zero-result rate."""
    return volume.rolling_daily_metrics(read_tables(spark, source).queries)


def zero_result_daily(spark: SparkSession, source: str) -> DataFrame:
    """Compute the daily zero-result rate."""
    return cast_to_simple_types(
        zero_results.zero_result_daily(read_tables(spark, source).queries)
    )


def zero_result_spikes(spark: SparkSession, source: str) -> DataFrame:
    """Detect days when the zero-result rate spiked relative to the preceding week."""
    return zero_results.zero_result_spikes(
        volume.daily_volume(read_tables(spark, source).queries)
    )


def zero_result_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Compute how often users reformulate each zero-result query text and go on to click."""
    tables = read_tables(spark, source)
    return zero_results.zero_result_recovery(tables.queries, tables.click_events)


def zero_result_spelling_fixes(spark: SparkSession, source: str) -> DataFrame:
    """Suggest spelling corrections for zero-result query texts, using successful queries one edit away."""
    tables = read_tables(spark, source)
    return spelling.suggest_spelling_corrections(tables.queries, tables.click_events)


def session_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute search count, click count, depth and first and last search time per session."""
    tables = read_tables(spark, source)
    return sessions.session_stats(tables.sessions, tables.queries, tables.click_events)


def session_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Group sessions by search count, with abandonment and duration metrics."""
    tables = read_tables(spark, source)
    return cast_to_simple_types(
        sessions.session_funnel(tables.sessions, tables.queries, tables.click_events)
    )


def session_outcomes_by_source(spark: SparkSession, source: str) -> DataFrame:
    """Count sessions with searches and with clicks, by traffic source and platform."""
    tables = read_tables(spark, source)
    return sessions.session_outcomes_by_source(
        tables.sessions, tables.queries, tables.click_events
    )


def user_visits(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize each user's searches into visits, splitting on inactivity gaps longer than 30 minutes."""
    return visits.sessionize_visits(read_tables(spark, source).queries)


def reformulation_chains(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each search to the root query of its reformulation chain."""
    return cast_to_simple_types(
        reformulations.reformulation_chains(read_tables(spark, source).queries)
    )


def chain_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the length, final query and first click of each reformulation chain."""
    tables = read_tables(spark, source)
    return reformulations.chain_outcomes(tables.queries, tables.click_events)


def broken_chains(spark: SparkSession, source: str) -> DataFrame:
    """Find searches unreachable from any chain root, along with the cause: a missing parent or a cycle."""
    return reformulations.find_broken_chains(read_tables(spark, source).queries)


def top_refinements(spark: SparkSession, source: str) -> DataFrame:
    """Return the five most common reformulations of each query text."""
    tables = read_tables(spark, source)
    return reformulations.top_refinements(tables.queries, tables.click_events)


def coclick_query_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster query texts into intents based on co-clicked pages."""
    tables = read_tables(spark, source)
    return intents.coclick_clusters(
        intents.build_coclick_edges(
            tables.queries, tables.search_results, tables.click_events
        )
    )


def position_bias(spark: SparkSession, source: str) -> DataFrame:
    """Compute impressions, clicks, CTR and dwell time per result position."""
    tables = read_tables(spark, source)
    return cast_to_simple_types(
        positions.position_bias(tables.search_results, tables.click_events)
    )


def expected_ctr(spark: SparkSession, source: str) -> DataFrame:
    """Compare observed clicks at each position with the standard position-decay model."""
    return positions.expected_ctr(position_bias(spark, source))


def ctr_by_position_and_category(spark: SparkSession, source: str) -> DataFrame:
    """Compute CTR by position, query category and result type."""
    tables = read_tables(spark, source)
    ctr_df = positions.ctr_by_position_and_category(
        tables.queries, tables.search_results, tables.click_events
    )
    return cast_to_simple_types(ctr_df)


def domain_click_lift(spark: SparkSession, source: str) -> DataFrame:
    """Compute position-adjusted click lift per domain."""
    tables = read_tables(spark, source)
    return sites.domain_click_lift(tables.search_results, tables.click_events)


def relevance_click_lift(spark: SparkSession, source: str) -> DataFrame:
    """Compute position-adjusted click lift by ranking score."""
    tables = read_tables(spark, source)
    return cast_to_simple_types(
        positions.relevance_click_lift(tables.search_results, tables.click_events)
    )


def top_urls_per_domain(spark: SparkSession, source: str) -> DataFrame:
    """Return the three most clicked URLs per domain."""
    tables = read_tables(spark, source)
    return sites.top_urls_per_domain(tables.search_results, tables.click_events)


def pogo_sticking(spark: SparkSession, source: str) -> DataFrame:
    """Compute how often users leave each domain within seconds to click another result."""
    tables = read_tables(spark, source)
    return sites.pogo_sticking(tables.search_results, tables.click_events)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Count each weekly cohort's active users per subsequent week, plus users who never searched."""
    tables = read_tables(spark, source)
    return cast_to_simple_types(audience.cohort_retention(tables.users, tables.queries))


def cohort_retention_full(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly retention curves with the full cohort size as the denominator."""
    tables = read_tables(spark, source)
    return cast_to_simple_types(
        audience.cohort_retention(tables.users, tables.queries, full_cohort=True)
    )


def rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active search users for each date."""
    return audience.rolling_active_users(read_tables(spark, source).queries)


def busiest_users(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 100 users by search count, to help detect bots and shared accounts."""
    tables = read_tables(spark, source)
    return audience.busiest_users(tables.queries, tables.click_events)


def kpis_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Compute search KPIs by country, device and platform, including all subtotals."""
    tables = read_tables(spark, source)
    return audience.kpis_by_segment(
        tables.users, tables.sessions, tables.queries, tables.click_events
    )


def interest_vs_volume(spark: SparkSession, source: str) -> DataFrame:
    """Measure how closely each tracked term's search volume correlates with external interest."""
    tables = read_tables(spark, source)
    return terms.interest_vs_volume(
        tables.queries, tables.tracked_terms, tables.term_interest
    )


def trending_term_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report whether externally trending terms are searched in the following week and return results."""
    tables = read_tables(spark, source)
    return terms.trending_term_coverage(tables.queries, tables.top_terms)
