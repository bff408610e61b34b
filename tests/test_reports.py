"""Tests that check reports, marts and dashboard datasets against hand-computed results, including row order."""

from datetime import date

import pytest

from querywake.operators import (
    audience,
    click_through,
    clicks,
    dashboard,
    positions,
    presentation,
    reformulations,
    sessions,
    statements,
    volume,
    zero_results,
)
from querywake.operators.generic.shapes import cast_to_simple_types
from querywake.plans.marts import stage
from tests.compare import assert_same_rows, collect_rows, create_df
from tests.logs import (
    SAMPLE_LOG,
    SAMPLE_LOG_AS_OF,
    parse_utc,
    create_input_df,
    create_input_tables,
    make_query,
    session,
    user,
)


@pytest.fixture(scope="module")
def log(spark):
    return create_input_tables(spark, **SAMPLE_LOG)


def collect_report(df):
    return collect_rows(cast_to_simple_types(df))


def january_date(day):
    return date(2024, 1, day)


def test_ctr_counts_clicked_searches_and_excludes_queries_searched_once(log):
    assert collect_report(
        click_through.ctr_by_query(log.queries, log.click_events)
    ) == [("red shoes", 3, 2, 66.67)]


def test_recent_ctr_sorts_by_volume_then_rate(log):
    assert collect_report(
        click_through.recent_ctr(log.queries, log.click_events, SAMPLE_LOG_AS_OF)
    ) == [
        ("red shoes", 3, 2, 66.67),
        ("mail", 1, 1, 100.0),
        ("red shoes price", 1, 0, 0.0),
    ]


def test_zero_result_rate_sorts_by_date_descending(log):
    assert collect_report(zero_results.zero_result_daily(log.queries)) == [
        (january_date(10), 1, 0, 0.0),
        (january_date(9), 2, 0, 0.0),
        (january_date(2), 3, 1, 33.33),
    ]


def test_reformulation_chains_follow_parent_links_and_sort_by_time(log):
    chains = reformulations.reformulation_chains(log.queries).select(
        "depth", "reformulation_path"
    )
    assert collect_rows(chains) == [
        (1, [100]),
        (3, [100, 101, 102]),
        (2, [100, 101]),
        (1, [103]),
        (1, [104]),
        (1, [105]),
    ]


def test_find_broken_chains_classifies_queries_excluded_from_chain_report(spark):
    parents = {1: None, 2: 1, 3: 99, 4: 3, 5: 5, 7: 8, 8: 7, 6: 8}
    queries = create_input_df(
        spark,
        "queries",
        [
            make_query(child, parent_query_id=parent)
            for child, parent in parents.items()
        ],
    )
    assert_same_rows(
        reformulations.reformulation_chains(queries).select("query_id"), [(1,), (2,)]
    )
    assert_same_rows(
        reformulations.find_broken_chains(queries),
        [(3, "orphan", 3), (4, "below_orphan", 3), (5, "cycle", 5)]
        + [(6, "below_cycle", 7), (7, "cycle", 7), (8, "cycle", 7)],
    )


def test_funnel_includes_empty_sessions_and_reports_zero_abandonment_as_null(log):
    funnel = sessions.session_funnel(log.sessions, log.queries, log.click_events)
    assert collect_report(funnel) == [
        (0, 1, 1, 100.0, None),
        (1, 3, 1, 33.33, 0.0),
        (3, 1, None, None, 70.0),
    ]


def test_top_queries_use_timestamp_cutoff_and_rank_ties_equally(log):
    top_queries = volume.top_queries(log.queries, SAMPLE_LOG_AS_OF)
    assert collect_report(top_queries) == [
        ("mail", 1, 3.0, 120.0, 1),
        ("red shoes", 1, 3.0, 91.0, 1),
    ]


def test_position_bias(log):
    bias = positions.position_bias(log.search_results, log.click_events)
    assert collect_report(bias) == [
        (1, 5, 3, 60.0, 62.5),
        (2, 5, 2, 40.0, 302.5),
        (3, 5, 1, 20.0, 30.0),
    ]


def test_retention_with_per_row_and_full_cohort_denominators(log):
    first_week = parse_utc("2024-01-01")
    third_week = parse_utc("2024-01-15")
    assert collect_report(audience.cohort_retention(log.users, log.queries)) == [
        (first_week, 0, 1, 1, 100.0),
        (first_week, 1, 2, 2, 100.0),
        (first_week, None, 1, 0, 0.0),
        (third_week, None, 1, 0, 0.0),
    ]
    full_cohort_retention = audience.cohort_retention(
        log.users, log.queries, full_cohort=True
    )
    assert collect_report(full_cohort_retention) == [
        (first_week, 0, 3, 1, 33.33),
        (first_week, 1, 3, 2, 66.67),
    ]


def test_dwell_buckets_are_ordered_with_inclusive_lower_bounds(log):
    bucket_names = [
        "no_return",
        "<5s (bounce)",
        "5–30s",
        "30s–2min",
        "2–10min",
        ">10min (deep read)",
    ]
    assert collect_report(clicks.dwell_distribution(log.click_events)) == [
        (name, 1, 16.67) for name in bucket_names
    ]


def test_dashboard_ctr_can_exceed_100_percent(log):
    top_queries = dashboard.top_queries(log.queries, log.click_events, k=2)
    assert collect_report(top_queries) == [
        ("red shoes", 3, 166.7, "transactional"),
        ("mail", 1, 100.0, "navigational"),
    ]


def test_dashboard_session_depth_and_device_breakdown(log):
    assert collect_report(dashboard.session_depth_histogram(log.queries)) == [
        (1, 3),
        (3, 1),
    ]
    assert collect_report(dashboard.searches_by_device(log.queries, log.users)) == [
        ("desktop", 4),
        ("mobile", 2),
    ]


def test_headline_kpis_at_click_and_query_grain(log):
    assert collect_report(dashboard.headline_kpis(log.queries, log.click_events)) == [
        (9, 100.0, 11.1, 25.0)
    ]
    assert collect_report(
        dashboard.headline_kpis(log.queries, log.click_events, per_query=True)
    ) == [(6, 50.0, 16.7, 40.0)]


def test_tier_thresholds_are_inclusive_for_queries_and_exclusive_for_positions(spark):
    top_queries = create_df(
        spark,
        "query_text_normalized string, searches long, ctr_pct double, query_category string",
        [
            ("d", 1, 49.9, ""),
            ("c", 2, 50.0, None),
            ("b", 2, 69.9, "transactional"),
            ("a", 4, 70.0, "navigational"),
        ],
    )
    assert collect_rows(presentation.build_leaderboard(top_queries)) == [
        (1, "a", 4, 70.0, True, 100.0, "high", "nav", "navigational"),
        (2, "b", 2, 69.9, True, 50.0, "medium", "trans", "transactional"),
        (3, "c", 2, 50.0, True, 50.0, "medium", "info", "—"),
        (4, "d", 1, 49.9, False, 25.0, "low", "info", "—"),
    ]
    rates = create_df(spark, "ctr_pct double", [(35.1,), (35.0,), (15.1,), (15.0,)])
    assert [tier for _, tier in collect_rows(presentation.with_ctr_tier(rates))] == [
        "high",
        "medium",
        "medium",
        "low",
    ]


def test_spikes_require_a_baseline_and_must_exceed_it(spark):
    zero_results_by_day = {1: 20, 2: 30, 3: 38, 11: 90, 20: 0, 27: 1}
    daily_counts = create_df(
        spark,
        "query_date date, total_queries long, zero_result_queries long",
        [(january_date(day), 100, count) for day, count in zero_results_by_day.items()],
    )
    spikes = zero_results.zero_result_spikes(daily_counts)
    assert_same_rows(
        spikes, [(january_date(3), 100, 0.38, 0.25), (january_date(27), 100, 0.01, 0.0)]
    )


def test_statement_times_are_rounded_using_their_decimal_representation(spark):
    timings = [(1, 1.005), (0, 2.5), (1, 2.5), (4, 1e300)]
    stats = [
        {"statement_id": n, "calls": calls, "total_exec_time": ms}
        for n, (calls, ms) in enumerate(timings)
    ]
    slowest = statements.slowest_statements(
        create_input_df(spark, "statement_stats", stats)
    )
    assert collect_rows(slowest.select("statement_id", "avg_ms", "total_ms")) == [
        (3, 2.5e299, 1e300),
        (1, None, 3.0),
        (2, 2.5, 3.0),
        (0, 1.01, 1.0),
    ]
