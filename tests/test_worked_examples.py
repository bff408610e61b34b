"""Tests for reports against hand-computed results. Each case covers a tie, a null or a boundary value."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from querywake.catalog import get_queries
from tests.compare import assert_same_rows, collect_rows
from tests.logs import (
    NOON,
    parse_utc,
    make_click,
    make_event,
    make_query,
    result,
    session,
    user,
    write_input_tables,
)

TODAY = NOON.date()


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **rows_by_table: get_queries()[name](
        spark, write_input_tables(tmp_path, **rows_by_table)
    )


def test_clicks_per_query_counts_null_dwell_clicks_but_excludes_them_from_average(run):
    duplicate_clicks = [make_click(1, 1, dwell_time_ms=10)] * 2
    clicks = [
        *duplicate_clicks,
        make_click(2, 1, dwell_time_ms=15),
        make_click(3, 1),
        make_click(4, 2),
    ]
    assert_same_rows(
        run("clicks_per_query", click_events=clicks),
        [(1, 3, 12.5, 15), (2, 1, None, None)],
    )


def test_session_stats_include_empty_sessions_and_use_max_position_as_depth(run):
    queries = [
        make_query(1, submitted_at=seconds_after_noon(9)),
        make_query(2, query_position=7),
        make_query(3, session_id=9),
    ]
    clicks = [make_click(1, 1), make_click(1, 1), make_click(2, 2), make_click(3, 3)]
    actual_df = run(
        "session_stats",
        sessions=[session(1), session(2)],
        queries=queries,
        click_events=clicks,
    )
    assert_same_rows(
        actual_df,
        [(1, 2, 2, 7, NOON, seconds_after_noon(9)), (2, 0, 0, None, None, None)],
    )


def test_reformulations_require_previous_query_and_whole_word_category_suffix(run):
    cases = [
        ("shoes price", "transactional"),
        (" Shoes PRICE\t", "transactional"),
        ("shoes price", "Transactional"),
        ("shoes guide", None),
        ("guide", None),
        (None, None),
    ]
    events = [
        make_event(n, n, query_text=text, query_category=category)
        for n, (text, category) in enumerate(cases, start=1)
    ]
    actual_df = run(
        "link_reformulations", query_feed=[*events, make_event(7, 7, session_id=None)]
    )
    parent_ids = [None, 1, None, 3, None, None]
    assert_same_rows(
        actual_df,
        [
            (n, 1, parent_id is not None, parent_id)
            for n, parent_id in enumerate(parent_ids, start=1)
        ],
    )


def test_last_click_flag_includes_all_queries_tied_at_max_position(run):
    positions = {1: (1, 1), 2: (1, 3), 3: (1, 3), 4: (2, 1), 5: (2, 2)}
    queries = [
        make_query(n, session_id=session_id, query_position=position)
        for n, (session_id, position) in positions.items()
    ]
    actual_df = run(
        "flag_last_clicks",
        queries=queries,
        click_events=[make_click(n, n) for n in (1, 2, 2, 3, 4, 9)],
    )
    expected = [
        (1, 1, 1, False),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (4, 4, 2, False),
        (9, 9, None, None),
    ]
    assert_same_rows(actual_df, expected)


def test_expected_ctr_lift_is_null_when_expected_clicks_are_zero(run):
    results = [
        result(1, 1),
        result(2, 1),
        result(3, 1, rank=6),
        result(4, 1, rank=5000),
    ]
    actual_df = run(
        "expected_ctr",
        search_results=results,
        click_events=[make_click(1, 1), make_click(1, 1)],
    )
    rank_6_ctr = 0.42 / math.e**2
    expected = [
        (1, 2, 1, 0.42, 0.84, 1 / 0.84),
        (6, 1, 0, rank_6_ctr, rank_6_ctr, 0.0),
        (5000, 1, 0, 0.0, 0.0, None),
    ]
    assert_same_rows(actual_df, expected)


def test_click_status_is_first_failed_validation_rule(run):
    cases = [
        ({"query_id": 9, "result_id": 9}, "unknown_query"),
        ({"result_id": 9, "user_id": 2}, "unknown_result"),
        ({"result_id": 2, "user_id": 2}, "wrong_result"),
        ({"user_id": 2, "dwell_time_ms": -1}, "wrong_user"),
        (
            {"clicked_at": seconds_after_noon(-1e-6), "dwell_time_ms": -1},
            "before_query",
        ),
        ({"dwell_time_ms": -1}, "negative_dwell"),
        ({"dwell_time_ms": 0}, "valid"),
    ]
    clicks = [
        *(make_click(n, 1) | overrides for n, (overrides, _) in enumerate(cases)),
        *[make_click(50, 1)] * 3,
    ]
    tables = {
        "queries": [make_query(1)],
        "search_results": [result(1, 1), result(2, 2)],
        "click_events": clicks,
    }
    expected = [
        *((n, 1, status) for n, (_, status) in enumerate(cases)),
        (50, 3, "valid"),
    ]
    assert_same_rows(run("clean_click_events", **tables), expected)


def test_foreign_keys_are_checked_independently_and_skip_nulls(run):
    actual_df = run(
        "foreign_key_tests",
        users=[user(1)],
        sessions=[session(1, user_id=9)],
        queries=[
            make_query(1, parent_query_id=1),
            make_query(2, parent_query_id=7),
            make_query(3),
        ],
        click_events=[make_click(1, 8), make_click(1, 8), make_click(2, 1)],
    )
    expected = [
        ("sessions", "user_id", "users", 1, 1, 1),
        ("queries", "session_id", "sessions", 3, 0, 0),
        ("queries", "user_id", "users", 3, 0, 0),
        ("queries", "parent_query_id", "queries", 2, 1, 1),
        ("search_results", "query_id", "queries", 0, 0, 0),
        ("click_events", "query_id", "queries", 3, 2, 1),
        ("click_events", "result_id", "search_results", 3, 3, 1),
        ("click_events", "user_id", "users", 3, 0, 0),
    ]
    assert_same_rows(actual_df, expected)


def test_most_active_users_share_rank_on_ties_and_bucket_by_clock_hour(run):
    user_offsets = [(1, 0), (1, 3599), (2, 3599), (2, 3600), (3, 0)]
    queries = [
        make_query(n, user_id=user_id, submitted_at=seconds_after_noon(seconds))
        for n, (user_id, seconds) in enumerate(user_offsets)
    ]
    actual_df = run(
        "busiest_users",
        queries=queries,
        click_events=[make_click(1, 0), make_click(2, 0)],
    )
    assert_same_rows(
        actual_df, [(1, 2, 1, 2, 0.5, 1), (2, 2, 2, 1, 0.0, 1), (3, 1, 1, 1, 0.0, 3)]
    )


def test_arrival_delays_use_calendar_days_and_count_duplicates(run):
    timestamps = ["2025-02-24 23:59:59", "2025-02-25 00:00", "2025-02-22", "2025-02-26"]
    queries = [
        make_query(n, submitted_at=parse_utc(ts), received_at=parse_utc("2025-02-25"))
        for n, ts in enumerate(timestamps)
    ]
    actual_df = run(
        "arrival_delays",
        queries=queries,
        query_feed=[make_event(1, 1, submitted_at=None)] * 2,
    )
    assert_same_rows(
        actual_df,
        [("queries", TODAY, 4, 2, 1, 4, 3), ("query_feed", TODAY, 2, 0, 0, 0, None)],
    )


def test_latency_bucket_lower_bound_is_inclusive(run):
    queries = [
        make_query(n, response_time_ms=ms)
        for n, ms in enumerate([99, 100, 199, 9000, None, -1])
    ]
    actual_df = run(
        "abandonment_by_latency",
        queries=[*queries, make_query(9, result_count=0)],
        click_events=[make_click(1, 1)],
    )
    assert collect_rows(actual_df) == [
        (0, 1, 1, 1.0),
        (100, 2, 1, 0.5),
        (3200, 1, 1, 1.0),
        (None, 2, 2, 1.0),
    ]


def test_relevance_lift_uses_per_rank_ctr_as_baseline(run):
    impressions = [
        (1, Decimal("0.9")),
        (1, Decimal("0.8999")),
        (2, Decimal("0.9999")),
        (3, None),
    ]
    results = [
        result(n, 1, rank=rank, relevance_score=score)
        for n, (rank, score) in enumerate(impressions)
    ]
    actual_df = run(
        "relevance_click_lift",
        search_results=results,
        click_events=[make_click(1, 1, result_id=0)] * 2,
    )
    assert_same_rows(
        actual_df,
        [
            (0.9, 2, 1, 0.5, 2.0, 1.5),
            (0.8, 1, 0, 0.5, 0.0, 1.0),
            (None, 1, 0, 0.0, None, 3.0),
        ],
    )


def test_session_outcome_rates_exclude_sessions_without_queries(run):
    sessions = [*(session(n, session_source="direct") for n in (1, 2, 3)), session(4)]
    queries = [make_query(1), make_query(2), make_query(3, session_id=2)]
    clicks = [make_click(1, 1), make_click(2, 2)]
    actual_df = run(
        "session_outcomes_by_source",
        sessions=sessions,
        queries=queries,
        click_events=clicks,
    )
    assert_same_rows(
        actual_df,
        [("direct", "web", 3, 2, 1, 1.5, 0.5), (None, "web", 1, 0, 0, None, None)],
    )


def test_first_click_ties_are_broken_by_lowest_id(run):
    results = [result(1, 1), result(2, 1, rank=4), result(3, 2, rank=2)]
    clicks = [
        *(
            make_click(1, 1, clicked_at=seconds_after_noon(-1)),
            make_click(2, 1, result_id=2),
            make_click(3, 1),
        ),
        *(
            make_click(4, 2, result_id=3, clicked_at=seconds_after_noon(2.5)),
            make_click(5, 3),
        ),
    ]
    queries = [
        make_query(1),
        make_query(2),
        make_query(3),
        make_query(4, result_count=0),
    ]
    actual_df = run(
        "first_click_quality",
        queries=queries,
        search_results=results,
        click_events=clicks,
    )
    assert_same_rows(actual_df, [(TODAY, 3, 2, (1 / 4 + 1 / 2) / 3, 1.25)])


def test_pogo_sticking_requires_strictly_later_click_on_different_result(run):
    clicks = [
        *(
            make_click(1, 1, dwell_time_ms=4999),
            make_click(2, 1, dwell_time_ms=5000),
            make_click(3, 1),
        ),
        make_click(4, 1, result_id=99, clicked_at=seconds_after_noon(1)),
        *(
            make_click(5, 2, result_id=2, dwell_time_ms=-1),
            make_click(6, 2),
            make_click(7, 2, result_id=2, clicked_at=seconds_after_noon(1)),
        ),
    ]
    actual_df = run(
        "pogo_sticking",
        search_results=[result(1, 1, domain="a"), result(2, 2)],
        click_events=clicks * 2,
    )
    assert_same_rows(actual_df, [("a", 4, 1, 1, 0.25), (None, 2, 1, 0, 0.0)])


def test_segment_kpis_distinguish_null_values_from_subtotals(run):
    queries = [
        make_query(1),
        make_query(2, result_count=0),
        make_query(3, user_id=2),
        make_query(4, user_id=2, result_count=None),
    ]
    actual_df = run(
        "kpis_by_segment",
        users=[user(1, country_code="NZ"), user(2)],
        sessions=[session(1)],
        queries=[*queries, make_query(5, session_id=9)],
        click_events=[make_click(1, 1), make_click(2, 1)],
    )
    other_groups = [
        (0, "desktop", "web"),
        (1, "desktop", None),
        (2, None, "web"),
        (3, None, None),
    ]
    country_groups = [
        (0, "NZ", 2, 1, 0.5, 0.5, 0.0),
        (0, None, 2, 1, 0.0, 0.0, 0.5),
        (4, None, 4, 2, 0.25, 0.25, 0.25),
    ]
    expected = [
        (high_bit + low_bits, country, *dimensions, *metrics)
        for high_bit, country, *metrics in country_groups
        for low_bits, *dimensions in other_groups
    ]
    assert_same_rows(actual_df, expected)


def test_chain_final_query_is_selected_by_max_depth_then_timestamp_then_id(run):
    queries = [
        make_query(1, "root", result_count=0, submitted_at=seconds_after_noon(99)),
        *(
            make_query(
                n, f"try {n}", parent_query_id=1, submitted_at=seconds_after_noon(s)
            )
            for n, s in ((2, 5), (3, 5), (4, 1))
        ),
        *(
            make_query(5),
            make_query(6, parent_query_id=77),
            make_query(7, "other"),
            make_query(8, "last", parent_query_id=7),
        ),
    ]
    actual_df = run("chain_outcomes", queries=queries, click_events=[make_click(1, 4)])
    assert_same_rows(
        actual_df,
        [(1, "root", 4, 2, 1, 2, 3, "try 3"), (7, "other", 2, 2, 0, None, 8, "last")],
    )


def test_zero_result_recovery_requires_strictly_later_clicked_query_in_same_session(
    run,
):
    zero_result_fields = {"text": "shose", "result_count": 0}
    queries = [
        *(
            make_query(1, **zero_result_fields),
            make_query(
                2,
                **zero_result_fields,
                submitted_at=seconds_after_noon(5),
                parent_query_id=2,
            ),
        ),
        *(
            make_query(3, **zero_result_fields, session_id=2, user_id=2),
            make_query(4, "shose", result_count=None),
        ),
        *(
            make_query(n, parent_query_id=1, submitted_at=seconds_after_noon(5))
            for n in (5, 6)
        ),
    ]
    actual_df = run(
        "zero_result_recovery",
        queries=queries,
        click_events=[make_click(1, 5), make_click(2, 6)],
    )
    assert_same_rows(actual_df, [("shose", 4, 3, 2, 1, 1, 1 / 3)])


def test_volume_by_hour_starts_week_on_monday_at_midnight(run):
    sunday_night = parse_utc("2025-02-23 23:59:59")
    last_hour_queries = [
        make_query(n, submitted_at=sunday_night, response_time_ms=ms)
        for n, ms in enumerate([1, 4, None])
    ]
    actual_df = run(
        "volume_by_hour",
        queries=[
            *last_hour_queries,
            make_query(9, submitted_at=parse_utc("2025-02-24")),
        ],
    )
    empty_hours = [
        (day, hour, 0, 0, None) for day in range(1, 8) for hour in range(24)
    ][1:-1]
    assert_same_rows(actual_df, [(1, 0, 1, 1, None), *empty_hours, (7, 23, 3, 1, 2.5)])


def test_domain_lift_uses_average_clicks_per_rank_as_baseline(run):
    impressions = [("a", 1), ("a", 2), (None, 1), ("b", 2)]
    results = [
        result(n, 1, domain=domain, rank=rank)
        for n, (domain, rank) in enumerate(impressions, start=1)
    ]
    actual_df = run(
        "domain_click_lift",
        search_results=results,
        click_events=[make_click(n, 1) for n in (1, 2, 3, 3)],
    )
    assert_same_rows(
        actual_df,
        [
            ("a", 2, 3, 1.5, 2.0, 1.5),
            (None, 1, 0, 1.5, 0.0, 1.0),
            ("b", 1, 0, 0.0, None, 2.0),
        ],
    )


def test_interest_correlation_uses_observed_days_and_is_null_for_constant_interest(run):
    interest_by_term = {
        "Tea": [(23, 10), (24, 10), (24, 30), (25, 30), (26, None)],
        "flat": [(24, 5), (25, 5)],
    }
    searches = [("tea", 25), ("tea", 25), ("tea", 26), ("flat", 25)]
    actual_df = run(
        "interest_vs_volume",
        tracked_terms=[
            {"term": term, "query_category": "informational"}
            for term in ("Tea", "tea", "flat")
        ],
        term_interest=[
            {"term": term, "day": date(2025, 2, day), "interest": value}
            for term in interest_by_term
            for day, value in interest_by_term[term]
        ],
        queries=[
            make_query(n, text, submitted_at=parse_utc(f"2025-02-{day}"))
            for n, (text, day) in enumerate(searches)
        ],
    )
    assert_same_rows(
        actual_df, [("Tea", 3, 2, 0.866025), ("tea", 0, 0, None), ("flat", 2, 1, None)]
    )


def test_trending_term_coverage_uses_seven_day_window(run):
    monday = date(2025, 2, 17)
    term_rankings = [
        (1, " Tea", 4),
        (2, "tea", None),
        (2, "tea", 9),
        (1, "rare", None),
        (1, " ", 1),
    ]
    timestamps = [
        parse_utc(f"2025-02-{day_time}")
        for day_time in ("16 23:59:59", "17 00:00", "23 23:59:59", "24 00:00")
    ]
    actual_df = run(
        "trending_term_coverage",
        top_terms=[
            {"market_id": market_id, "term": term, "rank": rank, "refresh_date": monday}
            for market_id, term, rank in term_rankings
        ],
        queries=[
            make_query(n, "tea", submitted_at=ts, result_count=n % 2)
            for n, ts in enumerate(timestamps)
        ],
    )
    assert_same_rows(
        actual_df, [(monday, "tea", 2, 4, 2, 1), (monday, "rare", 1, None, 0, 0)]
    )
