"""Tests that successive jobs on a shared warehouse produce the same state as a full rebuild."""

from datetime import date

import pytest

from querywake.catalog.defaults import RUN_DATE
from querywake.plans import build, specs
from tests.compare import collect_rows
from tests.logs import parse_utc, create_input_tables, make_query, session, user

JANUARY = parse_utc("2025-01-10")
LATER = parse_utc("2025-02-27")
MART_INPUTS = ("users", "sessions", "queries", "click_events")


def create_minimal_log(spark, **rows):
    return create_input_tables(
        spark, **({"users": [user(1)], "sessions": [session(1)]} | rows)
    )


def read_daily_summary(warehouse, *columns):
    return sorted(
        collect_rows(warehouse.table(specs.DAILY_SUMMARY).read().select(*columns))
    )


def test_second_build_includes_late_arriving_session(spark, warehouse):
    queries = [make_query(1), make_query(2, session_id=2)]
    build.build_and_test(
        create_minimal_log(spark, queries=queries), warehouse, RUN_DATE
    )
    complete_log = create_minimal_log(
        spark, queries=queries, sessions=[session(1), session(2)]
    )
    build_results = build.build_and_test(complete_log, warehouse, RUN_DATE)
    assert read_daily_summary(warehouse, "total_queries") == [(2,)]
    assert collect_rows(
        warehouse.table(specs.TOP_QUERIES).read().select("search_volume")
    ) == [(2,)]
    assert collect_rows(
        build_results.filter("name LIKE '%matches_views'").select("status")
    ) == [("pass",)]
