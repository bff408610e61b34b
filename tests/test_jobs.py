"""Tests for batch job outputs and for job behavior on rerun or interruption."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from querywake import read_tables
from querywake.catalog import get_sql_definitions
from querywake.catalog.defaults import AS_OF, RUN_DATE
from querywake.plans import build, cleaning, extracts, marts, specs
from querywake.plans.dashboard import export_dashboard
from querywake.plans.reports import write_reports
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    collect_rows,
)
from tests.logs import (
    SAMPLE_LOG,
    SAMPLE_LOG_AS_OF,
    parse_utc,
    make_click,
    make_event,
    create_input_tables,
    make_query,
    result,
    session,
    user,
)

SQL_DEFINITIONS = get_sql_definitions()


def create_minimal_log(spark, **rows):
    return create_input_tables(
        spark, **({"users": [user(1)], "sessions": [session(1)]} | rows)
    )


def test_mart_upserts_preserve_rows_absent_from_later_runs(spark, warehouse):
    for log, run_date in (
        (create_input_tables(spark, **SAMPLE_LOG), SAMPLE_LOG_AS_OF.date()),
        (create_minimal_log(spark, queries=[make_query(1)]), RUN_DATE),
    ):
        marts.upsert_daily_summary(marts.stage(log), warehouse)
        marts.upsert_top_queries(marts.stage(log), warehouse, run_date)
    assert warehouse.table(specs.DAILY_SUMMARY).read().count() == 4
    window_counts = (
        warehouse.table(specs.TOP_QUERIES).read().groupBy("window_end").count()
    )
    assert_same_rows(window_counts, [(SAMPLE_LOG_AS_OF.date(), 2), (RUN_DATE, 1)])


def test_groups_with_null_device_type_are_quarantined(spark, warehouse):
    log = create_minimal_log(
        spark, users=[user(1, device_type=None)], queries=[make_query(1)]
    )
    marts.upsert_device_breakdown(marts.stage(log), warehouse)
    assert warehouse.table(specs.DEVICE_BREAKDOWN).read().isEmpty()
    rejected = warehouse.quarantined(specs.DEVICE_BREAKDOWN.name)
    assert collect_rows(rejected.select("query_count", "reason")) == [
        (1, "missing_device_type")
    ]


def test_written_reports_are_complete_and_overwrite_previous_output(
    spark, awkward_folder, tmp_path
):
    write_reports(create_input_tables(spark, **SAMPLE_LOG), str(tmp_path), AS_OF)
    reports = write_reports(read_tables(spark, awkward_folder), str(tmp_path), AS_OF)
    assert len(reports) == 8
    for name, report in reports.items():
        assert_matches_sql(report, awkward_folder, SQL_DEFINITIONS[name])


def test_dashboard_export_matches_expected_csv_files(spark, tmp_path):
    for _ in range(2):
        export_dashboard(
            create_input_tables(spark, **SAMPLE_LOG), str(tmp_path), SAMPLE_LOG_AS_OF
        )
    assert {
        path.name: path.read_text().splitlines() for path in tmp_path.iterdir()
    } == {
        "data_top_queries.csv": [
            "query_text_normalized,searches,ctr_pct,query_category",
            "red shoes,3,166.7,transactional",
            "mail,1,100.0,navigational",
            "red shoes price,1,0.0,transactional",
            "red shoes review,1,0.0,transactional",
        ],
        "data_daily.csv": [
            "day,queries,zero_pct",
            "2024-01-02,3,33.3",
            "2024-01-09,2,0.0",
            "2024-01-10,1,0.0",
        ],
        "data_position_bias.csv": [
            "position,shown,clicks,ctr_pct",
            "1,5,3,60.0",
            "2,5,2,40.0",
            "3,5,1,20.0",
        ],
        "data_dwell.csv": ["bucket,clicks"]
        + [
            f"{bucket},1"
            for bucket in (
                "No return",
                "Under 5s",
                "5-30s",
                "30s-2min",
                "2-10min",
                "Over 10min",
            )
        ],
        "data_depth.csv": ["depth,sessions", "1,3", "3,1"],
        "data_devices.csv": ["device_type,queries", "desktop,4", "mobile,2"],
        "data_kpis.csv": [
            "total_queries,overall_ctr,zero_result_rate,abandonment_rate",
            "9,100.0,11.1,25.0",
        ],
    }


def test_cleaning_publishes_typed_rows_and_quarantines_raw_rejects(spark, warehouse):
    events = [
        make_event(1, 1, result_count="3"),
        make_event(2, 1, result_count=" 4 "),
        make_event(3, 1, result_count="n/a"),
    ]
    cleaning.clean_query_feed(
        create_input_tables(spark, query_feed=events * 2), warehouse
    )
    assert collect_rows(
        warehouse.table(specs.CLEAN_QUERY_FEED)
        .read()
        .select("event_id", "result_count")
    ) == [(2, 4)]
    rejected = warehouse.quarantined(specs.CLEAN_QUERY_FEED.name).select(
        "result_count", "reason"
    )
    assert_same_rows(rejected, [("3", "superseded"), ("n/a", "bad_number")])


def test_extracts_are_sorted_within_files(spark, awkward_folder, warehouse):
    queries = read_tables(spark, awkward_folder).queries
    for write_extract in (
        extracts.write_queries_by_day,
        extracts.store_ctr_extract,
        extracts.store_zero_result_extract,
    ):
        write_extract(queries, warehouse)
    for name, column, descending in (
        ("queries", "query_text_normalized", False),
        ("ctr_extract", "submitted_at", True),
        ("zero_result_extract", "submitted_at", True),
    ):
        values_per_file = [
            pq.ParquetFile(path).read()[column].to_pylist()
            for path in list_data_files(warehouse.table_path(name))
        ]
        assert values_per_file and all(
            values == sorted(values, reverse=descending) for values in values_per_file
        )


def test_build_uses_cleaned_rows_and_applies_corrections(spark, warehouse):
    rows = {
        "sessions": [session(1, platform=" Web "), session(2, platform="kiosk")],
        "queries": [
            make_query(1),
            make_query(2, session_id=2),
            make_query(3, submitted_at=parse_utc("2025-02-24")),
        ],
        "search_results": [result(1, 1)],
        "click_events": [make_click(1, 1), make_click(2, 1, dwell_time_ms=-1)],
    }
    build.build_and_test(create_minimal_log(spark, **rows), warehouse, RUN_DATE)
    correction = make_event(1, 1, result_count="0", received_at=parse_utc("2025-02-28"))
    build_results = build.build_and_test(
        create_minimal_log(spark, **rows, query_feed=[correction]), warehouse, RUN_DATE
    )

    summary = spark.sql(
        "SELECT total_queries, zero_result_queries, total_clicks FROM mart_daily_search_summary"
    )
    assert_same_rows(summary, [(1, 0, 0), (1, 1, 1)])
    results_by_name = {
        name: (row_count, status)
        for _, _, name, row_count, status in collect_rows(build_results)
    }
    assert results_by_name["stg_sessions"] == (1, "built")
    assert results_by_name["sessions.platform.accepted_values"] == (2, "warn")
    assert results_by_name["stg_sessions.platform.accepted_values"] == (0, "pass")
    assert results_by_name["zero_result_spikes"] == (1, "warn")


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_built_models_pass_data_quality_checks(spark, request, warehouse, tables):
    source = read_tables(spark, request.getfixturevalue(f"{tables}_folder"))
    build_results = build.build_and_test(source, warehouse, RUN_DATE)
    assert build_results.filter(F.col("status") == "built").count() == 5
    assert build_results.filter(F.col("status") == "fail").isEmpty()
