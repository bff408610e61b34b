"""Tests for the streaming jobs with out-of-order data, crashes and replayed micro-batches."""

import random
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from querywake import read_tables
from querywake.catalog import get_sql_definitions
from querywake.operators.generic.shapes import cast_to_simple_types
from querywake.plans.marts import rebuild_staging
from querywake.plans.specs import DAILY_SUMMARY
from querywake.sources import batch_log
from querywake.streaming import (
    click_attribution,
    daily_summary,
    feed_ingest,
    top_queries,
    user_visits,
    zero_result_monitor,
)
from querywake.streaming.replay import replay, split_by_arrival
from querywake.streaming.runner import get_inbox_folder, read_inbox_stream, start_job
from tests.compare import (
    assert_same_rows,
    list_data_files,
    collect_rows,
    run_sql,
    settings,
)
from tests.logs import (
    NOON,
    parse_utc,
    make_click,
    make_event,
    create_input_df,
    create_input_tables,
    make_query,
    session,
    user,
)

# Job name -> (module, source tables, output table spec).
JOBS = {
    "stream_feed_ingest": (feed_ingest, ["query_feed"], feed_ingest.LATEST_QUERIES),
    "stream_daily_summary": (daily_summary, ["queries"], DAILY_SUMMARY),
    "stream_zero_result_monitor": (
        zero_result_monitor,
        ["queries"],
        zero_result_monitor.WINDOWS,
    ),
    "stream_click_attribution": (
        click_attribution,
        ["queries", "click_events"],
        click_attribution.ATTRIBUTED_QUERIES,
    ),
    "stream_user_visits": (user_visits, ["queries"], user_visits.VISIT_CHANGES),
    "stream_top_queries": (top_queries, ["queries"], top_queries.LEADERBOARD),
}


def write_shuffled_batch(folder, table_name, inbox, batch_index, parts):
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    shuffled_indices = random.Random(table_name).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    Path(inbox).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table.take(shuffled_indices[batch_index::parts]),
        f"{inbox}/delivery-{batch_index}.parquet",
    )


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_sql_after_out_of_order_data_and_batch_replay(
    spark, awkward_folder, warehouse, monkeypatch, name
):
    job, tables, spec = JOBS[name]
    start = (
        partial(job.start, log=read_tables(spark, awkward_folder))
        if job is daily_summary
        else job.start
    )

    def write_input_batch(batch_index):
        for table in tables:
            write_shuffled_batch(
                awkward_folder,
                table,
                get_inbox_folder(warehouse, table),
                batch_index,
                parts=3,
            )

    def process_available_data():
        streams = (
            read_inbox_stream(spark, get_inbox_folder(warehouse, table), table)
            for table in tables
        )
        start(*streams, warehouse).awaitTermination()

    def start_failing_job(job_name, stream_df, warehouse, apply_batch, interval):
        def apply_then_crash(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise OSError("made to fail after writing, before the batch is committed")

        return start_job(job_name, stream_df, warehouse, apply_then_crash, interval)

    write_input_batch(0)
    process_available_data()
    write_input_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patch.setattr(job, "start_job", start_failing_job)
        process_available_data()
    write_input_batch(2)
    process_available_data()

    expected = run_sql(awkward_folder, get_sql_definitions()[name])
    actual_df = (
        warehouse.batch_log(spec).read_combined()
        if spec.combine
        else warehouse.table(spec).read()
    )
    assert_same_rows(
        cast_to_simple_types(actual_df).select(*expected.column_names), expected
    )


def test_job_started_on_empty_inbox_processes_later_files(
    spark, awkward_folder, warehouse
):
    inbox = get_inbox_folder(warehouse, "queries")
    streaming_query = zero_result_monitor.start(
        read_inbox_stream(spark, inbox, "queries"), warehouse, interval="1 second"
    )
    try:
        read_tables(spark, awkward_folder).queries.write.mode("append").parquet(inbox)
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    expected = run_sql(
        awkward_folder, get_sql_definitions()["stream_zero_result_monitor"]
    )
    assert_same_rows(warehouse.table(zero_result_monitor.WINDOWS).read(), expected)


def test_monitor_limits_state_partitions_without_changing_session_config(
    spark, warehouse, monkeypatch
):
    def check_config_and_start(*args):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
        return start_job(*args)

    monkeypatch.setattr(zero_result_monitor, "start_job", check_config_and_start)
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        replay(
            zero_result_monitor.start,
            {"queries": create_input_df(spark, "queries", [make_query(1)])},
            warehouse,
            parts=1,
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    state_store_dirs = Path(warehouse.progress_path("zero_result_monitor")).glob(
        "state/0/[0-9]*"
    )
    assert len(list(state_store_dirs)) == zero_result_monitor.STATE_PARTITIONS


def test_daily_summary_merges_streamed_queries_with_nightly_staging(spark, warehouse):
    input_tables = create_input_tables(
        spark,
        users=[user(1)],
        sessions=[session(1)],
        queries=[make_query(1), make_query(2)],
    )
    rebuild_staging(input_tables, warehouse)
    daily_summary.apply_batch(
        warehouse,
        input_tables,
        create_input_df(spark, "queries", [make_query(2), make_query(3)]),
        batch_id=0,
    )
    assert collect_rows(
        warehouse.table(DAILY_SUMMARY).read().select("total_queries")
    ) == [(3,)]


def create_search_events_df(spark, queries, clicks):
    queries = create_input_df(spark, "queries", queries)
    clicks = create_input_df(spark, "click_events", clicks)
    return queries.unionByName(clicks, allowMissingColumns=True).select(
        *click_attribution.EVENTS.schema.names
    )


def test_click_attribution_deduplicates_redelivered_events(spark, warehouse):
    for batch_id in range(2):
        click_attribution.apply_batch(
            warehouse,
            create_search_events_df(spark, [make_query(1)], [make_click(1, 1)]),
            batch_id,
        )
    assert collect_rows(click_attribution.read_attributed_queries(warehouse)) == [
        (1, NOON, 1, NOON, False)
    ]


# Job name -> (factory for micro-batch n, (output column, expected values after six batches)).
SMALL_BATCHES = {
    "stream_click_attribution": (
        lambda spark, n: create_search_events_df(
            spark, [make_query(n)], [make_click(n, 0)]
        ),
        ("click_count", [6, 0, 0, 0, 0, 0]),
    ),
    "stream_feed_ingest": (
        lambda spark, n: create_input_df(
            spark, "query_feed", [make_event(n, n), make_event(100 + n, 0)]
        ),
        ("versions", [7, 1, 1, 1, 1, 1]),
    ),
    "stream_user_visits": (
        lambda spark, n: create_input_df(
            spark, "queries", [make_query(n, user_id=n), make_query(100 + n, user_id=0)]
        ),
        ("query_count", [7, 1, 1, 1, 1, 1]),
    ),
    "stream_top_queries": (
        lambda spark, n: create_input_df(
            spark,
            "queries",
            [make_query(n, f"text {n % 2}"), make_query(100 + n, "text 0")],
        ),
        ("search_volume", [9, 3]),
    ),
}


@pytest.mark.parametrize("name", SMALL_BATCHES)
def test_folder_count_and_write_volume_stay_bounded_and_replay_is_idempotent(
    spark, warehouse, monkeypatch, name
):
    monkeypatch.setattr(batch_log, "FOLD_WIDTH", 2)
    (job, _, spec), (make_batch, (column, expected)) = JOBS[name], SMALL_BATCHES[name]
    rows_written = {}
    for batch_id in (0, 1, 2, 3, 4, 4, 5):
        files_before = set(list_data_files(warehouse.root))
        job.apply_batch(warehouse, make_batch(spark, batch_id), batch_id)
        new_files = set(list_data_files(warehouse.root)) - files_before
        rows_written[batch_id] = sum(
            pq.read_metadata(path).num_rows for path in new_files
        )
        assert all(
            len(list(partition.glob("batch_id=*"))) <= 3
            for partition in Path(warehouse.root).glob("*/*=*")
        )
    # Compaction runs on every second batch. The other batches must write a constant number of rows.
    assert rows_written[5] == rows_written[3] == rows_written[1]
    actual_df = (
        warehouse.batch_log(spec).read_combined()
        if spec.combine
        else warehouse.table(spec).read()
    )
    assert_same_rows(actual_df.select(column), list(zip(expected)))


def test_late_arriving_query_merges_two_visits_across_midnight(spark, warehouse):
    def timestamp_at(offset_minutes):
        return parse_utc("2025-01-31 23:30") + timedelta(minutes=offset_minutes)

    for batch_id, offsets in enumerate([(-30, 0, 60, 91), (30,)]):
        batch_df = create_input_df(
            spark,
            "queries",
            [
                make_query(offset, submitted_at=timestamp_at(offset))
                for offset in offsets
            ],
        )
        user_visits.apply_batch(warehouse, batch_df, batch_id)
    expected = [
        (1, timestamp_at(-30), timestamp_at(60), 4, 0),
        (1, timestamp_at(91), timestamp_at(91), 1, 0),
    ]
    assert_same_rows(user_visits.read_visits(warehouse), expected)


def test_visit_can_span_multiple_days(spark, warehouse):
    timestamps = [
        parse_utc("2025-01-01") + timedelta(minutes=30 * i) for i in range(200)
    ]
    for batch_id, indices in enumerate([range(150), range(150, 200)]):
        batch_df = create_input_df(
            spark,
            "queries",
            [make_query(i, submitted_at=timestamps[i]) for i in indices],
        )
        user_visits.apply_batch(warehouse, batch_df, batch_id)
    assert collect_rows(user_visits.read_visits(warehouse)) == [
        (1, timestamps[0], timestamps[-1], 200, 0)
    ]


def test_batch_writes_only_changed_visits(spark, warehouse):
    hours = [parse_utc("2025-01-01") + timedelta(hours=hour) for hour in range(3)]
    for batch_id, timestamps in enumerate([hours, hours[:1], []]):
        batch_df = create_input_df(
            spark,
            "queries",
            [make_query(batch_id, submitted_at=ts) for ts in timestamps],
        )
        user_visits.apply_batch(warehouse, batch_df, batch_id)
    changelog = warehouse.batch_log(user_visits.VISIT_CHANGES)
    assert_same_rows(
        changelog.read_batch(1),
        [(1, hours[0], hours[0], 1, 0, -1), (1, hours[0], hours[0], 2, 0, 1)],
    )
    assert changelog.read_batch(2).isEmpty()


def test_split_by_arrival_returns_each_row_once_in_arrival_order(spark, awkward_folder):
    queries_df = read_tables(spark, awkward_folder).queries.select("received_at")
    batches = [
        sorted(collect_rows(batch_df)) for batch_df in split_by_arrival(queries_df, 4)
    ]
    assert all(batches)
    assert [row for batch in batches for row in batch] == sorted(
        collect_rows(queries_df)
    )


def test_history_cannot_be_replayed_twice(spark, warehouse):
    history = {"queries": create_input_df(spark, "queries", [make_query(1)])}
    replay(top_queries.start, history, warehouse, parts=1)
    with pytest.raises(FileExistsError):
        replay(top_queries.start, history, warehouse)
