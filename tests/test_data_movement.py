"""Check that staging and feed merges minimize shuffles of wide rows and still write correct results."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from querywake.plans import marts, specs
from querywake.sources import tables
from tests.compare import assert_same_rows, list_data_files, get_physical_plan, settings
from tests.logs import (
    NOON,
    parse_utc,
    make_click,
    create_input_df,
    create_input_tables,
    make_query,
    session,
    user,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
DECEMBER = parse_utc("2024-12-05")
JANUARY = parse_utc("2025-01-10")


def get_ids_per_file(table):
    return sorted(
        sorted(pq.ParquetFile(path).read()["query_id"].to_pylist())
        for path in list_data_files(table.path)
    )


def create_queries_table(warehouse, rows):
    table = warehouse.table(specs.QUERIES)
    table.replace(create_input_df(warehouse.spark, "queries", rows))
    return table


@pytest.mark.parametrize("since", [None, NOON.date()])
def test_staging_shuffles_query_text_once(spark, warehouse, monkeypatch, since):
    plans, original_writer = [], tables.signed_writer
    monkeypatch.setattr(
        tables,
        "signed_writer",
        lambda df: plans.append(get_physical_plan(df)) or original_writer(df),
    )
    input_tables = create_input_tables(
        spark,
        users=[user(1)],
        sessions=[session(1)],
        queries=[make_query(1)],
        click_events=[make_click(1, 1)],
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert marts.rebuild_staging(input_tables, warehouse, since).count() == 1
    assert (
        len(re.findall(r"\) Exchange\nInput .*query_text_normalized", "".join(plans)))
        == 1
    )


def test_staging_by_date_matches_plain_joins_with_duplicate_null_and_unmatched_keys(
    spark,
):
    queries = [
        make_query(1),
        make_query(1),
        make_query(1, session_id=2, user_id=2),
        make_query(2),
        make_query(5000),
        make_query(None),
    ]
    queries += [
        make_query(3, submitted_at=None),
        make_query(4, user_id=None),
        make_query(5, session_id=None),
        make_query(6, user_id=9),
    ]
    input_tables = create_input_tables(
        spark,
        users=[
            user(1),
            user(2),
            user(2, device_type="mobile"),
            user(None, device_type=None),
        ],
        sessions=[session(1, platform=None), session(2), session(2)],
        queries=queries,
        click_events=[
            make_click(1, 1, dwell_time_ms=5),
            make_click(2, 1),
            make_click(2, 1),
            make_click(3, None),
            make_click(4, 3),
        ],
    )
    staged_by_date = marts.stage(input_tables, by_date=True).toArrow()
    assert len(staged_by_date) == 11
    assert_same_rows(staged_by_date, marts.stage(input_tables))


def test_staging_distributes_skewed_session_across_tasks(spark, warehouse):
    queries_df = (
        spark.range(40_000)
        .toDF("query_id")
        .crossJoin(create_input_df(spark, "queries", [make_query(1)]).drop("query_id"))
    )
    input_tables = create_input_tables(
        spark, users=[user(1)], sessions=[session(1)]
    ).replacing(queries=queries_df)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        marts.rebuild_staging(input_tables, warehouse)
    rows_per_file = list(
        map(len, get_ids_per_file(warehouse.table(specs.STAGED_QUERIES)))
    )
    assert sum(rows_per_file) == 40_000 and max(rows_per_file) < 10_000
