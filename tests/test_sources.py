"""Tests for reading input tables from files and databases, and for CSV reads and writes."""

import csv
import json
import random
import uuid
from contextlib import closing

import pyarrow.parquet as pq
import pytest

from querywake import read_tables
from querywake.catalog import behaviour
from querywake.plans.specs import DAILY_SUMMARY, LOG_TABLES
from querywake.schemas import (
    INT,
    LOG_SCHEMAS,
    STRING,
    SchemaMismatchError,
    build_schema,
)
from querywake.sources.csv_files import read_csv, write_csv, write_csv_file
from querywake.sources.event_logs import read_statement_stats
from tests.compare import assert_same_rows, collect_rows, settings, create_df
from tests.logs import (
    SAMPLE_LOG,
    create_arrow_table,
    create_input_df,
    user,
    write_input_tables,
)


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_read_tables_is_consistent_across_file_formats(
    spark, awkward_folder, tmp_path, file_format
):
    original = read_tables(spark, awkward_folder)
    for name in ("queries", "search_results", "term_interest"):
        path = str(tmp_path / f"{name}.{file_format}")
        if file_format == "csv":
            write_csv(original[name], path)
        else:
            original[name].write.save(
                path, file_format, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
            )
        assert_same_rows(
            read_tables(spark, str(tmp_path), file_format, verify=True)[name],
            original[name],
        )


def test_schema_validation_reports_missing_and_mistyped_columns(spark, tmp_path):
    users = create_arrow_table("users", [user(1)]).drop_columns(["country_code"])
    pq.write_table(
        users.set_column(0, "user_id", [["one"]]), tmp_path / "users.parquet"
    )
    with pytest.raises(
        SchemaMismatchError,
        match="user_id is string, not bigint; country_code is missing",
    ):
        read_tables(spark, str(tmp_path)).snapshot("users")


def test_report_fails_after_input_column_is_renamed(spark, tmp_path):
    folder = write_input_tables(tmp_path, **SAMPLE_LOG)
    assert behaviour.zero_result_daily(spark, folder).count() == 3
    renamed = create_arrow_table("queries", SAMPLE_LOG["queries"]).rename_columns(
        {"result_count": "hits"}
    )
    pq.write_table(renamed, tmp_path / "queries.parquet")
    with pytest.raises(SchemaMismatchError, match="result_count is missing"):
        behaviour.zero_result_daily(spark, folder)


def test_snapshot_ignores_files_appended_later(spark, tmp_path):
    path = str(tmp_path / "users.parquet")
    create_input_df(spark, "users", [user(1)]).write.parquet(path)
    tables = read_tables(spark, str(tmp_path))
    snapshot = tables.snapshot("users")
    create_input_df(spark, "users", [user(2)]).write.mode("append").parquet(path)
    assert (snapshot.users.count(), tables.reopened().users.count()) == (1, 2)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("line_breaks", ["", "\r\n"])
def test_csv_round_trip_preserves_arbitrary_text(
    spark, tmp_path, line_end, line_breaks
):
    # Fuzz with deliberately malformed strings built from tokens that are special to CSV parsers.
    rng = random.Random(0)
    tokens = [
        '"',
        ",",
        "\\",
        *line_breaks,
        " ",
        "\t",
        "\0",
        "#",
        "'",
        "a",
        "null",
        "😀",
        "\N{BYTE ORDER MARK}",
    ]
    texts = [
        None,
        "",
        "x" * 200_000,
        *("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(5000)),
    ]
    rows = [(text, i, texts[-i]) for i, text in enumerate(texts)]
    df = create_df(spark, "first string, n int, last string", rows)
    if line_end == "\n":
        write_csv(df, str(tmp_path / "texts"), rows_per_file=500)
    else:
        records = [
            ",".join(
                "" if v is None else '"' + str(v).replace('"', '""') + '"' for v in row
            )
            for row in rows
        ]
        (tmp_path / "texts").write_bytes(
            line_end.join(["first,n,last", *records, ""]).encode()
        )
    assert_same_rows(read_csv(spark, str(tmp_path / "texts"), df.schema), rows)


def test_write_csv_file_uses_minimal_quoting_and_overwrites_existing_file(
    spark, tmp_path
):
    path = tmp_path / "report.csv"
    path.write_text("old")
    texts = [None, "", " a\\b ", 'say "hi"', "a,b", "a\nb"]
    write_csv_file(
        create_df(spark, "n int, text string", enumerate(texts)).orderBy("n"), str(path)
    )
    assert (
        path.read_bytes()
        == b'n,text\n0,\n1,""\n2, a\\b \n3,"say ""hi"""\n4,"a,b"\n5,"a\nb"\n'
    )
    assert list(tmp_path.iterdir()) == [path]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_infers_types_and_drops_empty_records(spark, tmp_path, line_end):
    path = tmp_path / "report.csv"
    path.write_bytes(
        line_end.join(["text,n,rate", "0042,1,0.5", ",,", '"",,', "", "7,,"]).encode()
    )
    df = read_csv(spark, str(path), text_columns=["text"])
    assert collect_rows(df) == [("0042", 1, 0.5), ("7", None, None)]


def test_large_crlf_csv_without_multiline_fields_is_split_into_partitions(
    spark, tmp_path
):
    rows = [(f'term, "{i}"', "informational") for i in range(2000)]
    with open(tmp_path / "tracked_terms.csv", "w", newline="") as file:
        csv.writer(file).writerows([("term", "query_category"), *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        terms_df = read_tables(spark, str(tmp_path), "csv").tracked_terms
        assert terms_df.rdd.getNumPartitions() > 4
        assert_same_rows(terms_df, rows)


def test_read_csv_matches_schema_columns_by_header_name(spark, tmp_path):
    path = tmp_path / "report.csv"
    path.write_text("extra,n,text\nx,1,007\n")
    assert collect_rows(
        read_csv(spark, str(path), build_schema(text=STRING, n=INT))
    ) == [("007", 1)]
    with pytest.raises(SchemaMismatchError, match="lacks size"):
        read_csv(spark, str(path), build_schema(text=STRING, size=INT))


def test_read_csv_reports_missing_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_csv(spark, str(tmp_path / "absent.csv"))


def execute(spark, url, sql):
    with closing(
        spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    ) as connection:
        connection.createStatement().execute(sql)


def test_statement_stats_aggregate_call_count_and_duration_from_event_logs(
    spark, tmp_path
):
    def make_log_line(event_type, execution_id, timestamp, **fields):
        name = (
            f"org.apache.spark.sql.execution.ui.SparkListenerSQLExecution{event_type}"
        )
        return json.dumps(
            {"Event": name, "executionId": execution_id, "time": timestamp, **fields}
        )

    # Synthetic event logs: one truncated mid-line, and one that rolled over during a statement.
    logs = {
        "app-1.inprogress": [
            make_log_line("Start", 0, 100, description="load"),
            make_log_line("End", 0, 130),
            make_log_line("Start", 1, 140, description="unfinished"),
            make_log_line("End", 1, 150)[:-20],
        ],
        "eventlog_v2_app-2/events_1_app-2": [
            make_log_line("Start", 0, 500, description="load", rootExecutionId=0),
            make_log_line("Start", 1, 501, description="nested", rootExecutionId=0),
        ],
        "eventlog_v2_app-2/events_2_app-2": [
            make_log_line("End", 1, 502),
            make_log_line("End", 0, 512),
        ],
    }
    for name, lines in logs.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines))
    assert collect_rows(
        read_statement_stats(spark, str(tmp_path)).drop("statement_id")
    ) == [("load", 2, 42.0, None)]
