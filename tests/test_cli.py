"""CLI tests that follow the steps in the README."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from querywake.cli import main
from querywake.plans import specs
from querywake.streaming.runner import get_inbox_folder
from querywake.streaming.top_queries import LEADERBOARD
from tests.compare import assert_same_rows
from tests.logs import SAMPLE_LOG, create_arrow_table, make_event, write_input_tables

AS_OF_ARG = "--as-of=2024-01-16T12:00"


@pytest.fixture
def source(tmp_path):
    return write_input_tables(
        tmp_path / "source",
        **SAMPLE_LOG,
        query_feed=[make_event(1, 900, session_id=10)],
    )


def test_list_queries_prints_named_queries(capsys):
    assert main(["list-queries"]) == 0
    assert "ctr_by_query" in capsys.readouterr().out


def test_run_builds_warehouse_for_downstream_jobs(spark, source, warehouse):
    source_args = [f"--source={source}", f"--warehouse={warehouse.root}"]
    in_place_args = [f"--source={warehouse.root}", f"--warehouse={warehouse.root}"]
    assert main(["run", *source_args, AS_OF_ARG], spark) == 0
    assert len(list(Path(warehouse.root, "dashboard").iterdir())) == 7

    assert main(["ingest-feed", *source_args, "--batch-id=first"], spark) == 0
    assert main(["load", *source_args], spark) == 0
    for command in ("compact", "reapply-feed"):
        assert main([command, f"--warehouse={warehouse.root}"], spark) == 0
    for command in ("catch-up", "backfill", "refresh-ctr", "profile"):
        assert main([command, *in_place_args], spark) == 0
    assert_same_rows(
        warehouse.table(specs.DAILY_SUMMARY).read().groupBy().sum("total_queries"),
        [(7,)],
    )
    assert warehouse.view(specs.DAILY_CTR).read().count() == 5


def test_query_accepts_as_of_and_saves_result(spark, source, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "top_queries",
                f"--source={source}",
                AS_OF_ARG,
                f"--save-to={output_path}",
            ],
            spark,
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_path).select("query"), [("mail",), ("red shoes",)]
    )


def test_stream_processes_available_files_and_stops(spark, warehouse):
    inbox = Path(get_inbox_folder(warehouse, "queries"))
    inbox.mkdir(parents=True)
    pq.write_table(
        create_arrow_table("queries", SAMPLE_LOG["queries"]), inbox / "delivery.parquet"
    )
    assert main(["stream", "top-queries", f"--warehouse={warehouse.root}"], spark) == 0
    assert warehouse.table(LEADERBOARD).read().count() == 6


def test_query_persists_tables_and_explains_plan(spark, source, warehouse, capsys):
    options = [f"--source={source}", f"--keep-in={warehouse.root}", "--explain"]
    assert main(["query", "clean_sessions", *options], spark) == 0
    assert "Physical Plan" in capsys.readouterr().out
    assert warehouse.table(specs.CLEAN_SESSIONS).read().count() == 5


def test_sql_resolves_source_tables_by_name(spark, source, tmp_path):
    output_path = str(tmp_path / "result")
    statement = "SELECT device_type, count(*) AS searches FROM Queries JOIN users USING (user_id) GROUP BY 1"
    assert (
        main(
            ["sql", statement, f"--source={source}", f"--save-to={output_path}"], spark
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(output_path), [("desktop", 4), ("mobile", 2)])


def test_check_fails_only_on_constraint_violations(
    spark, source, awkward_folder, capsys
):
    assert main(["check", f"--source={source}"], spark) == 0
    assert main(["check", f"--source={awkward_folder}"], spark) == 1
    assert "queries.session_id.foreign_key" in capsys.readouterr().out


def test_jobs_read_bucketed_tables_from_catalog(spark, source, warehouse, tmp_path):
    for _ in range(2):
        assert (
            main(
                [
                    "bucket",
                    f"--source={source}",
                    f"--warehouse={warehouse.root}",
                    "--database=by_id",
                ],
                spark,
            )
            == 0
        )
    assert (
        main(
            [
                "export",
                "--source=by_id",
                "--format=catalog",
                f"--output={tmp_path}/files",
                AS_OF_ARG,
            ],
            spark,
        )
        == 0
    )
    assert (tmp_path / "files" / "data_kpis.csv").read_text().splitlines()[
        1
    ] == "9,100.0,11.1,25.0"


@pytest.mark.parametrize(
    ("model", "rows"), [("click", 9), ("abandonment", 3), ("category", 3)]
)
def test_score_uses_previously_trained_model(
    spark, source, warehouse, tmp_path, model, rows
):
    path_args = [f"--source={source}", f"--warehouse={warehouse.root}"]
    output_path = str(tmp_path / "scores")
    assert main(["train", model, *path_args, "--as-of=2024-01-09"], spark) == 0
    assert (
        main(
            [
                "score",
                model,
                *path_args,
                "--since=2024-01-09",
                f"--save-to={output_path}",
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(output_path).dropna().count() == rows


def test_query_accepts_extra_date_parameters(spark, source, tmp_path):
    output_path = str(tmp_path / "result")
    options = [
        f"--source={source}",
        "--set",
        "train_until",
        "2024-01-10",
        f"--save-to={output_path}",
    ]
    assert main(["query", "query_category_classifier", *options], spark) == 0
    assert_same_rows(
        spark.read.parquet(output_path), [(105, "transactional", "transactional")]
    )


@pytest.mark.parametrize(
    "options", [["--set", "train_until", "2024-01-10"], ["--keep-in=anywhere"]]
)
def test_query_rejects_unsupported_options(spark, source, options):
    with pytest.raises(SystemExit, match="position_bias"):
        main(["query", "position_bias", f"--source={source}", *options], spark)
