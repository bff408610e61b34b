"""Tests for warehouse tables, views and temporary storage."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from querywake.schemas import DATE, INT, STRING, SchemaMismatchError, build_schema
from querywake.sources import replacement, scratch, tables
from querywake.sources.filesystem import FileSystem
from querywake.sources.layout import TableSpec, partition_by_date
from querywake.sources.tables import KeyViolationError, write_result_table
from tests.compare import assert_same_rows, list_data_files, settings, create_df

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)

UNPARTITIONED_SPEC = TableSpec(
    "things", build_schema(id=INT, day=DATE, note=STRING, size=INT), keys=("id",)
)
PARTITIONED_SPEC = replace(UNPARTITIONED_SPEC, partitioning=partition_by_date("day"))
DAY_KEYED_SPEC = replace(PARTITIONED_SPEC, keys=("id", "day"))

EXISTING_ROWS = [(1, MONDAY, "a", 1), (2, MONDAY, "b", 2), (3, TUESDAY, "c", 3)]


@pytest.fixture
def things(spark):
    return lambda *rows: create_df(
        spark, "id int, day date, note string, size int", rows
    )


def with_failing_column(df):
    return df.repartition(2).withColumn(
        "note", F.raise_error("made to fail").cast("string")
    )


@pytest.mark.parametrize("spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC, DAY_KEYED_SPEC])
def test_upsert_inserts_new_rows_and_updates_only_listed_columns(
    warehouse, things, spec
):
    table = warehouse.table(spec)
    table.upsert(things(*EXISTING_ROWS), ["size"])
    for _ in range(2):
        table.upsert(
            things((1, MONDAY, "ignored", None), (4, MONDAY, "d", 4)), ["size"]
        )
        assert_same_rows(
            table.read(),
            [(1, MONDAY, "a", None), *EXISTING_ROWS[1:], (4, MONDAY, "d", 4)],
        )


def test_upsert_matches_keys_across_partitions(warehouse, things):
    table = warehouse.table(PARTITIONED_SPEC)
    table.replace(things(*EXISTING_ROWS))
    table.upsert(things((3, MONDAY, "ignored", 30)), ["size"])
    assert_same_rows(table.read(), [*EXISTING_ROWS[:2], (3, TUESDAY, "c", 30)])


def test_upsert_does_not_rewrite_unaffected_partitions(warehouse, things):
    table = warehouse.table(DAY_KEYED_SPEC)
    table.replace(things(*EXISTING_ROWS))
    files_before = list_data_files(f"{table.path}/day={TUESDAY}")
    table.upsert(things((1, MONDAY, "z", 9)))
    assert (
        files_before and list_data_files(f"{table.path}/day={TUESDAY}") == files_before
    )


@pytest.mark.parametrize(
    "bad", [[(None, MONDAY, "x", 0)], [(5, MONDAY, "x", 0), (5, MONDAY, "y", 0)]]
)
def test_upsert_rejects_null_and_duplicate_keys(warehouse, things, bad):
    table = warehouse.table(DAY_KEYED_SPEC)
    table.replace(things(*EXISTING_ROWS))
    with pytest.raises(KeyViolationError):
        table.upsert(things((1, MONDAY, "z", 9), *bad))
    assert_same_rows(table.read(), EXISTING_ROWS)


@pytest.mark.parametrize("columns", [["day"], ["id"], ["colour"]])
def test_upsert_rejects_updates_to_partition_key_or_unknown_columns(
    warehouse, things, columns
):
    with pytest.raises(ValueError, match=columns[0]):
        warehouse.table(PARTITIONED_SPEC).upsert(things(*EXISTING_ROWS), columns)


def test_failed_upsert_leaves_table_unchanged(warehouse, things):
    table = warehouse.table(DAY_KEYED_SPEC)
    table.replace(things(*EXISTING_ROWS))
    with pytest.raises(SparkRuntimeException):
        table.upsert(with_failing_column(things(*EXISTING_ROWS)))
    assert_same_rows(table.read(), EXISTING_ROWS)


@pytest.mark.parametrize("spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC])
def test_failed_write_preserves_existing_rows_and_leaves_no_staging_files(
    warehouse, things, monkeypatch, spec
):
    table = warehouse.table(spec)
    table.replace(things(*EXISTING_ROWS))
    monkeypatch.setattr(
        tables, "merge", lambda existing_df, *_: with_failing_column(existing_df)
    )
    for write in (
        lambda: table.replace(with_failing_column(things(*EXISTING_ROWS))),
        lambda: table.upsert(things(*EXISTING_ROWS), ["size"]),
    ):
        with pytest.raises(SparkRuntimeException):
            write()
        assert_same_rows(table.read(), EXISTING_ROWS)
    assert not list(Path(warehouse.root).glob(".*/**/*.parquet"))


def test_failed_report_write_preserves_previous_report(spark, tmp_path, things):
    write_result_table(things(*EXISTING_ROWS), str(tmp_path), "report")
    with pytest.raises(SparkRuntimeException):
        write_result_table(
            with_failing_column(things(*EXISTING_ROWS)), str(tmp_path), "report"
        )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/report.parquet"), EXISTING_ROWS)


@pytest.mark.parametrize(
    "fatal_end", [0, 1], ids=["moving the old out", "moving the new in"]
)
def test_next_write_completes_interrupted_swap(
    warehouse, things, monkeypatch, fatal_end
):
    table = warehouse.table(UNPARTITIONED_SPEC)
    original_rename = FileSystem.rename

    def failing_rename(fs, *paths):
        if paths[fatal_end] == table.path:
            raise OSError("made to fail")
        original_rename(fs, *paths)

    table.replace(things(EXISTING_ROWS[0]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(FileSystem, "rename", failing_rename)
        table.upsert(things(EXISTING_ROWS[1]))
    table.upsert(things(EXISTING_ROWS[2]))
    assert_same_rows(table.read(), EXISTING_ROWS)


@pytest.mark.parametrize("spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC])
def test_replace_backs_up_only_versions_from_earlier_applications(
    spark, warehouse, things, monkeypatch, spec
):
    table = warehouse.table(spec)
    table.replace(things(*EXISTING_ROWS))
    monkeypatch.setattr(replacement, "_OWN_PREFIX", "part-next-application")
    for row in EXISTING_ROWS[:2]:
        table.replace(things(row))
        assert_same_rows(table.read(), [row])
    (backup_path,) = Path(warehouse.root, replacement.REPLACED_FOLDER).iterdir()
    assert_same_rows(
        spark.read.parquet(str(backup_path)).to(spec.schema), EXISTING_ROWS
    )


@pytest.mark.parametrize(
    "place",
    ["things.parquet", "things.parquet/notes.txt", "things.parquet/.hidden/_notes"],
)
def test_replace_backs_up_unmanaged_files(warehouse, things, place):
    table = warehouse.table(UNPARTITIONED_SPEC)
    unmanaged_file = Path(warehouse.root, place)
    if unmanaged_file != Path(table.path):
        table.replace(things(*EXISTING_ROWS))
    unmanaged_file.parent.mkdir(parents=True, exist_ok=True)
    unmanaged_file.write_bytes(b"precious")
    table.replace(things(EXISTING_ROWS[0]))
    assert_same_rows(table.read(), EXISTING_ROWS[:1])
    backup_paths = Path(warehouse.root, replacement.REPLACED_FOLDER).rglob("*")
    assert b"precious" in [path.read_bytes() for path in backup_paths if path.is_file()]


def test_replace_partitions_clears_target_partition_without_new_rows(warehouse, things):
    table = warehouse.table(PARTITIONED_SPEC)
    table.replace(things(*EXISTING_ROWS))
    table.replace_partitions(things(EXISTING_ROWS[0]), covering=[MONDAY, TUESDAY])
    assert_same_rows(table.read(), EXISTING_ROWS[:1])


@pytest.mark.parametrize("spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC])
def test_create_if_absent_does_not_overwrite_existing_table(warehouse, things, spec):
    table = warehouse.table(spec)
    table.create_if_absent()
    assert (
        table.exists() and table.read().schema == spec.schema and table.read().isEmpty()
    )
    table.replace(things(*EXISTING_ROWS))
    table.create_if_absent(things(EXISTING_ROWS[0]))
    assert_same_rows(table.read(), EXISTING_ROWS)


def test_table_does_not_exist_after_failed_creation(warehouse, things):
    table = warehouse.table(UNPARTITIONED_SPEC)
    with pytest.raises(SparkRuntimeException):
        table.create_if_absent(with_failing_column(things(*EXISTING_ROWS)))
    assert not table.exists()
    table.create_if_absent(things(*EXISTING_ROWS))
    assert_same_rows(table.read(), EXISTING_ROWS)


def test_replace_rejects_missing_columns(warehouse, things):
    with pytest.raises(SchemaMismatchError, match="lack size"):
        warehouse.table(UNPARTITIONED_SPEC).replace(things(*EXISTING_ROWS).drop("size"))


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, warehouse, things
):
    table = warehouse.table(PARTITIONED_SPEC)
    table.replace(things(*EXISTING_ROWS))
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.replace(things(EXISTING_ROWS[0]))
    assert_same_rows(table.read(), EXISTING_ROWS[:1])


def test_append_fills_missing_columns_with_defaults_or_null(warehouse, things):
    table = warehouse.table(PARTITIONED_SPEC)
    table.append(things(EXISTING_ROWS[0]))
    table.append(
        things(EXISTING_ROWS[1]).drop("note", "size"), defaults={"size": F.lit(0)}
    )
    assert_same_rows(table.read(), [EXISTING_ROWS[0], (2, MONDAY, None, 0)])


def test_read_prunes_unrequested_partitions(warehouse, things):
    table = warehouse.table(PARTITIONED_SPEC)
    table.replace(things(*EXISTING_ROWS))
    tuesday_df = table.read([TUESDAY, date(1999, 1, 1)])
    assert_same_rows(tuesday_df, EXISTING_ROWS[2:])
    assert all(f"day={TUESDAY}" in path for path in tuesday_df.inputFiles())


def test_batch_log_append_is_idempotent_per_batch_id(warehouse, things):
    log = warehouse.batch_log(PARTITIONED_SPEC)
    log.append(things(EXISTING_ROWS[0], EXISTING_ROWS[0]), "007")
    for _ in range(2):
        log.append(things(*EXISTING_ROWS[1:]), 7)
    assert_same_rows(log.read(), [EXISTING_ROWS[0], *EXISTING_ROWS])
    assert_same_rows(log.read_batch(7), EXISTING_ROWS[1:])
    assert log.partitions_of("007") == [str(MONDAY)]


def test_quarantine_rejects_path_traversal_in_batch_id(warehouse, things):
    with pytest.raises(ValueError, match="batch id"):
        warehouse.quarantine("things", things(*EXISTING_ROWS), "../../elsewhere")


def test_view_is_created_once_and_stays_readable_across_refresh(warehouse, things):
    view = warehouse.view(PARTITIONED_SPEC)
    with pytest.raises(FileNotFoundError):
        view.read()
    view.create_if_absent(things(*EXISTING_ROWS))
    view.create_if_absent(things())
    pre_refresh_df = view.read()
    view.refresh(things(EXISTING_ROWS[0]))
    assert_same_rows(pre_refresh_df, EXISTING_ROWS)
    assert_same_rows(view.read(), EXISTING_ROWS[:1])
    view.refresh(things(EXISTING_ROWS[2]))
    assert_same_rows(view.read(), EXISTING_ROWS[2:])


def test_failed_refresh_leaves_view_unchanged(warehouse, things):
    view = warehouse.view(PARTITIONED_SPEC)
    view.refresh(things(*EXISTING_ROWS))
    with pytest.raises(KeyViolationError):
        view.refresh(things(EXISTING_ROWS[0], EXISTING_ROWS[0]))
    with pytest.raises(SparkRuntimeException):
        view.refresh(with_failing_column(things(*EXISTING_ROWS)))
    assert_same_rows(view.read(), EXISTING_ROWS)


def test_temporary_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark, things):
    with scratch.temporary_table(things(*EXISTING_ROWS)) as temp_df:
        assert_same_rows(temp_df, EXISTING_ROWS)
        paths = temp_df.inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(Path(checkpoint_dir).name in path for path in paths)
    assert not any(map(FileSystem(spark).exists, paths))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )
