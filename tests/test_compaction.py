"""Batch log compaction, including retries and failure recovery."""

from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from querywake.schemas import DATE, INT, build_schema
from querywake.sources import batch_log, replacement
from querywake.sources.filesystem import FileSystem
from querywake.sources.layout import TableSpec, partition_by_date
from tests.compare import assert_same_rows, list_data_files, collect_rows, create_df

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
SPEC = TableSpec(
    "things", build_schema(id=INT, day=DATE), partitioning=partition_by_date("day")
)
BATCHES = {"a": [(1, MONDAY), (1, MONDAY)], "b": [(2, MONDAY), (3, TUESDAY)]}
ROWS = [row for rows in BATCHES.values() for row in rows]


@pytest.fixture
def things(spark):
    return lambda rows: create_df(spark, "id int, day date", rows)


@pytest.fixture
def log(warehouse, things):
    log = warehouse.batch_log(SPEC)
    for batch_id, rows in BATCHES.items():
        log.append(things(rows), batch_id)
    return log


def test_compaction_rewrites_only_fragmented_partitions_and_appends_stay_idempotent(
    log, things
):
    tuesday_files = list_data_files(f"{log.path}/day={TUESDAY}")
    assert log.compact() == [str(MONDAY)]
    files = list_data_files(Path(log.path).parent)
    assert len(files) == 2 and set(tuesday_files) < set(files)
    assert log.compact() == [] and list_data_files(log.path) == files

    log.append(things([(4, MONDAY)]), "c")
    log.compact()
    for batch_id, rows in BATCHES.items():
        log.append(things(rows), batch_id)
    assert_same_rows(log.read(), [*ROWS, (4, MONDAY)])


def test_replaced_batches_from_previous_application_are_retained_but_hidden(
    spark, log, monkeypatch
):
    monkeypatch.setattr(replacement, "_OWN_PREFIX", "part-next-application")
    assert log.compact() == [str(MONDAY)] and log.compact() == []
    assert len(list_data_files(Path(log.path, replacement.REPLACED_FOLDER))) == 2
    assert_same_rows(spark.read.parquet(log.path).select("id", "day"), ROWS)


@pytest.mark.parametrize("fatal_rename", [0, 1, 2, 3])
def test_compaction_failure_at_any_step_loses_no_rows(
    log, things, monkeypatch, fatal_rename
):
    original_rename = FileSystem.rename
    call_counter = iter(range(9))

    def failing_rename(fs, source, target):
        if next(call_counter) == fatal_rename:
            raise OSError("made to fail")
        original_rename(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(FileSystem, "rename", failing_rename)
        log.compact()
    log.append(things(BATCHES["a"]), "a")
    assert_same_rows(log.read(), ROWS)


def test_incremental_compaction_bounds_directory_count_and_write_amplification(
    warehouse, things, monkeypatch
):
    monkeypatch.setattr(batch_log, "FOLD_WIDTH", 2)
    log, row_file_pairs = (
        warehouse.batch_log(replace(SPEC, combine=lambda df: df.distinct())),
        set(),
    )
    for batch_id in range(9):
        log.fold(
            log.append(things([(batch_id, MONDAY), (-1, MONDAY)]), batch_id),
            sparing=batch_id,
        )
        assert len(list(Path(log.path).glob("day=*/batch_id=*"))) <= 4
        row_file_pairs |= set(
            collect_rows(
                log.read().filter("id >= 0").selectExpr("id", "input_file_name()")
            )
        )
    assert max(Counter(row_id for row_id, _ in row_file_pairs).values()) <= 4
    assert_same_rows(log.read(), [(row_id, MONDAY) for row_id in (-1, *range(-1, 9))])
