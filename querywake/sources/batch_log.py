"""Partitioned tables with idempotent batch appends, and compaction to limit their folder and file counts."""

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from querywake.concurrency import run_concurrently
from querywake.operators.generic.id_ranges import filter_by_keys
from querywake.schemas import STRING
from querywake.session import named_step
from querywake.sources.filesystem import join_path
from querywake.sources.replacement import (
    BATCH_MANIFEST_FILE,
    PENDING_SUFFIX,
    draft_beside,
    commit_replacement,
    get_pending_path,
)
from querywake.sources.tables import ParquetTable

BATCH_COLUMN = "batch_id"

# Compaction fan-in: this many folders in one tier are merged into a single folder in the next tier.
FOLD_WIDTH = 8
ROWS_PER_FILE = 4_000_000

# A merged folder's name includes its tier and uses dots, which batch ids cannot contain. Its manifest lists its batches.
_MERGED_BATCH_PATTERN = re.compile(r"merged\.(\d+)\.\w+")


def encode_batch_id(batch_id: int | str) -> str:
    """Validate that a batch id is safe to use in a path and return it as a string."""
    if not str(batch_id).replace("-", "").replace("_", "").isalnum():
        raise ValueError(
            f"A batch id consists of letters, digits, '-' and '_', unlike {batch_id!r}"
        )
    return str(batch_id)


def get_batch_folder_name(batch_id: int | str) -> str:
    """Return the folder name for a batch."""
    return f"{BATCH_COLUMN}={encode_batch_id(batch_id)}"


class BatchLog(ParquetTable):
    """A table with idempotent batch appends.

    A batch has its own folder in every partition it writes to. Replaying it, after a crash or by mistake,
    overwrites those folders, or is a no-op where they have been merged. Merging applies the spec's ``combine``.
    """

    def append(
        self, rows: DataFrame, batch_id: int | str, within: Iterable[str] | None = None
    ) -> list[str]:
        """Write a batch and return its partitions. If they are known, pass them as ``within`` to avoid a scan."""
        self.recover()
        batch_name = encode_batch_id(batch_id)
        partition_col = self.spec.partitioning.value().cast("string")
        within = self.partitions_for(rows) if within is None else list(within)
        if merged_partitions := [
            value
            for value in within
            if batch_name in self._members(value, self._merged_in(value))
        ]:
            rows = rows.filter(~partition_col.isin(merged_partitions))
        self._write_partitions(
            self._arranged(rows).withColumn(BATCH_COLUMN, F.lit(batch_name))
        )
        return within

    def append_batches(self, rows: DataFrame, batch_id: Column) -> None:
        """Write multiple batches in one job. ``batch_id`` is a date or numeric column identifying each row's batch."""
        self.recover()
        batch_col = batch_id.cast("string")
        partition_col = self.spec.partitioning.value().cast("string")
        for value in self.partitions():
            if merged_batches := self._members(value, self._merged_in(value)):
                rows = rows.filter(
                    (partition_col != value) | ~batch_col.isin(merged_batches)
                )
        self._write_partitions(self._arranged(rows).withColumn(BATCH_COLUMN, batch_col))

    def file_counts(self) -> DataFrame:
        """Return the number of non-empty data files per partition, in a ``files`` column."""
        files_df = self.read_with_partitions().select(
            self.spec.partitioning.name, F.input_file_name().alias("file")
        )
        return files_df.groupBy(self.spec.partitioning.name).agg(
            F.count_distinct("file").alias("files")
        )

    def partitions_of(self, batch_id: int | str) -> list[str]:
        """Return the partitions in which a batch still has an unmerged folder."""
        return [
            value
            for value in self.partitions()
            if self._files.exists(self._folder(value, encode_batch_id(batch_id)))
        ]

    def read_batch(
        self, batch_id: int | str, within: Iterable[str] | None = None
    ) -> DataFrame:
        """Read an unmerged batch from the partitions listed in ``within``, or from all partitions by default."""
        partitions = self.partitions() if within is None else within
        folders = (
            self._folder(value, encode_batch_id(batch_id)) for value in partitions
        )
        return self._read_folders(filter(self._files.exists, folders))

    def read_without(self, batch_id: int | str, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions, excluding one unmerged batch."""
        batches = (
            (value, batch) for value in partitions for batch in self._batches_in(value)
        )
        return self._read_folders(
            self._folder(value, batch)
            for value, batch in batches
            if batch != str(batch_id)
        )

    def read_combined(self) -> DataFrame:
        """Read the table with the spec's ``combine`` applied, as if all batches were merged."""
        return self.spec.combine(self.read())

    def history_of(
        self, batch_id: int | str, partitions: Sequence[str], key: str
    ) -> DataFrame:
        """Return the rows from all batches in ``partitions`` whose id column ``key`` matches a row in this batch."""
        return filter_by_keys(
            self.read(partitions), self.read_batch(batch_id, partitions), key
        )

    def fold(self, partitions: Sequence[str], sparing: int | str | None = None) -> None:
        """Run tiered compaction on ``partitions``, merging same-tier folders and excluding the batch ``sparing``.

        When called after every batch, this keeps a partition of *n* batches in about log *n* folders, and rewrites
        each row about log *n* times.
        """
        while True:
            batches_to_merge = {}
            for value in partitions:
                batches_by_tier = defaultdict(list)
                for batch in set(self._batches_in(value)) - {str(sparing)}:
                    batches_by_tier[_get_compaction_tier(batch)].append(batch)
                if full_tiers := [
                    batches_by_tier[tier]
                    for tier in sorted(batches_by_tier)
                    if len(batches_by_tier[tier]) >= FOLD_WIDTH
                ]:
                    batches_to_merge[value] = full_tiers[0]
            if not batches_to_merge:
                return
            self._merge(
                batches_to_merge, self._arranged(self._combined(batches_to_merge))
            )

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
        """Rewrite each partition that has too many files, or batches to combine, as a single folder.

        Returns the compacted partitions. A second call is a no-op.
        """
        self.recover()
        partition_col = F.col(self.spec.partitioning.name).cast("string")
        row_counts = dict(
            self.read_with_partitions().groupBy(partition_col).count().collect()
        )
        batches_to_merge = {}
        target_file_counts = {
            value: -(-row_count // rows_per_file)
            for value, row_count in row_counts.items()
        }
        for value, target_files in sorted(target_file_counts.items()):
            batches = self._batches_in(value)
            file_count = sum(
                len(self._data_in(self._folder(value, batch))) for batch in batches
            )
            if file_count > target_files or (self.spec.combine and len(batches) > 1):
                batches_to_merge[value] = batches
        if batches_to_merge:
            # Salt the hash with the input file name so that identical rows can still be spread across output files.
            row_hash = F.xxhash64(
                *self.spec.schema.names,
                *([] if self.spec.combine else [F.input_file_name()]),
            )
            target_files = F.create_map(
                *(
                    F.lit(item)
                    for value in batches_to_merge
                    for item in (value, target_file_counts[value])
                )
            )
            df = self._with_partition(self._combined(batches_to_merge)).withColumn(
                "_file", F.pmod(row_hash, target_files[partition_col])
            )
            num_tasks = sum(target_file_counts[value] for value in batches_to_merge)
            self._merge(
                batches_to_merge,
                df.repartition(num_tasks, self.spec.partitioning.name, "_file").drop(
                    "_file"
                ),
            )
        return list(batches_to_merge)

    def recover(self) -> None:
        """Complete any interrupted merges. Only the table's writer may call this."""
        prefix = f".{self.spec.partitioning.name}="
        for name in self._files.names_in(self.path, f"{prefix}*{PENDING_SUFFIX}"):
            self._swap_in(name.removeprefix(prefix).removesuffix(PENDING_SUFFIX))

    def _combined(self, batches_to_merge: Mapping[str, Sequence[str]]) -> DataFrame:
        df = self._read_folders(
            self._folder(value, batch)
            for value, batches in batches_to_merge.items()
            for batch in batches
        )
        return self.spec.combine(df) if self.spec.combine else df

    def _merge(
        self, batches_to_merge: Mapping[str, Sequence[str]], rows: DataFrame
    ) -> None:
        """Write all of ``rows`` to a staging folder, then replace each partition's ``batches_to_merge`` with them."""

        def commit_partition(staging_path: str, value: str) -> None:
            batches = batches_to_merge[value]
            replacement_path = join_path(staging_path, uuid.uuid4().hex)
            staged_partition_path = join_path(
                staging_path, f"{self.spec.partitioning.name}={value}"
            )
            self._files.write_line(
                join_path(staged_partition_path, BATCH_MANIFEST_FILE),
                " ".join(self._members(value, batches)),
            )
            merged_folder_name = f"{BATCH_COLUMN}=merged.{max(map(_get_compaction_tier, batches)) + 1}.{uuid.uuid4().hex}"
            self._files.make_folder(replacement_path)
            self._files.rename(
                staged_partition_path, join_path(replacement_path, merged_folder_name)
            )
            self._files.rename(
                replacement_path, get_pending_path(self._partition_folder(value))
            )
            self._swap_in(value)

        with named_step(self.spark, f"Compacting {self.spec.name}"), draft_beside(
            self.spark, self.path
        ) as staging_path:
            self._writer(rows, [self.spec.partitioning.name]).parquet(staging_path)
            run_concurrently(
                partial(commit_partition, staging_path, value)
                for value in batches_to_merge
            )

    def _swap_in(self, partition: str) -> None:
        """Move the batches missing from a partition's pending replacement into it, then commit the replacement."""
        folder = self._partition_folder(partition)
        pending_path = get_pending_path(folder)
        merged_batches = set()
        for name in self._files.names_in(pending_path, f"{BATCH_COLUMN}=merged.*"):
            merged_batches.update(
                self._files.first_line(
                    join_path(pending_path, name, BATCH_MANIFEST_FILE)
                ).split()
            )
        for batch in set(self._batches_in(partition)) - merged_batches:
            self._files.rename(
                self._folder(partition, batch),
                join_path(pending_path, f"{BATCH_COLUMN}={batch}"),
            )
        commit_replacement(self.spark, folder)

    def _members(self, partition: str, batches: Sequence[str]) -> list[str]:
        """Return the names of ``batches`` and of all batches that were merged into them."""
        manifest_paths = (
            join_path(self._folder(partition, batch), BATCH_MANIFEST_FILE)
            for batch in batches
            if _get_compaction_tier(batch)
        )
        return [
            *batches,
            *(
                name
                for path in manifest_paths
                for name in self._files.first_line(path).split()
            ),
        ]

    def _merged_in(self, partition: str) -> list[str]:
        return list(filter(_get_compaction_tier, self._batches_in(partition)))

    def _batches_in(self, partition: str) -> list[str]:
        return [
            name.removeprefix(f"{BATCH_COLUMN}=")
            for name in self._data_in(self._partition_folder(partition))
        ]

    def _folder(self, partition: str, batch: str) -> str:
        return join_path(self._partition_folder(partition), f"{BATCH_COLUMN}={batch}")

    def _folder_fields(self) -> list[StructField]:
        return [*super()._folder_fields(), StructField(BATCH_COLUMN, STRING)]


def _get_compaction_tier(batch: str) -> int:
    match = _MERGED_BATCH_PATTERN.fullmatch(batch)
    return int(match[1]) if match else 0
