"""Parquet tables that support overwrite, append and upsert.

New files are staged and only committed after the last task has succeeded, so a failed job leaves the table unchanged.
Full overwrites use the ``replacement`` module, and partition overwrites use Spark's dynamic partition overwrite. The
commit is not atomic across partitions, and a table must have only one writer at a time.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from querywake.functions.columns import any_null
from querywake.operators.generic.joins import merge
from querywake.schemas import SchemaMismatchError
from querywake.session import named_step
from querywake.sources.filesystem import FileSystem, join_path
from querywake.sources.inputs import table_path
from querywake.sources.layout import TableSpec
from querywake.sources.replacement import (
    SUCCESS_FILE,
    commit_replacement,
    replace_folder,
    signed_writer,
)
from querywake.sources.scratch import temporary_table

# Maximum number of keys to broadcast in order to avoid shuffling the existing rows.
MAX_BROADCAST_KEYS = 2_000_000

# A partition is compacted once its file count exceeds one per TARGET_FILE_BYTES of data by more than this number.
MAX_EXTRA_FILES = 3
TARGET_FILE_BYTES = 4 * 2**20


class KeyViolationError(ValueError):
    """Raised when the rows being written have a null or duplicate key."""


def validate_keys(rows: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise :class:`KeyViolationError` unless ``keys`` are non-null and unique in ``rows``."""
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("_copies"))
    invalid_key = (
        key_counts.filter((F.col("_copies") > 1) | any_null(*keys))
        .drop("_copies")
        .first()
    )
    if invalid_key is not None:
        raise KeyViolationError(
            f"Null or repeated key for {table_name}: {invalid_key.asDict()}"
        )


def write_result_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` with ``rows``, preserving their schema and order, and read it back."""
    path = table_path(folder, name)
    replace_folder(rows.sparkSession, path, signed_writer(rows).parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ParquetTable:
    """Base class for stored tables that handles the declared schema and the partition layout."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._files = FileSystem(spark)

    def exists(self) -> bool:
        """Return whether a write has been committed. Hidden files left by a failed write are ignored."""
        return self._files.exists(join_path(self.path, SUCCESS_FILE)) or bool(
            self._data_in(self.path)
        )

    def partitions(self) -> list[str]:
        """Return the values of the existing partitions as sorted strings."""
        prefix = f"{self.spec.partitioning.name}="
        return [
            name.removeprefix(prefix)
            for name in self._files.names_in(self.path)
            if name.startswith(prefix)
        ]

    def partitions_for(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows`` as sorted strings."""
        return sorted(
            str(value)
            for (value,) in rows.select(self.spec.partitioning.value())
            .distinct()
            .collect()
        )

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the declared columns of the whole table, or of ``partitions`` without accessing the others.

        A missing table or partition is treated as empty.
        """
        if partitions is None:
            return self.read_with_partitions().to(self.spec.schema)
        return self._read_folders(
            map(self._partition_folder, self._stored_among(partitions))
        )

    def read_with_partitions(self) -> DataFrame:
        """Read the whole table, including the partition columns so that filters can prune partitions."""
        return self._scan([self.path] if self._files.exists(self.path) else [])

    def _stored_among(self, partitions: Iterable[object]) -> list[str]:
        return sorted(
            value
            for value in set(map(str, partitions))
            if self._files.exists(self._partition_folder(value))
        )

    def _data_in(self, folder: str) -> list[str]:
        return [
            name
            for name in self._files.names_in(folder)
            if not name.startswith(("_", "."))
        ]

    def _folder_fields(self) -> list[StructField]:
        partitioning = self.spec.partitioning
        return (
            [StructField(partitioning.name, partitioning.data_type)]
            if partitioning
            else []
        )

    def _partition_folder(self, partition: str) -> str:
        return join_path(self.path, f"{self.spec.partitioning.name}={partition}")

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        return self._scan(list(folders)).to(self.spec.schema)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        table_schema = self.spec.schema
        schema = StructType(
            [
                *table_schema,
                *(f for f in self._folder_fields() if f.name not in table_schema.names),
            ]
        )
        if not folders:
            return self.spark.range(0).limit(0).drop("id").to(schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _typed(self, rows: DataFrame) -> DataFrame:
        if missing_cols := sorted(set(self.spec.schema.names) - set(rows.columns)):
            raise SchemaMismatchError(
                f"The rows for {self.spec.name} lack {', '.join(missing_cols)}"
            )
        return rows.to(self.spec.schema)

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        partitioning = self.spec.partitioning
        return (
            rows.withColumn(partitioning.name, partitioning.value())
            if partitioning
            else rows
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` to produce well-sized files, splitting large partitions across multiple tasks."""
        spec = self.spec
        rows = self._with_partition(self._typed(rows))
        partition_cols = [spec.partitioning.name] if spec.partitioning else []
        if spec.clustered:
            # Use the keys as a tiebreaker so that a skewed sort value is still spread across many tasks.
            return rows.repartitionByRange(*partition_cols, *spec.sort_by, *spec.keys)
        return rows.hint("rebalance", *partition_cols) if partition_cols else rows

    def _writer(
        self, rows: DataFrame, partition_cols: Sequence[str] | None = None
    ) -> DataFrameWriter:
        partition_cols = partition_cols or [
            field.name for field in self._folder_fields()
        ]
        if self.spec.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self.spec.sort_by)
        return signed_writer(rows).partitionBy(*partition_cols)

    def _write_partitions(self, rows: DataFrame) -> None:
        with named_step(self.spark, f"Writing {self.spec.name}"):
            self._writer(rows).option("partitionOverwriteMode", "DYNAMIC").parquet(
                self.path, "overwrite"
            )


class Table(ParquetTable):
    """A table whose rows are identified by the keys of its spec."""

    def recover(self) -> None:
        """Complete an interrupted replacement. Runs before every write, and only the writer may call it."""
        commit_replacement(self.spark, self.path)

    def create_if_absent(self, rows: DataFrame | None = None) -> None:
        """Create the table, empty or from ``rows``, unless it already exists."""
        self.recover()
        if not self.exists():
            self.replace(self._scan([]) if rows is None else rows)

    def replace(self, rows: DataFrame, are_arranged: bool = False) -> None:
        """Overwrite the table with ``rows``. Set ``are_arranged`` to skip the shuffle for pre-partitioned rows."""
        with named_step(self.spark, f"Writing {self.spec.name}"):
            replace_folder(
                self.spark,
                self.path,
                self._writer(self._prepared(rows, are_arranged)).parquet,
            )

    def replace_partitions(
        self,
        rows: DataFrame,
        covering: Iterable[object] = (),
        are_arranged: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any others listed in ``covering``."""
        self.recover()
        folders = map(self._partition_folder, self._stored_among(covering))
        files_before_write = {folder: self._data_in(folder) for folder in folders}
        self._write_partitions(self._prepared(rows, are_arranged))
        for folder, files in files_before_write.items():
            # Spark generates new file names on every write, so an unchanged listing means the partition got no rows.
            if files and self._data_in(folder) == files:
                replace_folder(self.spark, folder, self._files.make_folder)

    def replace_rows(
        self, stale_keys: DataFrame, rows: DataFrame, within: Collection[str]
    ) -> None:
        """Delete ``stale_keys`` from the partitions in ``within`` and insert ``rows``, which must belong to them.

        Retained rows are already grouped by partition, so they are rewritten without a shuffle, and ``rows`` go to
        separate files. Retained rows are only shuffled together with ``rows`` in partitions with too many small
        files, or if there are too many keys to broadcast. ``stale_keys`` is evaluated more than once.
        """
        self.recover()
        keys = list(self.spec.keys)
        existing_partitions = self._stored_among(within)
        stale_keys = stale_keys.select(*keys)
        no_shuffle_partitions = []
        if stale_keys.count() <= MAX_BROADCAST_KEYS:
            stale_keys = F.broadcast(stale_keys)
            no_shuffle_partitions = [
                value for value in existing_partitions if not self._is_fragmented(value)
            ]
        unshuffled_df = self.read(no_shuffle_partitions).join(
            stale_keys, keys, "left_anti"
        )
        to_compact_df = self.read(
            set(existing_partitions) - set(no_shuffle_partitions)
        ).join(stale_keys, keys, "left_anti")
        compacted_df = self._typed(
            self._arranged(to_compact_df.unionByName(self._typed(rows)))
        )
        self.replace_partitions(
            unshuffled_df.unionByName(compacted_df), covering=within, are_arranged=True
        )

    def append(
        self, rows: DataFrame, defaults: Mapping[str, Column] | None = None
    ) -> None:
        """Append ``rows``, filling missing columns from ``defaults``, or with null if there is no default."""
        self.recover()
        fill_values = {
            name: value
            for name, value in (defaults or {}).items()
            if name not in rows.columns
        }
        with named_step(self.spark, f"Writing {self.spec.name}"):
            self._writer(
                self._arranged(rows.withColumns(fill_values).to(self.spec.schema))
            ).parquet(self.path, "append")

    def upsert(
        self,
        rows: DataFrame,
        update_columns: Collection[str] | None = None,
        are_stored: bool = False,
    ) -> None:
        """Insert rows with new keys, update rows with matching keys and leave all others unchanged.

        Matched rows take the new values of ``update_columns`` (by default all non-key columns), including nulls.
        Only partitions with an inserted or updated row are rewritten. Null or duplicate keys raise
        :class:`KeyViolationError` before the table is modified. ``rows`` is read several times, so it is
        materialized first unless ``are_stored`` indicates that it already is.
        """
        self.recover()
        keys = self.spec.keys
        cols_to_update = self._changing_columns(update_columns)
        staging_context = nullcontext if are_stored else temporary_table
        with named_step(self.spark, f"Upserting {self.spec.name}"), staging_context(
            self._typed(rows)
        ) as updates:
            validate_keys(updates, keys, self.spec.name)
            if self.spec.partitioning is None:
                self.replace(merge(self.read(), updates, keys, cols_to_update))
            else:
                affected_partitions = self._touched_partitions(updates)
                self.replace_partitions(
                    merge(self.read(affected_partitions), updates, keys, cols_to_update)
                    if affected_partitions
                    else updates
                )

    def _prepared(self, rows: DataFrame, are_arranged: bool) -> DataFrame:
        return (
            self._with_partition(self._typed(rows))
            if are_arranged
            else self._arranged(rows)
        )

    def _is_fragmented(self, partition: str) -> bool:
        hadoop_fs, hadoop_path = self._files.resolve(self._partition_folder(partition))
        summary = hadoop_fs.getContentSummary(hadoop_path)
        return (
            summary.getFileCount()
            > MAX_EXTRA_FILES + summary.getLength() // TARGET_FILE_BYTES
        )

    def _changing_columns(self, update_columns: Collection[str] | None) -> list[str]:
        spec = self.spec
        if not spec.keys:
            raise ValueError(f"{spec.name} has no keys to upsert on")
        non_key_cols = [name for name in spec.schema.names if name not in spec.keys]
        cols_to_update = (
            non_key_cols if update_columns is None else list(update_columns)
        )
        if invalid_cols := set(cols_to_update) - set(non_key_cols):
            raise ValueError(
                f"{sorted(invalid_cols)} are not among the non-key columns of {spec.name}"
            )
        if spec.partitioning and spec.partitioning.source in cols_to_update:
            raise ValueError(
                f"{spec.partitioning.source} decides a row's partition and cannot be updated"
            )
        return cols_to_update

    def _touched_partitions(self, updates: DataFrame) -> list[str]:
        """Return the existing partitions in which ``updates`` would insert or update a row."""
        if not self.partitions():
            return []
        partitioning = self.spec.partitioning
        keys = list(self.spec.keys)
        partitions_df = updates.select(partitioning.value())
        if partitioning.source not in keys:
            # An existing row's partition cannot be derived from its key, so look it up in the table.
            matched_df = self.read_with_partitions().join(updates, keys, "left_semi")
            partitions_df = partitions_df.union(matched_df.select(partitioning.name))
        return self._stored_among(
            partition for (partition,) in partitions_df.distinct().collect()
        )
