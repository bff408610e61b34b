"""Helpers for running Python functions on size-bounded Arrow batches and checkpointing intermediate results."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from querywake.llm.arrays import split_by_size
from querywake.llm.files import create_file
from querywake.llm.residents import one_task
from querywake.sources.filesystem import FileSystem, join_path
from querywake.sources.scratch import materialize, create_scratch_folder

Columns = Mapping[str, Any]
RecordBatches = Iterator[pa.RecordBatch]

# Bytes of text a task processes at a time. A row that exceeds this is still processed whole.
SLICE_BYTES = 1 << 20

_BYTE_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def map_partitions(
    df: DataFrame,
    func: Callable[[RecordBatches], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's size-bounded batches, in order. It must yield ``schema``'s columns by name."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: RecordBatches) -> RecordBatches:
        with one_task():
            for columns in func(
                chunk for batch in batches for chunk in _split_batch(batch, slice_bytes)
            ):
                yield to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like :func:`map_partitions`, but apply ``func`` to each batch independently."""
    return map_partitions(df, lambda batches: map(func, batches), schema, slice_bytes)


def align_batches_to_groups(
    batches: RecordBatches, group_start_mask: Callable[[pa.RecordBatch], np.ndarray]
) -> RecordBatches:
    """Rebatch sorted rows so that no group spans two batches. The caller must ensure that group sizes are bounded."""
    remainder = None
    for batch in batches:
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_group_start = np.flatnonzero(group_start_mask(combined))[-1]
        if last_group_start:
            yield combined[:last_group_start]
        remainder = combined[last_group_start:]
    if remainder is not None:
        yield remainder


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and free the disk space used by its shuffle files.

    Spark deletes shuffle files when their plan is garbage collected, and by default only forces a GC every 30 minutes.
    """
    checkpointed_df = materialize(df)
    df.sparkSession.sparkContext._jvm.System.gc()
    return checkpointed_df


def text_version() -> Column:
    """Return a hash of ``text``, aliased as ``version``, to distinguish rows with a null or duplicate ``doc_id``."""
    return F.xxhash64("text").alias("version")


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext, so that it need not be installed on them."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts:
            spark.sparkContext.addPyFile(_package_library(spark))
            _shipped_contexts.add(spark.sparkContext)


def _package_library(spark: SparkSession) -> str:
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = FileSystem(spark).full_name(create_scratch_folder(spark, "code"))
    uri = join_path(folder, f"{package_dir.name}-{uuid.uuid4().hex}.zip")
    with create_file(uri) as stream:
        stream.write(zip_buffer.getvalue())
    return uri


def _split_batch(batch: pa.RecordBatch, limit: int) -> RecordBatches:
    row_sizes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if column.type in _BYTE_TYPES:
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return (batch[row_slice] for row_slice in split_by_size(row_sizes, limit))
