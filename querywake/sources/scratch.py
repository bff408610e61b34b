"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates the lineage of an iterative job, survives executor loss and gives the planner
accurate size statistics. Scratch folders have unique names, so deleting one only affects data from this run.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querywake.sources.filesystem import FileSystem, join_path


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that all executors can access. It is deleted when the application exits."""
    folder = join_path(
        _get_scratch_root(spark), f"querywake-{label}-{uuid.uuid4().hex}"
    )
    hadoop_fs, hadoop_path = FileSystem(spark).resolve(folder)
    hadoop_fs.mkdirs(hadoop_path)
    hadoop_fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a scratch folder that is deleted when the context exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        _delete_scratch_folder(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back. The files are kept until the application exits."""
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, "table"))


def materialize_by_flag(
    rows: DataFrame, flag_col: str, cleanup_stack: ExitStack
) -> dict[bool, DataFrame]:
    """Like :func:`materialize`, but return one DataFrame per value present in the boolean column ``flag_col``.

    This tells an iterative caller whether any work remains, and the planner how much, without an extra Spark job.
    The rows whose flag is false are deleted when ``cleanup_stack`` is closed.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "table")
    rows.withColumn("_part", F.col(flag_col).cast("int")).write.partitionBy(
        "_part"
    ).mode("append").parquet(folder)
    partition_paths = {
        value: join_path(folder, f"_part={int(value)}") for value in (False, True)
    }
    cleanup_stack.callback(_delete_scratch_folder, spark, partition_paths[False])
    fs = FileSystem(spark)
    reader = spark.read.schema(rows.schema)
    return {
        value: reader.parquet(path)
        for value, path in partition_paths.items()
        if fs.exists(path)
    }


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the context."""
    with temporary_folder(rows.sparkSession, "table") as folder:
        yield _write_and_reload(rows, folder)


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _delete_scratch_folder(spark: SparkSession, own_folder: str) -> None:
    hadoop_fs, hadoop_path = FileSystem(spark).resolve(own_folder)
    hadoop_fs.cancelDeleteOnExit(hadoop_path)
    hadoop_fs.delete(hadoop_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="querywake-"))
    return sc.getCheckpointDir()
