"""Crash-safe replacement of a Parquet folder, with a backup of its previous content.

Spark's overwrite mode empties a folder before the first task runs, so a failed job loses the data. This module writes
the new content to a hidden sibling folder first and swaps it in with two renames. A failure while writing leaves the
old content intact, and if the application crashes during the swap, the next writer completes it.

The old content is backed up in the hidden sibling ``.replaced``, so neither bad input nor a mistyped path loses data.
The warehouse's owner is responsible for expiring backups. Only versions written by the current application are deleted.
"""

import logging
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from querywake.sources.filesystem import FileSystem

logger = logging.getLogger(__name__)

PENDING_SUFFIX = ".replacement"
REPLACED_FOLDER = ".replaced"

# Metadata files stored next to the data files: Spark's success marker, and the batch manifest of a compacted folder.
SUCCESS_FILE = "_SUCCESS"
BATCH_MANIFEST_FILE = "_batches"

# Unique file name prefix that identifies the data files written by this application.
_OWN_PREFIX = f"part-{uuid.uuid4().hex}"


def signed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that names its output files with this application's unique prefix."""
    return rows.write.option("mapreduce.output.basename", _OWN_PREFIX)


def replace_folder(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> None:
    """Replace ``folder`` with the output of ``write``, which receives a staging path and may read ``folder``."""
    fs = FileSystem(spark)
    commit_replacement(spark, folder)
    with draft_beside(spark, folder) as staging_path:
        write(staging_path)
        fs.rename(staging_path, get_pending_path(folder))
    commit_replacement(spark, folder)


def commit_replacement(spark: SparkSession, folder: str) -> None:
    """Swap in the pending replacement of ``folder``, if there is one. Only a writer may call this."""
    fs = FileSystem(spark)
    pending_path = get_pending_path(folder)
    if not fs.exists(pending_path):
        return
    if not fs.exists(folder):
        fs.rename(pending_path, folder)
        return

    backup_path = _get_replaced_path(folder)
    fs.make_folder(posixpath.dirname(backup_path))
    fs.rename(folder, backup_path)
    fs.rename(pending_path, folder)
    if _is_written_by_current_app(fs, backup_path):
        hadoop_fs, hadoop_path = fs.resolve(backup_path)
        hadoop_fs.delete(hadoop_path, True)
    else:
        logger.info("The former content of %s is kept in %s", folder, backup_path)


def get_pending_path(folder: str) -> str:
    """Return the path that holds a folder's fully written replacement until it is committed."""
    return _get_hidden_sibling_path(folder, PENDING_SUFFIX)


@contextmanager
def draft_beside(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique hidden staging path on the same file system as ``folder``, and delete it on exit."""
    staging_path = _get_hidden_sibling_path(folder, f".draft-{uuid.uuid4().hex}")
    try:
        yield staging_path
    finally:
        hadoop_fs, hadoop_path = FileSystem(spark).resolve(staging_path)
        hadoop_fs.delete(hadoop_path, True)


def _is_written_by_current_app(fs: FileSystem, folder: str) -> bool:
    """Return whether there are data files under ``folder`` and this application wrote all of them."""
    data_files = (
        name
        for name in fs.names_below(folder)
        if name not in (SUCCESS_FILE, BATCH_MANIFEST_FILE)
    )
    prefix_matches = (name.startswith(_OWN_PREFIX) for name in data_files)
    return next(prefix_matches, False) and all(prefix_matches)


def _get_replaced_path(folder: str) -> str:
    parent, name = posixpath.split(folder.rstrip("/"))
    version_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}Z-{uuid.uuid4().hex[:8]}"
    return posixpath.join(
        parent, REPLACED_FOLDER, f"{version_id}-{name.replace('=', '-')}"
    )


def _get_hidden_sibling_path(folder: str, suffix: str) -> str:
    parent, name = posixpath.split(folder.rstrip("/"))
    return posixpath.join(parent, f".{name}{suffix}")
