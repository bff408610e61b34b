"""Binary file I/O from within Spark tasks, on any filesystem PyArrow supports: local mounts, HDFS, S3 or GCS."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from querywake.sources.filesystem import FileSystem


def create_output_dir(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return its absolute URI. It must be new or empty, to avoid mixing separate outputs."""
    filesystem = FileSystem(spark)
    if filesystem.names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.make_folder(folder)
    return filesystem.full_name(folder)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file, and rename it to ``uri`` once the write succeeds.

    A failed task leaves at most a hidden temporary file, and its retry writes to the same final paths.
    """
    filesystem, path = _resolve_filesystem(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
