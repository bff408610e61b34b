"""File operations that Spark's reader and writer do not provide, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject, is_instance_of
from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


class FileSystem:
    """Hadoop file system wrapper for metadata and small files. Accepts the same paths and URIs as Spark's reader."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = self._java("org.apache.hadoop.fs.Path")

    def resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def full_name(self, path: str) -> str:
        """Return the path as a fully qualified URI, so that equivalent paths compare equal."""
        fs, hadoop_path = self.resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.resolve(path)
        return fs.exists(hadoop_path)

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self.resolve(folder)
        fs.mkdirs(hadoop_path)

    def names_in(self, folder: str, pattern: str | None = None) -> list[str]:
        """List a folder's entry names, sorted and optionally filtered by a glob. Empty if the folder does not exist."""
        fs, hadoop_path = self.resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        path_filters = (
            [self._java("org.apache.hadoop.fs.GlobFilter")(pattern)] if pattern else []
        )
        return sorted(
            status.getPath().getName()
            for status in fs.listStatus(hadoop_path, *path_filters)
        )

    def names_below(self, folder: str) -> Iterator[str]:
        """Lazily yield the names of all files in a folder and its subfolders."""
        fs, hadoop_path = self.resolve(folder)
        unvisited = [hadoop_path]
        while unvisited:
            for status in fs.listStatus(unvisited.pop()):
                if status.isDirectory():
                    unvisited.append(status.getPath())
                else:
                    yield status.getPath().getName()

    def version(self, path: str) -> tuple[str, int, int]:
        """Return a fingerprint that changes when a file is rewritten or a folder entry is added or removed."""
        fs, hadoop_path = self.resolve(path)
        status = fs.getFileStatus(hadoop_path)
        return (
            status.getPath().toString(),
            status.getModificationTime(),
            status.getLen(),
        )

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not exist."""
        fs, hadoop_path = self.resolve(source)
        if self.exists(target) or not fs.rename(hadoop_path, self._path_class(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def head(self, path: str, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` bytes from the start of a file."""
        fs, hadoop_path = self.resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def first_line(self, path: str) -> str:
        fs, hadoop_path = self.resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
            return self._java("java.io.BufferedReader")(reader).readLine()

    def write_line(self, path: str, line: str) -> None:
        """Create or overwrite a file with a single line."""
        with self._replacing(path) as stream:
            stream.write(f"{line}\n".encode())

    def copy(self, source: str, target: str) -> None:
        fs, hadoop_path = self.resolve(source)
        with closing(fs.open(hadoop_path)) as input_stream, self._replacing(
            target
        ) as output_stream:
            input_stream.transferTo(output_stream)

    @contextmanager
    def _replacing(self, path: str) -> Iterator[JavaObject]:
        """Yield a stream to a temporary file, then rename it to ``path`` so that readers never see a partial write."""
        fs, target = self.resolve(path)
        if is_instance_of(self._gateway, fs, "org.apache.hadoop.fs.LocalFileSystem"):
            # Use the raw file system, as LocalFileSystem would leave a checksum file next to the target.
            fs = fs.getRawFileSystem()
        temp_path = self._path_class(target.getParent(), f".draft-{uuid.uuid4().hex}")
        with closing(fs.create(temp_path)) as stream:
            yield stream
        if fs.exists(target) or not fs.rename(temp_path, target):
            self._rename_over(fs, temp_path, target)

    def _rename_over(
        self, fs: JavaObject, source: JavaObject, target: JavaObject
    ) -> None:
        """Rename a file, overwriting the target. A plain rename fails on HDFS if the target exists."""
        rename_enum = self._java("org.apache.hadoop.fs.Options").Rename
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            fs.getUri(), self._configuration
        )
        file_context.rename(source, target, options)

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._gateway.jvm, class_name)
