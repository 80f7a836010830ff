"""Directory and small-file operations through the Hadoop API, so any file system Spark supports works."""

from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path, for Python workers that can't call Hadoop."""
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


class FileSystemClient:
    """Client for the Hadoop file system that contains `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._conf = spark._jsc.hadoopConfiguration()
        self._fs = self._path(location).getFileSystem(self._conf)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return (
            self.exists(path) and self._fs.getFileStatus(self._path(path)).isDirectory()
        )

    def is_complete(self, directory: str) -> bool:
        """Return whether the directory contains the success marker of a completed write."""
        return self.exists(f"{directory}/{SUCCESS_MARKER}")

    def total_bytes(self, path: str) -> int:
        """Return the size of a file or the recursive size of a directory, or 0 if the path does not exist."""
        return (
            self._fs.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def children(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
        if not self.is_folder(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a file or directory without deleting the source."""
        self._hadoop.FileUtil.copy(
            self._fs,
            self._path(source),
            self._fs,
            self._path(target),
            False,
            self._conf,
        )

    def make_temporary_folder(self, directory: str) -> None:
        """Create a new directory that is deleted recursively when the application exits."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self._fs.mkdirs(self._path(directory))
        self._fs.deleteOnExit(self._path(directory))
