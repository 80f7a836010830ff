"""Helpers for streaming binary files from Spark tasks to shared storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from farelens.files import FileSystemClient, resolve_filesystem

_BUFFER_BYTES = 1 << 20


def new_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of an output directory. It must be new or empty, so nothing is overwritten."""
    fs = FileSystemClient(spark, folder)
    if fs.children(folder):
        raise FileExistsError(f"{folder} is not empty")
    return fs.qualified(folder)


@contextmanager
def publish_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `name` on success.

    A failed attempt leaves a hidden file that readers skip, and a retry publishes to the same name.
    """
    fs, path = resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")
