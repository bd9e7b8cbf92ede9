"""Binary files that Spark tasks write to and read from the shared folder."""

from __future__ import annotations

import uuid

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession

from tripstar.session import work_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's shared work folder."""
    folder = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path, recursive=True)
    return folder


def remove_folder(folder: str) -> None:
    """Remove a folder that ``new_folder`` made in this run, once nothing reads it."""
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.delete_dir(path)


def open_output(uri: str):
    """A writable stream; the file appears under a name no other attempt uses."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_output_stream(path)


def open_input(uri: str):
    """A seekable file for range reads."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def map_array(uri: str, dtype, offset: int, count: int) -> np.ndarray:
    """An array inside a file: memory-mapped where the shared folder is
    mounted, so that workers of one machine share its pages; otherwise read
    by range."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    if not count:
        return np.zeros(0, dtype)
    if isinstance(filesystem, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r", offset=offset, shape=(count,))
    with filesystem.open_input_file(path) as source:
        return np.frombuffer(source.read_at(count * np.dtype(dtype).itemsize, offset), dtype)
