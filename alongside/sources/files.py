"""Small-file I/O and folder operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Names of the folders and data files created by this run. Each name contains a random id.
_own_names: set[str] = set()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


class TemporaryFolder:
    """A temporary subfolder of `parent`. Only the subfolder is deleted, by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/temporary-{uuid.uuid4().hex}"
        self._system, self._location = _resolve(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def create_owned_folder(spark: SparkSession, path: str) -> None:
    """Create a folder owned by this run, which `clean_up_owned_folder` may later delete.

    The folder name must be unique. Raises `FileExistsError` if the path already exists.
    """
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    _own_names.add(hadoop_path.getName())


@contextmanager
def filling_own_folder(spark: SparkSession, path: str) -> Iterator[None]:
    """Create a folder and register the Parquet files that the block writes to it as owned by this run."""
    create_owned_folder(spark, path)
    yield
    _own_names.update(
        file.getName() for file in _walk_parquet_files(*_resolve(spark, path))
    )


def clean_up_owned_folder(spark: SparkSession, folder: str) -> None:
    """Delete this run's Parquet files from a folder it owns, and the folder too if no other Parquet files remain."""
    fs, hadoop_path = _resolve(spark, folder)
    if hadoop_path.getName() in _own_names:
        parquet_files = {
            file.getName(): file for file in _walk_parquet_files(fs, hadoop_path)
        }
        owned_paths = {
            name: file for name, file in parquet_files.items() if name in _own_names
        }
        if len(owned_paths) == len(parquet_files):
            owned_paths[hadoop_path.getName()] = hadoop_path
        for path in owned_paths.values():
            fs.delete(path, True)
        _own_names.difference_update(owned_paths)


def list_parquet_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list all Parquet files in a folder, including those that readers skip."""
    return [file.toString() for file in _walk_parquet_files(*_resolve(spark, folder))]


def _walk_parquet_files(system, folder) -> Iterator:
    for status in system.listStatus(folder):
        if status.isDirectory():
            yield from _walk_parquet_files(system, status.getPath())
        elif status.getPath().getName().endswith(".parquet"):
            yield status.getPath()


def move_once(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder idempotently: do nothing if the destination already exists."""
    fs, src_path = _resolve(spark, path)
    dst_path = _resolve(spark, new_path)[1]
    if not fs.exists(dst_path):
        fs.mkdirs(dst_path.getParent())
        if not fs.rename(src_path, dst_path) and not fs.exists(dst_path):
            raise OSError(f"could not move {path} to {new_path}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Raises `FileExistsError` if the destination exists or the rename fails."""
    fs, src_path = _resolve(spark, path)
    dst_path = _resolve(spark, new_path)[1]
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise FileExistsError(new_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raises `FileExistsError` if the path already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    rename(spark, temp_path, path)
