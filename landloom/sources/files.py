"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class OwnedDirectory:
    """A uniquely named directory holding only this run's files, and therefore the only kind that is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self._spark = spark
        self._path = f"{parent}/{purpose}-{uuid.uuid4().hex[:12]}"

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return True if the path is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def move(spark: SparkSession, path: str, to: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    (fs, src_path), (_, dst_path) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, to)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"Could not move {path} to {to}")


def swap_directories(spark: SparkSession, spare: str, live: str) -> None:
    """Swap the fully written staging directory ``spare`` with ``live``, if any. Nothing is copied or deleted."""
    recover_interrupted_swap(spark, spare, live)
    try:
        if exists(spark, live):
            move(spark, live, f"{spare}.swapping")
        move(spark, spare, live)
    finally:
        recover_interrupted_swap(spark, spare, live)


def recover_interrupted_swap(spark: SparkSession, spare: str, live: str) -> None:
    """Move the backup left by an interrupted :func:`swap_directories` to ``live`` if missing, else to ``spare``."""
    if exists(spark, f"{spare}.swapping"):
        move(spark, f"{spare}.swapping", spare if exists(spark, live) else live)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_directory(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Do nothing if the path already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a small JSON file. Return an empty dict if it is missing or malformed, e.g. truncated by a crash."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Create or overwrite a small JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
