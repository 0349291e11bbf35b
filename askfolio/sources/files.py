"""Helpers for small control files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Container, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Like :func:`qualify_path`, but with spaces and other special characters percent-encoded."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's immediate subfolders."""
    fs, hadoop_path = _resolve_path(spark, path)
    return [
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    ]


def matches_any(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def set_modification_time(spark: SparkSession, path: str, milliseconds: int) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.setTimes(hadoop_path, milliseconds, -1)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder. Only that folder is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/askfolio-{uuid.uuid4().hex}"
    make_folder(spark, path)
    fs, hadoop_path = _resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


class OwnedFolder:
    """A new, uniquely named folder that this run owns and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = prefix + uuid.uuid4().hex
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_subfolders_except(self, kept: Container[str]) -> None:
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
            if status.isDirectory() and status.getPath().getName() not in kept:
                fs.delete(status.getPath(), True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder. Only that folder is deleted when the context exits."""
    folder = OwnedFolder(spark, parent, "askfolio-")
    make_folder(spark, folder.path)
    try:
        yield folder.path
    finally:
        folder.remove()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"cannot rename {source} to {target}")


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by renaming a temporary file. Never overwrites an existing file."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_new_file(spark, path, json.dumps(value, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
