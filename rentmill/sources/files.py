"""File system operations that DataFrame readers and writers do not provide.

These helpers never delete a caller-supplied path. They only delete uniquely named temporary
folders created by the same call.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return len(fs.globStatus(hadoop_path)) > 0


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as reported by Spark's file sources."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Return the size in bytes of each file directly inside a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return [status.getLen() for status in fs.listStatus(hadoop_path) if status.isFile()]


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first non-hidden file at or below ``path``, without a full listing."""
    fs, hadoop_path = _resolve(spark, path)
    for status in fs.listStatus(hadoop_path):
        child = status.getPath()
        name = child.getName()
        if not name.startswith(("_", ".")):
            if file_name := (
                name
                if status.isFile()
                else find_first_data_file(spark, child.toString())
            ):
                return file_name
    return None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file unless it exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def move_into(spark: SparkSession, source: str, target: str) -> None:
    """Move data files from ``source`` to the same relative paths in ``target``; never overwrite."""
    fs, hadoop_path = _resolve(spark, source)
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        _, destination = _resolve(spark, f"{target}/{name}")
        if not fs.exists(destination):
            if not fs.rename(status.getPath(), destination):
                raise OSError(f"could not move {source}/{name} into {target}")
        elif status.isDirectory():
            move_into(spark, f"{source}/{name}", f"{target}/{name}")


def claim(spark: SparkSession, path: str) -> None:
    """Mark a folder as owned by this library, or raise if it is non-empty and not yet marked."""
    parent, _, name = path.rpartition("/")
    marker = f"{parent}/_{name}.rentmill"
    if not exists(spark, marker):
        if list_child_names(spark, path):
            raise FileExistsError(
                f"{path} was not written by rentmill; choose another output root"
            )
        touch(spark, marker)


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, prefix: str = "rentmill"
) -> Iterator[str]:
    """Yield a new folder in ``parent`` that is deleted on success and left in place on failure."""
    fs, hadoop_path = _create_unique_folder(spark, parent, prefix)
    yield hadoop_path.toString()
    if not fs.delete(hadoop_path, True):
        raise OSError(f"could not remove the temporary folder {hadoop_path.toString()}")


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder in ``parent`` that is deleted when the application exits."""
    fs, hadoop_path = _create_unique_folder(spark, parent, "rentmill")
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


def _create_unique_folder(spark: SparkSession, parent: str, prefix: str):
    fs, hadoop_path = _resolve(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
