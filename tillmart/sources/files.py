"""Helpers for listing folders and reading and writing small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class FolderEntry(NamedTuple):
    """A file or subfolder in a folder listing."""

    name: str
    is_folder: bool


class DiskUsage(NamedTuple):
    """File count and total size in bytes."""

    files: int
    size: int


def get_disk_usage(spark: SparkSession, folder: str) -> DiskUsage:
    """Return the file count and total size in bytes of a folder, including subfolders."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return DiskUsage(summary.getFileCount(), summary.getLength())


def list_folder(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> list[FolderEntry]:
    """List a folder's direct children that match a glob pattern, sorted by name; empty if the folder is missing."""
    return [
        FolderEntry(status.getPath().getName(), status.isDirectory())
        for status in _glob_status(spark, folder, pattern)
    ]


def get_last_entry_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last matching entry name in a folder, or None if nothing matches."""
    matches = _glob_status(spark, folder, pattern)
    return matches[len(matches) - 1].getPath().getName() if len(matches) else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by renaming a temporary file. An existing file is never overwritten."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{path}.{uuid.uuid4().hex}.unfinished"
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when Spark's JVM exits. Do nothing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob_path(folder)}/{pattern}"
    )
    return fs.globStatus(hadoop_path) or []


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
