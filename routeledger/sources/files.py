"""File helpers built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

from __future__ import annotations

import posixpath
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    is_folder: bool
    file_count: int
    size: int
    modified: int


def join(folder: str, *names: str) -> str:
    return posixpath.join(str(folder), *names)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it is missing, and return its fully qualified path."""
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def make_empty_file(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve(spark, path)
    fs.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_file_info(spark: SparkSession, path: str) -> FileInfo:
    """Return metadata for a file or directory. A directory's size and file count are computed recursively."""
    fs, hadoop_path = resolve(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return FileInfo(
        status.isDirectory(),
        summary.getFileCount(),
        summary.getLength(),
        status.getModificationTime(),
    )


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
