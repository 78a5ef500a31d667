"""Atomic multi-table commits using numbered version directories.

A version is committed by creating a single marker file. Readers use the latest committed version, so they see
all of its tables or none. A versioned directory supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

from routeledger.sources import files

_FINISHED = "_FINISHED"
_VERSION = re.compile(r"(\d{8})(?:-\w+)?")


def begin_version(spark: SparkSession, folder: str, tag: str | None = None) -> str:
    """Create the next version's directory and return its fully qualified path."""
    numbers = (
        int(match[1])
        for match in map(_VERSION.fullmatch, files.child_names(spark, folder))
        if match
    )
    name = "-".join(filter(None, (f"{max(numbers, default=0) + 1:08d}", tag)))
    return files.make_folder(spark, files.join(folder, name))


def finish(spark: SparkSession, version: str) -> None:
    files.make_empty_file(spark, files.join(version, _FINISHED))


def list_committed(spark: SparkSession, folder: str) -> list[str]:
    """Return the fully qualified paths of the committed versions, oldest first."""
    return list(_iter_committed_newest_first(spark, folder))[::-1]


def latest_committed(spark: SparkSession, folder: str) -> str | None:
    return next(_iter_committed_newest_first(spark, folder), None)


def _iter_committed_newest_first(spark: SparkSession, folder: str) -> Iterator[str]:
    names = filter(_VERSION.fullmatch, reversed(files.child_names(spark, folder)))
    paths = (files.qualify_path(spark, files.join(folder, name)) for name in names)
    return (path for path in paths if files.exists(spark, files.join(path, _FINISHED)))
