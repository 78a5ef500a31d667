"""Result tables stored as append-only Parquet directories.

Each write goes to a new, numbered subdirectory and is committed once Spark creates its `_SUCCESS` marker. Partial
writes are therefore never read, and nothing has to be overwritten or deleted. A write may have a tag, which acts
as an idempotency key: repeating a tagged write is a no-op, so reruns and replayed micro-batches are safe.

A table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import takewhile
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, regexp_extract, row_number
from pyspark.sql.types import StructType

from routeledger.sources import files
from routeledger.sources.scratch import new_scratch_path

_log = logging.getLogger(__name__)

# Optional tombstone flag on merged rows: true deletes the row's key from the table.
DELETED_COLUMN = "is_deleted"

# A merge triggers compaction once the table spans this many writes, which keeps reads cheap.
COMPACT_AFTER = 32

_TAG_PATTERN = r"[A-Za-z0-9_.-]+"
_WRITE_FOLDER_PATTERN = re.compile(
    rf"(\d{{8}})-(replace|compact|append|merge)(?:-({_TAG_PATTERN}))?"
)

T = TypeVar("T")


class _Write(NamedTuple):
    path: str
    number: int
    kind: str
    tag: str | None


class Table:
    """A file-backed table. `key` is required for merges, and `schema` for reads before the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: str | StructType | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.file_format = file_format
        self.path = str(path)
        self.key = list(key)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._known_writes: list[_Write] | None = None

    def as_only_writer(self) -> Table:
        """Cache the directory listing and track later writes in memory. Requires exclusive write access while in use.

        A stream adds a subdirectory per micro-batch and would slow down if it listed them all each time.
        """
        self._known_writes = self._writes()
        return self

    def exists(self) -> bool:
        return bool(self._current_writes())

    def holds(self, tag: str) -> bool:
        """Return whether a write with this tag was committed and the table has not been replaced since."""
        for write in reversed(self._writes()):
            if (write.tag == tag or write.kind == "replace") and self._is_finished(
                write
            ):
                return write.tag == tag
        return False

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        writes = self._current_writes()
        if not writes and self.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        if self.schema is None:
            self.schema = (
                self.spark.read.load(writes[-1].path, self.file_format)
                .drop(DELETED_COLUMN)
                .schema
            )
        base_writes = list(takewhile(lambda write: write.kind != "merge", writes))
        base_df = self.spark.read.load(
            [write.path for write in base_writes], self.file_format, self.schema
        )
        if len(base_writes) == len(writes):
            return base_df
        changes = self._latest_changes(writes[len(base_writes) :])
        upserts = changes.filter(~col(DELETED_COLUMN).eqNullSafe(True)).drop(
            DELETED_COLUMN
        )
        return (
            upserts.unionByName(base_df.join(changes, self.key, "left_anti"))
            if base_writes
            else upserts
        )

    def read_tagged(self, tag: str) -> DataFrame:
        """Read only the committed writes with this tag."""
        paths = [
            write.path
            for write in self._writes()
            if write.tag == tag and self._is_finished(write)
        ]
        return self.spark.read.load(paths, self.file_format, self.schema)

    def replace(self, df: DataFrame, tag: str | None = None) -> Table:
        """Replace the table's contents with `df`."""
        return self._write("replace", df, tag)

    def append(self, df: DataFrame, tag: str | None = None, **options: object) -> Table:
        """Append `df` atomically. `options` are passed to Spark's DataFrameWriter."""
        return self._write("append", df, tag, **options)

    def merge(self, changes: DataFrame, tag: str | None = None) -> Table:
        """Upsert or delete rows by key. Writes only `changes`, which must have at most one row per key."""
        return self._write("merge", changes, tag).compact(COMPACT_AFTER)

    def compact(self, min_writes: int = 2) -> Table:
        """Compact the table into a single write if it spans at least `min_writes` writes."""
        return (
            self._write("compact", self.read(), None)
            if len(self._current_writes()) >= min_writes
            else self
        )

    def _write(
        self, kind: str, df: DataFrame, tag: str | None, **options: object
    ) -> Table:
        if tag is not None and not re.fullmatch(_TAG_PATTERN, tag):
            raise ValueError(
                f"a tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
            )
        self.schema = df.drop(DELETED_COLUMN).schema
        if tag is not None and self.holds(tag):
            _log.info("Skipped %s, which holds %s already", self.path, tag)
            return self
        number = max((write.number for write in self._writes()), default=0) + 1
        folder = files.join(
            self.path, "-".join(filter(None, (f"{number:08d}", kind, tag)))
        )
        if self._known_writes is not None:
            self._known_writes.append(_Write(folder, number, kind, tag))
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(folder, self.file_format, **options)
        _log.info("Wrote %s", folder)
        return self

    def _latest_changes(self, writes: list[_Write]) -> DataFrame:
        if not self.key:
            raise ValueError(
                f"{self.path} holds merged rows and cannot be read without its key"
            )
        schema = StructType(list(self.schema)).add(DELETED_COLUMN, "boolean")
        changes = self.spark.read.load(
            [write.path for write in writes], self.file_format, schema
        )
        if len(writes) == 1:
            return changes
        write_number = regexp_extract(
            "_metadata.file_path", r"/(\d{8})-[^/]+/[^/]+$", 1
        ).cast("int")
        window = Window.partitionBy(*self.key).orderBy(desc("_write"))
        ranked = changes.withColumn("_write", write_number).withColumn(
            "_age", row_number().over(window)
        )
        return ranked.filter(col("_age") == 1).drop("_write", "_age")

    def _current_writes(self) -> list[_Write]:
        """Return the committed writes starting at the latest replace or compaction, oldest first."""
        current = []
        for write in filter(self._is_finished, reversed(self._writes())):
            current.insert(0, write)
            if write.kind in ("replace", "compact"):
                break
        return current

    def _writes(self) -> list[_Write]:
        if self._known_writes is not None:
            return self._known_writes
        matches = filter(
            None,
            map(
                _WRITE_FOLDER_PATTERN.fullmatch,
                files.child_names(self.spark, self.path),
            ),
        )
        return [
            _Write(files.join(self.path, match[0]), int(match[1]), match[2], match[3])
            for match in matches
        ]

    def _is_finished(self, write: _Write) -> bool:
        return files.exists(self.spark, files.join(write.path, "_SUCCESS"))


class Output:
    """The output directory for a job's tables. Defaults to a new directory in the shared scratch location."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "output"))

    def path(self, *names: str) -> str:
        return files.join(self.folder, *names)

    def subfolder(self, name: str) -> Output:
        return Output(self.spark, self.path(name))

    def table(
        self, name: str, key: Sequence[str] = (), schema: str | StructType | None = None
    ) -> Table:
        return Table(self.spark, self.path(name), key, schema)

    def publish(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Replace a table and return its stored contents."""
        return self.table(name).replace(df, tag).read()

    def publish_lines(
        self, name: str, lines: DataFrame, tag: str | None = None
    ) -> DataFrame:
        """Replace a text-format table with the single column of `lines` and return its stored contents."""
        return (
            Table(self.spark, self.path(name), file_format="text")
            .replace(lines, tag)
            .read()
        )

    def publish_all(
        self, tables: Mapping[str, DataFrame], tag: str | None = None
    ) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently."""
        results = run_concurrently(
            self.spark,
            [partial(self.publish, name, df, tag) for name, df in tables.items()],
        )
        return dict(zip(tables, results, strict=True))


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that the cluster is not idle between them."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
