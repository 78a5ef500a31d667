"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from routeledger.session import is_local, settings_changed
from routeledger.sources import files

# Shuffle files are not read again once a result is materialized, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_stored_steps: list[str] = []


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="routeledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, **options: object) -> DataFrame:
    """Write `rows` to Parquet and read them back. `options` are passed to the `DataFrameWriter`.

    This truncates the lineage, and downstream joins are planned from the actual data size instead of an estimate.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    _stored_steps.append(path)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_shuffle_cleanup(rows: DataFrame, **options: object) -> DataFrame:
    """Materialize `rows` and delete the shuffle files immediately. Intended for shuffle-heavy steps."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows, **options)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each action's shuffle files are deleted as soon as it completes."""
    return settings_changed(spark, _SHUFFLE_CLEANUP_SETTINGS)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the results this process materialized in the block. Consume a job's result before exiting."""
    initial_count = len(_stored_steps)
    try:
        yield
    finally:
        while len(_stored_steps) > initial_count:
            fs, hadoop_path = files.resolve(spark, _stored_steps.pop())
            fs.delete(hadoop_path, True)
