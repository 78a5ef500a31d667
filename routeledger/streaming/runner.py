"""Helpers for reading feeds as streams and writing micro-batches to tables."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from routeledger.session import SHUFFLE_PARTITIONS, fixed_task_count, settings_changed
from routeledger.sources import files
from routeledger.sources.feeds import fingerprint_feeds, locate_feed, read_feed
from routeledger.sources.schemas import FEED_SCHEMAS
from routeledger.sources.tables import Output, Table

# The file backlog is processed in roughly this many micro-batches, or more if a batch would exceed
# `MAX_BATCH_FILES`. An interruption loses at most one batch of work.
BATCHES = 3
MAX_BATCH_FILES = 2000


def read_feed_stream(
    data_dir: str, name: str, out: Output, num_batches: int = BATCHES
) -> DataFrame:
    """Read a feed as a file stream.

    A Parquet directory is read in place. Any other extract is first split into files in a landing table under `out`,
    since a micro-batch cannot be smaller than one file.
    """
    spark = out.spark
    path = locate_feed(spark, data_dir, name)
    if not (path.endswith(".parquet") and files.get_file_info(spark, path).is_folder):
        extract = read_feed(spark, data_dir, name)
        landing = out.table(f"landing/{name}")
        landing.append(
            extract,
            fingerprint_feeds(spark, data_dir, name),
            maxRecordsPerFile=math.ceil(extract.count() / num_batches),
        )
        path = landing.path
    max_files = min(
        max(files.get_file_info(spark, path).file_count // num_batches, 1),
        MAX_BATCH_FILES,
    )
    reader = spark.readStream.schema(FEED_SCHEMAS[name]).options(
        maxFilesPerTrigger=max_files, recursiveFileLookup=True
    )
    # By default, Spark ignores files that are more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path)


def process_available_batches(
    stream: DataFrame,
    out: Output,
    name: str,
    write_batch: Callable[[DataFrame, str], object],
    mode: str = "append",
) -> None:
    """Call `write_batch` with each non-empty micro-batch since the last run and its tag, then stop.

    After a failure, Spark replays the uncommitted batch with the same tag, so tagged writes happen exactly once.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            # count() evaluates the whole batch, which commits its state even if `write_batch` skips a replayed write.
            if batch.persist().count():
                # Streaming sessions disable AQE, but the joins in `write_batch` need it to handle skewed keys.
                with settings_changed(
                    batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
                ):
                    write_batch(batch, f"batch-{batch_id}")
        finally:
            batch.unpersist()

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", out.path("checkpoints", name)
    )
    # Every partition commits its state in every batch, so cap partitions at the core count on a single machine.
    num_partitions = min(
        int(out.spark.conf.get(SHUFFLE_PARTITIONS)), fixed_task_count(out.spark)
    )
    with settings_changed(out.spark, {SHUFFLE_PARTITIONS: str(num_partitions)}):
        query = writer.foreachBatch(run_batch).trigger(availableNow=True).start()
    query.awaitTermination()


def upsert(table: Table, changes: DataFrame, tag: str) -> None:
    table.merge(changes.select(*table.schema.names), tag)
