"""Readers that load the input feeds with their declared schemas.

A feed is a file or directory named `NAME.parquet`, `NAME.csv` or `NAME.json` in the data directory.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, from_json, xxhash64
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from routeledger.session import apply_session_defaults
from routeledger.sources import files
from routeledger.sources.schemas import FEED_SCHEMAS

_log = logging.getLogger(__name__)

FORMATS = ("parquet", "csv", "json")

# Typical Parquet row group size. A row group is never split across tasks.
ROW_GROUP_BYTES = 128 * 2**20


def locate_feed(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the first existing path for a feed, trying `FORMATS` in order."""
    for extension in FORMATS:
        path = files.join(data_dir, f"{name}.{extension}")
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(
        f"{data_dir} holds no feed {name} as any of: {', '.join(FORMATS)}"
    )


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw feed, including duplicates. Every job starts here, so this also applies the session defaults."""
    path = locate_feed(apply_session_defaults(spark), data_dir, name)
    schema = FEED_SCHEMAS[name]
    if path.endswith(".csv"):
        return _read_csv(spark, path, StructType.fromDDL(schema))
    if path.endswith(".json"):
        return spark.read.json(path, schema, mode="FAILFAST")
    return spark.read.schema(schema).parquet(path)


def read_optional_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed, or log a warning and return an empty DataFrame if it is missing."""
    try:
        return read_feed(spark, data_dir, name)
    except FileNotFoundError as exc:
        _log.warning("%s; going on without it", exc)
        return spark.createDataFrame([], FEED_SCHEMAS[name])


def read_feeds(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_feed(spark, data_dir, name) for name in names]


def read_feed_repartitioned(
    spark: SparkSession, data_dir: str, name: str, *partition_cols: str
) -> DataFrame:
    """Read a feed that is costly to process, repartitioning by `partition_cols` if its scan would leave cores idle."""
    df = read_feed(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    size_bytes = files.get_file_info(spark, locate_feed(spark, data_dir, name)).size
    return (
        df.repartition(cores, *partition_cols)
        if size_bytes < cores * ROW_GROUP_BYTES
        else df
    )


def fingerprint_feeds(
    spark: SparkSession, data_dir: str, *names: str, settings: object = None
) -> str:
    """Return a short hash of the feeds' current file metadata and a job's settings.

    Jobs tag their output with it, so a restart can distinguish completed work from output based on different input.
    """
    signatures = [
        _file_signature(spark, locate_feed(spark, data_dir, name)) for name in names
    ]
    return hashlib.sha256(repr((signatures, settings)).encode()).hexdigest()[:16]


def _file_signature(spark: SparkSession, path: str) -> tuple:
    """Return a file's path, size and modification time, or a directory's path and a hash of its files' metadata.

    A directory's own modification time does not reliably reflect changes to its contents.
    """
    info = files.get_file_info(spark, path)
    if not info.is_folder:
        return path, info.size, info.modified
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return (
        path,
        listing.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0],
    )


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with a header row. CSV has no array type, so arrays are parsed from JSON strings like `[3, 1, 2]`."""
    array_types = {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, ArrayType)
    }
    csv_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in array_types else f
            for f in schema
        ]
    )
    df = spark.read.csv(
        path,
        csv_schema,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        mode="FAILFAST",
    )
    return df.withColumns(
        {name: from_json(name, data_type) for name, data_type in array_types.items()}
    )
