"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, secret redaction, tokenization.

Each stage takes the session, the previous stage's output, and the data directory, which also contains the `labels`
and `benchmark` tables. All stages except the last preserve the input columns. Each stage documents how it handles null
and empty texts, null ids and duplicate rows; empty input produces empty output.

Usage: `python corpus_pipeline.py run DATA_DIR --out-dir OUT_DIR`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from routeledger.cli import main
from routeledger.llm import decontamination, pieces, quality, secret_scan, simhash
from routeledger.llm.expressions import temp_column_name
from routeledger.llm.queries import read_table
from routeledger.sources import files, versions
from routeledger.sources.feeds import fingerprint_feeds
from routeledger.sources.scratch import (
    materialize_with_shuffle_cleanup,
    shuffle_cleanup,
)

_log = logging.getLogger("routeledger.corpus_pipeline")


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents that resemble those labelled high quality. Drops null and blank texts; keeps duplicates."""
    return quality.resample(docs, read_table(spark, sf_dir, "labels")).kept(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each SimHash cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, decontamination.split_items(read_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for modified texts. All rows are kept, and nulls stay null."""
    original_text_col = temp_column_name()
    masked = secret_scan.redact(docs.withColumn(original_text_col, col("text")))
    n_chars = when(col("text") != col(original_text_col), length("text")).otherwise(
        col("n_chars")
    )
    return masked.withColumn("n_chars", n_chars).drop(original_text_col)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece token ids. Null and empty texts produce no tokens."""
    return pieces.encode(docs).drop("text")


STAGES = [
    ("quality_classifier", select_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece_encoding", encode_pieces),
]

# Side inputs that each stage reads in addition to the documents.
_SIDE_TABLES = {
    "quality_classifier": ["labels"],
    "benchmark_decontamination": ["benchmark"],
}


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`, materializing each stage's output as Parquet.

    Outputs go to the session's shared directory, or are persisted under `out_dir`. A rerun with the same `out_dir`
    resumes from the first stage that is incomplete or whose inputs have changed: a new benchmark reruns neither quality
    filtering nor deduplication. Use a new `out_dir` after changing the code or the tokenizer.
    """
    if out_dir:
        return _run_pending_stages(spark, sf_dir, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, sf_dir))
    return docs


def _run_pending_stages(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run missing or stale stages. Fingerprints include the upstream version, so a rerun invalidates later stages."""
    docs = read_table(spark, data_dir, "documents")
    upstream = fingerprint_feeds(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage_dir = files.join(out_dir, name)
        tag = fingerprint_feeds(
            spark, data_dir, *_SIDE_TABLES.get(name, ()), settings=upstream
        )
        version = versions.latest_committed(spark, stage_dir)
        if version is None or not version.endswith(tag):
            output_df = stage(spark, docs, data_dir)
            version = versions.begin_version(spark, stage_dir, tag)
            with shuffle_cleanup(spark):
                output_df.write.parquet(files.join(version, "documents.parquet"))
            versions.finish(spark, version)
        docs = read_table(spark, version, "documents")
        upstream = version
        _log.info("%s has kept %d documents in %s", name, docs.count(), version)
    return docs


if __name__ == "__main__":
    main(jobs={"run": run}, program="corpus_pipeline.py")
