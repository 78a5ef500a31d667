"""Jobs that run each operator over a full table in a data directory, using the production settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `transcripts` (conv_id, text), each stored as `NAME.parquet`. A job
requires only the tables it reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    transform,
)

from routeledger.llm import (
    decontamination,
    fingerprints,
    language_model,
    pieces,
    quality,
    secret_scan,
    simhash,
    token_counts,
    transcripts,
    urls,
)
from routeledger.sources import files

CONTEXT_TOKENS = 2048

URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, a context overflow flag, and the number of characters that fit."""
    counts_df = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), budgets=[CONTEXT_TOKENS]
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        over_limit,
        col("fit_chars")[0].alias("fit_chars"),
    )


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they decode back to the original text."""
    encoded_df = pieces.encode(read_table(spark, data_dir, "documents"))
    return encoded_df.select("doc_id", "piece_ids", "n_pieces", "round_trips")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a scaled sketch of each document for estimating its containment in other documents."""
    fingerprints_df = fingerprints.fingerprint(
        read_table(spark, data_dir, "documents"), {"text": "fingerprint"}
    )
    return fingerprints_df.select("doc_id", "fingerprint")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the pattern-matched spans, and all spans as a string."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter(
        "secrets", lambda span: span.kind != secret_scan.CANDIDATE_PATTERN.kind
    )
    return secret_scan.scan(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in secret_scan.PATTERNS),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
        count_secrets(secret_scan.CANDIDATE_PATTERN.kind),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matched items with their overlap."""
    benchmark_items = decontamination.split_items(
        read_table(spark, data_dir, "benchmark")
    )
    leaks_df = decontamination.find_leaks(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        benchmark_items,
    )
    return leaks_df.select("doc_id", (size("leaks") > 0).alias("contaminated"), "leaks")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id",
        lower(lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def format_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw transcript into turns with roles and render them as ChatML."""
    return transcripts.format_chats(read_table(spark, data_dir, "transcripts")).select(
        "conv_id", "turns", "chat"
    )


def resample_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and sampling decision, targeting documents labelled as high quality."""
    return quality.resample(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    ).decisions


def score_by_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a language model trained on 90% of the corpus."""
    is_held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    return language_model.score_texts(
        read_table(spark, data_dir, "documents"), is_held_out
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to its path template.

    The last number in a page's path is its document id. A page is bad if that document is labelled as toxic or low
    quality. Unlabelled pages are classified but excluded from training.
    """
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    path_doc_id = regexp_extract(
        urls.host_and_path("url")[1], r"(?<![0-9])([0-9]++)[^0-9]*+\z", 1
    )
    is_bad = (col("quality") == 0) | (col("toxic") == 1)
    labels_df = read_table(spark, data_dir, "labels").select(
        "doc_id", is_bad.alias("is_bad")
    )
    template_tree = urls.learn_templates(
        pages_df.withColumn("doc_id", path_doc_id.try_cast("long")).join(
            labels_df, "doc_id"
        )
    )
    classified_df = urls.classify_urls(pages_df, template_tree, URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )
