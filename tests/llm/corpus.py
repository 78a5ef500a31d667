"""Small test corpora. All texts here are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in os ul ée ñi".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "st")
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  words\n",
    "Two  words\n",
    "ÉCOLE İstanbul ΣΟΦΌΣ straße été ﬁn a\xa0b　c\x1cd\x85e",
    "😀 中文没有空格 한국어 \x00 ﻿ ▁ 𝔘",
    "it's they're we'll 'r '' 12345 <|endoftext|>!<|startoftext|> <s> </w>",
    "x" * 20_000,
    "very long text " * 20_000,
]


def generate_text(rng: Random, num_words: int) -> str:
    """Generate random sentences whose word frequencies follow a Zipf distribution."""
    words = rng.choices(
        VOCABULARY, [1 / rank for rank in range(1, len(VOCABULARY) + 1)], k=num_words
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def reference_shingles(text: str | None, length: int) -> list[bytes]:
    words = reference_words(text)
    return [
        b" ".join(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    ]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's output or intermediate columns, plus one with a dot in its name."""
    return df.withColumns({name: lit("clutter") for name in (*names, "odd.name")})


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is None, row[key])
    )


def read_texts(data_dir: str) -> list[str]:
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
