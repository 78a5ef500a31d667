"""Tests for the corpus pipeline. The documents, benchmark item and credential are synthetic."""

import shutil
from functools import partial
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

import corpus_pipeline
from routeledger.llm import pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    with_conflicting_columns,
)

STAGES = [stage for _, stage in corpus_pipeline.STAGES]

RANDOM = Random(1)
BENCHMARK_ITEM = generate_text(RANDOM, 40)
CLEAN_TEXTS = [generate_text(RANDOM, 1500) for _ in range(40)]
LOW_QUALITY_TEXTS = [
    generate_text(RANDOM, 300).replace(" ", " $$$ ") for _ in range(10)
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *CLEAN_TEXTS[:38],
        f"{CLEAN_TEXTS[38]} password = hunter2hunter2",
        f"{CLEAN_TEXTS[39]} {BENCHMARK_ITEM}",
        CLEAN_TEXTS[0],
        f"{CLEAN_TEXTS[1]} ba",
        *LOW_QUALITY_TEXTS,
    ]
    tables = {
        "documents": [
            dict(doc_id=i, text=text, lang="xx", source="a", n_chars=len(text))
            for i, text in enumerate(texts)
        ],
        "labels": [
            dict(doc_id=i, quality=int(i < 42), toxic=0)
            for i in [*range(0, 42, 2), *range(42, 52)]
        ],
        "benchmark": [dict(item_id=0, text=BENCHMARK_ITEM)],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, data_dir):
    rows = collect_sorted(pieces.decode(corpus_pipeline.run(spark, data_dir)))
    assert [row["decoded"] for row in rows] == [
        *CLEAN_TEXTS[:38],
        f"{CLEAN_TEXTS[38]} password = [SECRET]",
    ]
    assert [(row["doc_id"], row["n_chars"]) for row in rows] == [
        (i, len(row["decoded"])) for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    ("stage", "kept"), list(zip(STAGES, [8, 8, 11, 11, 11], strict=True))
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, stage, kept):
    docs = documents(
        spark, EDGE_CASE_TEXTS, [None, 100, 101, None, 104, 104, *range(105, 110)]
    )
    docs = docs.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    )
    docs = with_conflicting_columns(
        docs,
        "quality",
        "keep",
        "simhash",
        "component_id",
        "leaks",
        "secrets",
        "count",
        "value",
    )
    result = stage(spark, docs, data_dir)
    assert (
        len(result.collect()) == kept
        and stage(spark, docs.limit(0), data_dir).collect() == []
    )
    assert result.dtypes == docs.dtypes or stage is STAGES[-1]


def test_restart_reruns_only_incomplete_and_stale_stages(
    spark, data_dir, tmp_path, monkeypatch
):
    data_dir, calls, failing_stages = (
        shutil.copytree(data_dir, tmp_path / "data"),
        [],
        {3},
    )

    def run_stub_stage(stage_index, spark, docs, data_dir):
        calls.append(stage_index)
        df = docs.filter(col("doc_id") != stage_index)
        return (
            df.filter(assert_true(col("doc_id") < 50).isNull())
            if stage_index in failing_stages
            else df
        )

    def run_and_record_stages():
        calls.clear()
        rows = (
            corpus_pipeline.run(spark, data_dir, tmp_path / "out")
            .select("doc_id")
            .collect()
        )
        assert sorted(row.doc_id for row in rows) == list(range(5, 52))
        return calls

    stub_stages = [
        (name, partial(run_stub_stage, i))
        for i, (name, _) in enumerate(corpus_pipeline.STAGES)
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stub_stages)
    with pytest.raises((PySparkException, Py4JJavaError)):
        run_and_record_stages()
    failing_stages.clear()
    assert run_and_record_stages() == [3, 4]
    assert run_and_record_stages() == []
    pq.write_table(
        pa.table({"item_id": [0, 1], "text": [BENCHMARK_ITEM, CLEAN_TEXTS[0]]}),
        data_dir / "benchmark.parquet",
    )
    assert run_and_record_stages() == [2, 3, 4]
