"""CLI tests for the LLM jobs. The chat turns are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from routeledger.cli import build_parser, main
from routeledger.llm.__main__ import JOBS


def read_result(job, data_dir):
    main([job, str(data_dir), "--result-dir", str(data_dir / "result")], JOBS)
    return pq.read_table(data_dir / "result").to_pylist()


def test_formats_raw_transcripts(spark, tmp_path):
    pq.write_table(
        pa.table({"conv_id": [7], "text": ["Human: Ready?\n\nAI: Yes."]}),
        tmp_path / "transcripts.parquet",
    )
    (row,) = read_result("format_transcripts", tmp_path)
    assert (
        row["chat"]
        == "<|im_start|>user\nReady?<|im_end|>\n<|im_start|>assistant\nYes.<|im_end|>\n"
    )


def test_fingerprints_match_only_for_identical_documents(spark, tmp_path):
    texts = [" ".join(map(str, range(start, 200))) for start in (0, 0, 100)]
    pq.write_table(
        pa.table({"doc_id": [0, 1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    fingerprints = {
        row["doc_id"]: row["fingerprint"]
        for row in read_result("fingerprint_documents", tmp_path)
    }
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


def test_pipeline_accepts_out_dir_for_resuming():
    assert (
        build_parser({"run": corpus_pipeline.run})
        .parse_args(["run", "data", "--out-dir", "out"])
        .out_dir
        == "out"
    )
