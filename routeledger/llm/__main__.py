"""Command-line entry point for the text jobs: `python -m routeledger.llm JOB DATA_DIR [options]`."""

from routeledger.cli import main
from routeledger.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.count_tokens,
        queries.encode_pieces,
        queries.fingerprint_documents,
        queries.scan_secrets,
        queries.find_benchmark_leaks,
        queries.group_near_duplicates,
        queries.format_transcripts,
        queries.resample_by_quality,
        queries.score_by_language_model,
        queries.filter_urls,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS, program="routeledger.llm")
