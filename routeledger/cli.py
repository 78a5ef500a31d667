"""Command-line interface: `python -m routeledger JOB DATA_DIR [options]`. Options are derived from job signatures."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import date
from typing import Any, get_args, get_origin, get_type_hints

from routeledger.jobs import JOBS
from routeledger.search_params import DEFAULT_SEARCH, SearchParams
from routeledger.session import build_session
from routeledger.sources.scratch import temporary_steps


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "routeledger",
) -> None:
    """Parse the arguments and run the selected job. A job is a function that takes a session and a data directory."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    job = jobs[options.pop("job")]
    master, result_dir, num_rows = (
        options.pop(name) for name in ("master", "result_dir", "show")
    )
    if "params" in inspect.signature(job).parameters:
        options["params"] = SearchParams(
            **{name: options.pop(name) for name in asdict(DEFAULT_SEARCH)}
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("routeledger").setLevel(logging.INFO)
    spark = build_session(master)
    with temporary_steps(spark):
        result = job(spark, **options)
        if result_dir:
            result.write.parquet(result_dir)
        else:
            result.show(num_rows, truncate=60)


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, program: str = "routeledger"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a Spark job on the tables in a folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--master", help="where Spark runs, unless spark-submit says so"
        )
        subparser.add_argument(
            "--result-dir",
            help="a new folder for the result as Parquet; without it, rows are shown",
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if type_hints[parameter.name] is SearchParams:
            for name, default in asdict(parameter.default).items():
                _add_option(parser, name, type(default), default)
        else:
            _add_option(
                parser, parameter.name, type_hints[parameter.name], parameter.default
            )


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: Any, default: object
) -> None:
    value_type = next(iter(get_args(type_hint)), type_hint)
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"type": date.fromisoformat if value_type is date else value_type}
    if get_origin(type_hint) is Sequence:
        kwargs["nargs"] = "+"
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )
