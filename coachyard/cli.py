"""Command-line interface: ``coachyard JOB SOURCE... [--output FOLDER] [--PARAMETER VALUE ...]``.

Each job is a subcommand. Job parameters that can be parsed from a string are exposed as options.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from coachyard.plans.journal import FeedConflict
from coachyard.registry import Job, discover_jobs, writes_output
from coachyard.session import build_session
from coachyard.sources.extract import SchemaMismatch

_ARGUMENT_PARSERS: dict[str, Callable[[str], Any]] = {
    "int": int,
    "float": float,
    "str": str,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, save_path, num_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    spark = SparkSession.getActiveSession() or build_session(master)
    try:
        result_df = job(spark, **options)
    except (AnalysisException, FeedConflict, SchemaMismatch) as error:
        raise SystemExit(f"coachyard: {error}") from error
    if save_path:
        result_df.write.parquet(save_path)
    elif num_rows:
        result_df.show(num_rows, truncate=60)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coachyard", description="Run a report or a job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or discover_jobs()).items()):
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("``", "").replace("%", "%%")
        command = subparsers.add_parser(
            name, help=summary, description=docstring.replace("``", "")
        )
        command.set_defaults(job=job)
        if inspect.signature(job).parameters["source"].annotation == "str":
            command.add_argument("source", help="folder of the tables")
        else:
            command.add_argument(
                "source", nargs="+", help="warehouse folders, then an extract's"
            )
        if writes_output(job):
            command.add_argument(
                "--output", required=True, help="warehouse folder to write to"
            )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        _add_parameters(command, job)
    return parser


def _add_parameters(command: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("spark", "source", "output"):
            continue
        is_multi_value = isinstance(parameter.default, tuple)
        if is_multi_value:
            type_name = type(parameter.default[0]).__name__
            help_default = " ".join(map(str, parameter.default))
        else:
            type_name = parameter.annotation.removesuffix(" | None")
            help_default = parameter.default
        if type_name in _ARGUMENT_PARSERS:
            command.add_argument(
                f"--{name.replace('_', '-')}",
                type=_ARGUMENT_PARSERS[type_name],
                nargs="+" if is_multi_value else None,
                default=parameter.default,
                help=f"default: {help_default}",
            )
