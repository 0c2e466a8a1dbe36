"""Command-line interface. Each job's options are derived from its function signature."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import Any, get_args

from pyspark.sql import SparkSession

from chatloom.jobs import JOBS
from chatloom.session import build_session
from chatloom.sources.store import Store


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_PARSERS = {str: str, int: int, date: date.fromisoformat, datetime: instant}
_SHARED_OPTIONS = {
    "output_dir": "where to keep the job's tables; without it they are discarded at the end",
    "files_per_batch": "the most files of a log in one batch; by default all that are waiting",
    "every": "keep running and look for files at this interval, such as '1 minute'",
}


def _optional_parameters(func: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(func).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for parameter in _optional_parameters(func):
        param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type in _PARSERS:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=_PARSERS[param_type],
                default=parameter.default,
                help=_SHARED_OPTIONS.get(parameter.name, "default: %(default)s"),
            )


def _collect_options(func: Callable, parsed_args: dict[str, Any]) -> dict[str, Any]:
    options = {}
    for parameter in _optional_parameters(func):
        param_type = parameter.annotation
        if dataclasses.is_dataclass(param_type):
            options[parameter.name] = param_type(
                **_collect_options(param_type, parsed_args)
            )
        elif parameter.name in parsed_args:
            options[parameter.name] = parsed_args[parameter.name]
    return options


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus ``compact`` for table maintenance."""
    parser = argparse.ArgumentParser(
        "chatloom", description="Runs one Spark job on a folder."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        job_parser.add_argument(
            "data_dir", help="the folder that holds <table>.parquet"
        )
        _add_options(job_parser, job)
        job_parser.add_argument(
            "--save", metavar="FOLDER", help="write the result to this new folder"
        )
        job_parser.add_argument(
            "--show", metavar="ROWS", type=int, default=25, help="rows to print"
        )
    compact_parser = subparsers.add_parser("compact", help=compact.__doc__)
    compact_parser.add_argument(
        "output_dir", help="a job's output folder, while the job is not running"
    )
    return parser


def compact(spark: SparkSession, output_dir: str) -> None:
    """Compact the tables in an output directory and list the directories no longer in use."""
    store = Store(spark, output_dir)
    with store.transaction() as txn:
        for table in txn:
            txn.compact(table)
    print(*store.unused_folders(), sep="\n")


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Parse the arguments and run the selected command. ``jobs`` defaults to the chat jobs."""
    args = build_parser(jobs).parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "compact":
        compact(spark, args.output_dir)
        return
    job = jobs[args.command]
    result = job(spark, args.data_dir, **_collect_options(job, vars(args)))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)
