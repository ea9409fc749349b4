"""Argument parsing for the CLI commands."""

import inspect
import os
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import date
from urllib.parse import urlsplit

from weekpulse.catalog import named_queries
from weekpulse.cli import commands
from weekpulse.days import DEFAULT_DAY, day_range
from weekpulse.operators.manifest import KEY_PLACEHOLDER
from weekpulse.sources.fetch import RetryPolicy


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Parsing stores the selected handler in ``command``."""
    parser = ArgumentParser(
        prog="weekpulse",
        description="Build, maintain and query a lake of hourly event archives.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("init", commands.init, _add_lake_arguments, _database)
    add_command(
        "refresh",
        commands.refresh,
        _add_lake_arguments,
        _days,
        _source,
        _database,
        _add_strict_argument,
        _add_rescan_argument,
    )
    add_command(
        "backfill",
        commands.backfill,
        _add_lake_arguments,
        _days,
        _source,
        _database,
        _add_strict_argument,
        _add_rescan_argument,
    )
    add_command(
        "ingest",
        commands.ingest,
        _add_lake_arguments,
        _days,
        _source,
        _add_strict_argument,
    )
    add_command(
        "clean",
        commands.clean,
        _add_lake_arguments,
        _days,
        _add_strict_argument,
        _add_rescan_argument,
    )
    add_command("merge", commands.merge, _add_lake_arguments, _days)
    add_command("aggregate", commands.aggregate, _add_lake_arguments, _days)
    add_command(
        "load",
        commands.load,
        _add_lake_arguments,
        _days,
        _database,
        _add_strict_argument,
    )
    add_command(
        "correct",
        commands.correct,
        _add_lake_arguments,
        _add_days_argument,
        _add_output_argument,
    )
    add_command(
        "compact",
        commands.compact,
        _add_lake_arguments,
        _add_days_argument,
        _add_output_argument,
    )
    add_command("reflag", commands.reflag, _add_lake_arguments)
    add_command("add-types", commands.add_types, _add_lake_arguments, _database)
    add_command(
        "report", commands.report, _add_lake_arguments, _database, _add_output_argument
    )
    add_command("queries", commands.list_queries)

    query_parser = add_command(
        "query", commands.query, _add_lake_arguments, _database, _add_output_argument
    )
    query_parser.add_argument(
        "name", choices=named_queries(), metavar="name", help="see `queries`"
    )

    stream_parser = add_command("stream", commands.stream, _add_lake_arguments)
    stream_parser.add_argument("name", choices=commands.STREAMS)
    stream_parser.add_argument(
        "--interval", help='keep running, with a batch every "5 minutes", say'
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files in one batch"
    )
    return parser


def day_or_range(text: str) -> list[date]:
    """Parse a date (``2025-01-15``) or an inclusive range (``2025-01-15..2025-01-28``)."""
    start, _, end = text.partition("..")
    return day_range(start, end or start)


def source_address(text: str) -> str:
    """Validate a source template. Local paths are made absolute so all tasks resolve them alike."""
    if KEY_PLACEHOLDER not in text:
        raise ArgumentTypeError(f"it must contain {KEY_PLACEHOLDER}")
    return text if urlsplit(text).scheme else os.path.abspath(text)


def _add_lake_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lake", required=True, help="the folder that holds all layers"
    )
    parser.add_argument(
        "--s3-endpoint", help="an S3-compatible store for s3a:// folders"
    )


def _days(parser: ArgumentParser) -> None:
    help_text = f"DAY or FIRST..LAST (default: {DEFAULT_DAY})"
    parser.add_argument(
        "--days", type=day_or_range, default=[DEFAULT_DAY], help=help_text
    )


def _add_days_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--days", type=day_or_range, help="DAY or FIRST..LAST (default: all)"
    )


def _source(parser: ArgumentParser) -> None:
    help_text = (
        "the address or path of the files, with {file_key} in place of their name"
    )
    parser.add_argument("--source", type=source_address, required=True, help=help_text)
    parser.add_argument(
        "--attempts", type=int, default=RetryPolicy.attempts, help="per file"
    )
    parser.add_argument(
        "--timeout", type=float, default=RetryPolicy.timeout_s, help="in seconds"
    )
    parser.add_argument(
        "--min-wait", type=float, default=RetryPolicy.min_wait_s, help="in seconds"
    )
    parser.add_argument(
        "--max-wait", type=float, default=RetryPolicy.max_wait_s, help="in seconds"
    )


def _database(parser: ArgumentParser) -> None:
    env_var_names = " and ".join(commands.CREDENTIAL_ENV_VARS.values())
    help_text = f"a JDBC address, with the login in {env_var_names} (default: serve from the lake itself)"
    parser.add_argument("--database", help=help_text)


def _add_strict_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail if anything was left out"
    )


def _add_rescan_argument(parser: ArgumentParser) -> None:
    help_text = "another program has added to silver, so search all of its dates for the days' rows"
    parser.add_argument("--rescan", action="store_true", help=help_text)


def _add_output_argument(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="a new folder for the whole result as Parquet")
