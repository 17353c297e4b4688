"""CLI entry point. Run with ``python -m wattshed <command>`` or through spark-submit."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wattshed.cli import reports, rollups, streams, tables
from wattshed.cli.commands import Command, collect_commands
from wattshed.session import build_session, cached
from wattshed.sources.csv_files import write_csv
from wattshed.sources.storage import temporary_work
from wattshed.sources.tables import ConcurrentWriteError, UnfinishedWriteError

COMMANDS = collect_commands(tables, streams, rollups, reports)

# These errors have actionable messages, so they are printed without a stack trace.
USER_FACING_ERRORS = (
    AnalysisException,
    ConcurrentWriteError,
    OSError,
    UnfinishedWriteError,
    ValueError,
)


def build_parser(
    commands: Sequence[Command] = COMMANDS,
    description: str = "Meter telemetry jobs on Spark.",
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("wattshed", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        for name, options in command.arguments:
            subparser.add_argument(name, **options)
        if command.has_result:
            subparser.add_argument(
                "--csv", metavar="FOLDER", help="write the whole result there"
            )
            subparser.add_argument(
                "--show", type=int, metavar="N", help="rows to print otherwise"
            )
        subparser.set_defaults(command=command, csv=None, show=50)
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    parser: argparse.ArgumentParser | None = None,
) -> int:
    """Run one command, clean up its temporary files and return the exit code."""
    options = vars((parser or build_parser()).parse_args(argv))
    command = options.pop("command")
    csv_dir = options.pop("csv")
    max_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattshed").setLevel(logging.INFO)

    def output_result(result_df: DataFrame | None) -> None:
        if csv_dir is not None:
            write_csv(result_df, csv_dir)
        elif result_df is not None:
            result_df.show(max_rows, truncate=False)

    spark = spark or build_session(f"wattshed {command.name}")
    try:
        with temporary_work(spark):
            result_df = command.run(spark, **options)
            if command.fails_if is None:
                output_result(result_df)
                return 0
            with cached(result_df):
                output_result(result_df)
                return 0 if result_df.filter(command.fails_if).isEmpty() else 1
    except USER_FACING_ERRORS as error:
        print(f"wattshed {command.name}: {error}", file=sys.stderr)
        return 1
