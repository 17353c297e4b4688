"""The ``@command`` decorator and shared CLI argument definitions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from types import ModuleType
from typing import Any, get_type_hints

from pyspark.sql import DataFrame

from wattshed import clock

Argument = tuple[str, dict[str, Any]]


@dataclass(frozen=True)
class Command:
    """A subcommand that takes a SparkSession and parsed ``arguments`` and may return a DataFrame.

    If any row matches the SQL predicate ``fails_if``, the command outputs its result and then
    exits with a nonzero code.
    """

    run: Callable[..., DataFrame | None]
    arguments: tuple[Argument, ...]
    fails_if: str | None

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")

    @property
    def summary(self) -> str:
        return self.run.__doc__

    @property
    def has_result(self) -> bool:
        return get_type_hints(self.run)["return"] is DataFrame


def command(
    *arguments: Argument, fails_if: str | None = None
) -> Callable[[Callable], Command]:
    return lambda func: Command(func, arguments, fails_if)


def collect_commands(*modules: ModuleType) -> list[Command]:
    return [
        obj
        for module in modules
        for obj in vars(module).values()
        if isinstance(obj, Command)
    ]


def argument(name: str, help_text: str, **options: Any) -> Argument:
    return name, {"help": help_text, **options}


def flag_argument(name: str, help_text: str) -> Argument:
    return argument(name, help_text, action="store_true")


def duration_argument(name: str, help_text: str, **options: Any) -> Argument:
    return argument(
        name, f"{help_text}, such as '3 hours'", type=clock.parse_duration, **options
    )


def timestamp_argument(name: str, help_text: str, **options: Any) -> Argument:
    return argument(
        name, f"{help_text} (ISO-8601 or 'now')", type=clock.parse_instant, **options
    )


def named_paths_argument(name: str, help_text: str, **options: Any) -> Argument:
    return argument(
        name, help_text, nargs="+", type=named_path, metavar="NAME=PATH", **options
    )


def named_path(text: str) -> tuple[str, str]:
    name, path = text.split("=", 1)
    return name, path


TABLE_ARG = argument("table", "the readings table")
ROLLUPS_ARG = argument("rollups", "the folder of the three rollups")
OUTPUT_ARG = argument("output", "the folder for the results")
AT_ARG = timestamp_argument("--at", "the time to run as of", default="now")
METER_ID_ARG = argument("--meter-id", "only this meter")
