"""Command-line interface, generated from the function signatures in `frostlane.commands`."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from frostlane import commands
from frostlane.catalog import discover_parameterized_reports, discover_queries
from frostlane.errors import FrostlaneError
from frostlane.session import build_session
from frostlane.sources.scratch import cleanup_scratch
from frostlane.sources.store import TableStore
from frostlane.sources.tables import Tables, load_tables


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or 1 on a handled error or quality gate failure."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:34}{_summary(query)}")
        return 0
    spark = build_session(f"frostlane {args.command}", args.local_cores)
    spark.sparkContext.setLogLevel(args.log_level)
    try:
        kwargs = {}
        for name, parameter in inspect.signature(args.function).parameters.items():
            if name == "spark":
                kwargs[name] = spark
            elif parameter.annotation is Tables:
                kwargs[name] = load_tables(spark, getattr(args, name))
            elif parameter.annotation is TableStore:
                kwargs[name] = TableStore(spark, getattr(args, name))
            else:
                kwargs[name] = getattr(args, name)
        result = args.function(**kwargs)
        if isinstance(result, commands.Gate):
            _write_or_show(result.report, args)
            result.enforce()
        elif isinstance(result, DataFrame):
            _write_or_show(result, args)
        return 0
    except (FrostlaneError, AnalysisException) as error:
        print(f"frostlane: {error}", file=sys.stderr)
        return 1
    finally:
        cleanup_scratch()


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.format(args.format).option("header", True).save(args.output)
    else:
        df.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--local-cores", type=int, help="run here instead of on a cluster"
    )
    common.add_argument(
        "--output", help="a new folder for the whole result, instead of printing"
    )
    common.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json"]
    )
    common.add_argument("--show", type=int, default=60, help="how many rows to print")
    common.add_argument("--log-level", default="ERROR", help="Spark's log level")

    parser = argparse.ArgumentParser(
        prog="frostlane", description="Freight analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    report_parser = subparsers.add_parser(
        "report", help="Run a report with dates and limits of your choice."
    )
    report_subparsers = report_parser.add_subparsers(required=True, metavar="REPORT")
    commands_by_name = {
        func.__name__.replace("_", "-"): func for func in commands.COMMANDS
    }
    for group, functions in [
        (subparsers, commands_by_name),
        (report_subparsers, discover_parameterized_reports()),
    ]:
        for name, function in functions.items():
            command_parser = group.add_parser(
                name, parents=[common], help=_summary(function)
            )
            command_parser.description = inspect.getdoc(function)
            command_parser.set_defaults(function=function)
            for parameter in inspect.signature(function).parameters.values():
                _add_option(command_parser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    annotation = parameter.annotation
    if annotation is Tables:
        parser.add_argument(
            "--data", dest=name, required=True, help="a landing folder or a store"
        )
    elif annotation is TableStore:
        parser.add_argument(f"--{name}", required=True, help="the store to publish to")
    elif name in ("name", "statement"):
        parser.add_argument(name)
    elif annotation is bool:
        parser.add_argument(f"--{name.replace('_', '-')}", action="store_true")
    elif name != "spark":
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_get_converter(annotation),
            required=required,
            default=None if required else parameter.default,
            help=None if required else f"default: {parameter.default}",
        )


def _get_converter(annotation: type) -> Callable[[str], object]:
    """Return an argparse converter for a type annotation. Optional types also accept `none`."""
    base_type, *optional = get_args(annotation) or [annotation]

    def value(text: str) -> object:
        if optional and text == "none":
            return None
        if base_type is datetime:
            timestamp = datetime.fromisoformat(text)
            return (
                timestamp
                if timestamp.tzinfo
                else timestamp.replace(tzinfo=timezone.utc)
            )
        try:
            return date.fromisoformat(text) if base_type is date else base_type(text)
        except ArithmeticError as error:
            raise ValueError(text) from error

    return value


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
