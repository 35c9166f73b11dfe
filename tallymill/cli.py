"""Command-line interface generated from job signatures and docstrings.

``run_word_count(spark, input_folder, *, separator)`` becomes the command
``word-count INPUT_FOLDER --separator``, and a function taking ``(spark, data_dir)`` becomes a
subcommand of ``query``. New jobs are discovered automatically and need no registration.
"""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from types import ModuleType, UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tallymill import jobs, streaming
from tallymill.session import build_session
from tallymill.sinks.files import OutputFormat, write_as

PACKAGES = (jobs, streaming)

_COMMAND_PREFIX = "run_"
_PREVIEW_ROWS = 20


def discover_commands(packages: Sequence[ModuleType] = PACKAGES) -> dict[str, Callable]:
    """Return the ``run_*`` jobs that read and write files, keyed by name without the prefix."""
    return {
        function.__name__.removeprefix(_COMMAND_PREFIX): function
        for function in _iter_public_functions(packages)
        if function.__name__.startswith(_COMMAND_PREFIX)
        and _get_positional_names(function)[:1] == ["spark"]
    }


def discover_table_queries(
    packages: Sequence[ModuleType] = PACKAGES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries over a folder of Parquet tables, keyed by name."""
    return {
        function.__name__: function
        for function in _iter_public_functions(packages)
        if _get_positional_names(function) == ["spark", "data_dir"]
    }


def build_parser(packages: Sequence[ModuleType] = PACKAGES) -> argparse.ArgumentParser:
    """Build the argument parser for all commands and queries."""
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Analytics jobs on Spark."
    )
    command_subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in sorted(discover_commands(packages).items()):
        _add_subcommand(command_subparsers, name, function)

    query_parser = command_subparsers.add_parser(
        "query", help="Run a query over a folder of Parquet tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, function in sorted(discover_table_queries(packages).items()):
        subparser = _add_subcommand(query_subparsers, name, function)
        subparser.add_argument(
            "--output", help="write the result to this folder instead of showing it"
        )
        subparser.add_argument(
            "--format", choices=get_args(OutputFormat), default="parquet"
        )
        subparser.add_argument(
            "--explain", action="store_true", help="also print the final plan"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = PACKAGES
) -> None:
    """Run a command and print its report, if any, as JSON."""
    args = build_parser(packages).parse_args(argv)
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(args.job)
    }
    result = args.job(build_session(f"tallymill {args.job.__name__}"), **job_kwargs)
    if isinstance(result, DataFrame):
        _write_or_show(result, args)
    elif result is not None:
        print(json.dumps(result, default=str, ensure_ascii=False))


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.explain:
        df.explain("formatted")
    if args.output:
        write_as(df, args.output, args.format)
    else:
        df.show(_PREVIEW_ROWS)


def _iter_public_functions(packages: Sequence[ModuleType]) -> Iterator[Callable]:
    for package in packages:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    yield function


def _get_positional_names(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.kind is not parameter.KEYWORD_ONLY
    ]


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the function's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(function).parameters.values())[1:]


def _add_subcommand(
    subparsers: Any, name: str, function: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    parser = subparsers.add_parser(
        name.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    parser.set_defaults(job=function)
    for parameter in _get_job_parameters(function):
        options = _get_argument_options(parameter.annotation)
        if parameter.kind is parameter.KEYWORD_ONLY:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **options
            )
        else:
            parser.add_argument(parameter.name, **options)
    return parser


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` options that parse a string into the annotated type."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if annotation is bool:
        return {"action": "store_true"}
    if origin is Literal:
        return {"choices": type_args}
    if origin is UnionType:
        return _get_argument_options(type_args[0])
    if origin is Sequence:
        return {"nargs": "+", **_get_argument_options(type_args[0])}
    return {"type": date.fromisoformat if annotation is date else annotation}
