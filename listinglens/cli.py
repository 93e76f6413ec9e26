"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from listinglens.catalog import Job, all_jobs
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.session import build_session
from listinglens.sources.csv_files import write_csv
from listinglens.vocabulary import SUPPORT_HEADINGS

# Parser function and metavar for each supported option type.
_VALUE_TYPES = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "DAY"),
    DayRange: (DayRange.parse, "DAY[..DAY]"),
}
_DATA_HELP = "the folder with the input tables, or catalog:DATABASE[,NAME=TABLE...]"


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("listinglens").setLevel(logging.INFO)

    spark = build_session(f"listinglens {args.job.__name__}", args.local_cores)
    try:
        result_df = args.job(spark, args.data_dir, **_build_kwargs(args.job, args))
    except ValueError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    _output_result(result_df, args)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to all jobs in the catalog."""
    parser = argparse.ArgumentParser(
        prog="listinglens", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--data-dir", required=True, help=_DATA_HELP)
        subparser.add_argument(
            "--local-cores", type=int, metavar="N", help="run on this machine"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "json", "csv"), default="parquet"
        )
        subparser.add_argument(
            "--korean", action="store_true", help="use the support headings"
        )
        _add_options(subparser, job, "job options")
    return parser


def _add_options(
    parser: argparse.ArgumentParser,
    func: Callable,
    title: str,
    description: str | None = None,
) -> None:
    """Add one option per parameter, expanding dataclasses into a group with an option per field."""
    group = parser.add_argument_group(title, description)
    for name, param_type, default in _iter_parameters(func):
        flag = f"--{name.replace('_', '-')}"
        if param_type is bool:
            group.add_argument(flag, action=argparse.BooleanOptionalAction)
        elif param_type in _VALUE_TYPES:
            parse, metavar = _VALUE_TYPES[param_type]
            required = default is inspect.Parameter.empty
            help_text = (
                None
                if required or not default
                else f"default: {_format_default(default)}"
            )
            group.add_argument(
                flag,
                type=partial(_read, parse),
                metavar=metavar,
                required=required,
                help=help_text,
            )
        else:
            _add_options(parser, param_type, name, inspect.getdoc(param_type))


def _format_default(default: object) -> object:
    return "all days" if default == ALL_DAYS else default


def _read(parse: Callable[[str], object], text: str) -> object:
    try:
        return parse(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_kwargs(func: Callable, args: argparse.Namespace) -> dict[str, object]:
    """Convert parsed options to keyword arguments, building dataclasses from their fields."""
    kwargs = {}
    for name, param_type, _ in _iter_parameters(func):
        if param_type not in _VALUE_TYPES and dataclasses.is_dataclass(param_type):
            kwargs[name] = param_type(**_build_kwargs(param_type, args))
        elif getattr(args, name) is not None:
            kwargs[name] = getattr(args, name)
    return kwargs


def _iter_parameters(func: Callable) -> Iterator[tuple[str, type, object]]:
    """Yield the name, type and default of each job parameter, unwrapping optional types."""
    hints = typing.get_type_hints(func)
    for name, parameter in inspect.signature(func).parameters.items():
        if name not in ("spark", "data_dir"):
            param_type, *_ = typing.get_args(hints[name]) or [hints[name]]
            yield name, param_type, parameter.default


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.korean:
        df = df.withColumnsRenamed(SUPPORT_HEADINGS)
    if args.save is None:
        df.show(args.show, truncate=80)
    elif args.format == "csv":
        write_csv(df, args.save)
    else:
        df.write.format(args.format).save(args.save)
