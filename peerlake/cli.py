"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, time, timedelta

from peerlake.catalog import JOBS, REPORT_SORT_ORDER
from peerlake.functions.clock import to_microseconds
from peerlake.plans.loading import RejectedRows
from peerlake.session import build_session
from peerlake.sources.scratch import scratch_scope


def duration(text: str) -> timedelta:
    """Parse a duration in HH:MM or HH:MM:SS format."""
    return timedelta(microseconds=to_microseconds(time.fromisoformat(text)))


_ARGUMENT_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    time: time.fromisoformat,
    timedelta: duration,
}
_ARGUMENT_HELP = {
    "source": "a folder of <table>.parquet entries, or a store",
    "target": "the store to write to; by default a new folder under spark.checkpoint.dir",
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run the selected job and return the exit code."""
    args = _build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    spark = build_session(args.master)
    with scratch_scope(spark):
        try:
            result = job(spark, **_build_kwargs(job, args))
        except (FileNotFoundError, RejectedRows) as error:
            print(f"peerlake {args.job}: {error}", file=sys.stderr)
            return 1
        if order_by := args.order_by or (
            not args.output and REPORT_SORT_ORDER.get(args.job)
        ):
            result = spark.sql(
                f"SELECT * FROM {{rows}} ORDER BY {order_by}", rows=result
            )
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=60)
        return int(args.expect_empty and not result.isEmpty())


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="peerlake", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_parameters(subparser, subparser, job)
        group = subparser.add_argument_group("running")
        group.add_argument(
            "--master", help="the Spark master, if not given to spark-submit"
        )
        group.add_argument(
            "--order-by", help='how to sort the result, such as "xp DESC, peer"'
        )
        group.add_argument(
            "--output", help="a new folder for the whole result, instead of printing"
        )
        group.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        group.add_argument(
            "--expect-empty", action="store_true", help="exit with 1 on any row"
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, group, func: Callable) -> None:
    for param in _get_parameters(func):
        param_type = param.annotation
        default = param.default
        flag = "--" + param.name.replace("_", "-")
        if dataclasses.is_dataclass(param_type):
            field_group = parser.add_argument_group(
                param.name, inspect.getdoc(param_type)
            )
            _add_parameters(parser, field_group, param_type)
        elif default is param.empty:
            group.add_argument(param.name, help=_ARGUMENT_HELP.get(param.name))
        elif param_type is bool:
            group.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            help_text = _ARGUMENT_HELP.get(param.name, "default: %(default)s")
            group.add_argument(
                flag,
                type=_ARGUMENT_PARSERS.get(param_type, str),
                default=default,
                help=help_text,
            )


def _build_kwargs(func: Callable, args: argparse.Namespace) -> dict:
    def resolve_value(param: inspect.Parameter):
        param_type = param.annotation
        if dataclasses.is_dataclass(param_type):
            return param_type(**_build_kwargs(param_type, args))
        return getattr(args, param.name)

    return {param.name: resolve_value(param) for param in _get_parameters(func)}


def _get_parameters(func: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(func).parameters.values()
    return [param for param in params if param.name != "spark"]
