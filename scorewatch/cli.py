"""Command-line interface: ``python -m scorewatch JOB --data FOLDER [--out FOLDER] [job options]``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence

from scorewatch.jobs import JOBS
from scorewatch.session import build_session
from scorewatch.sources.workspace import Workspace

MAX_DISPLAY_ROWS = 20
# Options that must be passed explicitly, because accidentally using the default would be harmful.
ALWAYS_REQUIRED = {"version_no"}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job's keyword-only parameter. Nullable parameters accept ``none`` for None."""
    flag = f"--{parameter.name.replace('_', '-')}"
    value_type, *nullable = typing.get_args(parameter.annotation) or (
        parameter.annotation,
    )
    if value_type is bool:
        parser.add_argument(flag, action="store_true")
        return

    def parse(value: str):
        return None if nullable and value.lower() == "none" else value_type(value)

    parse.__name__ = value_type.__name__
    if parameter.default is parameter.empty or parameter.name in ALWAYS_REQUIRED:
        parser.add_argument(flag, type=parse, required=True)
    else:
        parser.add_argument(
            flag, type=parse, default=parameter.default, help="default: %(default)s"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scorewatch", description="Propensity scoring and model monitoring."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name,
            help=description.split("\n\n")[0].replace("%", "%%"),
            description=description,
        )
        command.add_argument(
            "--data", required=True, help="the folder with the delivered tables"
        )
        command.add_argument(
            "--out",
            help="the workspace; the result is also written there, below results/",
        )
        command.add_argument(
            "--show",
            type=int,
            default=MAX_DISPLAY_ROWS,
            help="rows to print (default: %(default)s)",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(command, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its ``exit_code``, or 0 if the result has no such column."""
    options = vars(build_parser().parse_args(argv))
    name, data_dir, out_dir, rows_to_show = (
        options.pop(key) for key in ("job", "data", "out", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scorewatch").setLevel(logging.INFO)

    spark, job = build_session(), JOBS[name]
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = out_dir
    result = job(spark, data_dir, **options)
    if out_dir:
        result = (
            Workspace(spark, data_dir, out_dir)
            .snapshot(f"results/{name}")
            .write(result)
        )
    if rows_to_show:
        result.show(rows_to_show, truncate=40)
    return result.first().exit_code if "exit_code" in result.columns else 0
