"""Command-line interface: ``python -m cartmill <job> <source> [options]``.

Each job is exposed as a subcommand, with its keyword parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Sequence
from datetime import date, datetime
from fractions import Fraction

from pyspark.errors import AnalysisException

from cartmill.catalog import Job, jobs
from cartmill.errors import CartmillError
from cartmill.schema import STORE_TABLES, Table
from cartmill.session import build_session
from cartmill.sources.shop import open_shop


def table(name: str) -> Table:
    for candidate in STORE_TABLES:
        if name in (candidate.name, candidate.short_name):
            return candidate
    raise ValueError(name)


# Maps a job parameter's type to its ``add_argument`` keyword arguments.
OPTION_TYPES = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {"type": str},
    Fraction: {"type": Fraction},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Table: {"type": table},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"type": str, "nargs": "+"},
    Sequence[Table]: {"type": table, "nargs": "+"},
}


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        hint = next(
            t for t in (hints[name], *typing.get_args(hints[name])) if t in OPTION_TYPES
        )
        show_default = isinstance(
            parameter.default, int | float | str | Fraction | date
        )
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            default=argparse.SUPPRESS,
            required=parameter.default is parameter.empty,
            help=f"default: {parameter.default}" if show_default else None,
            **OPTION_TYPES[hint],
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartmill", description="Jobs on a web shop's tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs().items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.add_argument(
            "source", help="a store, or a folder of <table>.parquet exports"
        )
        if typing.get_type_hints(job)["source"] is not str:
            subparser.add_argument(
                "--batch", metavar="FOLDER", help="the feeds, if they lie apart"
            )
        _add_job_options(subparser, job)
        output = subparser.add_mutually_exclusive_group()
        output.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        output.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="print these rows"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(build_parser().parse_args(argv))
    job = jobs()[args.pop("job")]
    output_dir = args.pop("save")
    num_rows = args.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartmill").setLevel(logging.INFO)
    try:
        spark = build_session()
        if batch_dir := args.pop("batch", None):
            args["source"] = open_shop(spark, args["source"], batch_dir)
        result_df = job(spark, **args)
    except (CartmillError, AnalysisException, ValueError) as error:
        print(f"{job.__name__}: {error}", file=sys.stderr)
        return 1
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(num_rows, truncate=60)
    return 0
