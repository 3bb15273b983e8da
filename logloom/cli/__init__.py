"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

import logloom
from logloom.cli.commands import COMMANDS
from logloom.cli.options import Job, UsageError
from logloom.schema import SchemaError
from logloom.session import open_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logloom", description=logloom.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected subcommand. Exit with status 2 on invalid options or an invalid schema file."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("logloom").setLevel(logging.INFO)
    try:
        args.run(Job(spark or open_session(args.command), args))
    except (UsageError, SchemaError) as error:
        parser.exit(2, f"logloom {args.command}: {error}\n")
