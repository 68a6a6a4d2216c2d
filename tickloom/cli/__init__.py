"""Streaming and batch analytics for exchange trades on Apache Spark."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from tickloom.cli import maintenance, queries, streams
from tickloom.cli.options import setting
from tickloom.session import create_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in (*streams.COMMANDS, *maintenance.COMMANDS, *queries.COMMANDS):
        subparser = subparsers.add_parser(
            command.name, help=command.help, description=command.help
        )
        for option in command.options:
            subparser.add_argument(option.name, **option.settings)
        subparser.set_defaults(run=command.run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    args.run(create_session("tickloom", dict(args.conf or ())), args)
