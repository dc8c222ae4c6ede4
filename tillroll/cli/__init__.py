"""Batch and streaming sales analytics. Exits with 0 on success, 1 on failure and 2 on wrong arguments."""

import argparse
from collections.abc import Sequence

from tillroll.cli import batch, live
from tillroll.cli.common import run_command


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    batch.add_commands(subparsers)
    live.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    return run_command(build_parser().parse_args(argv))
