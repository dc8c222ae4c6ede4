"""Shared helpers for registering and running CLI commands and displaying or writing their results."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.session import build_session

log = logging.getLogger("tillroll")

MAX_DISPLAY_ROWS = 100
_EXIT_INTERRUPTED = 130


def add_command(
    subparsers,
    name: str,
    run: Callable[[SparkSession, Namespace], None],
    **positionals: str,
) -> ArgumentParser:
    """Register a subcommand with ``run``'s docstring as help. ``positionals`` maps argument names to help text."""
    parser = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
    parser.set_defaults(run=run)
    for argument, help_text in positionals.items():
        parser.add_argument(argument, help=help_text)
    return parser


def run_command(arguments: Namespace) -> int:
    """Run the selected command, log any failure, and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        arguments.run(build_session(f"tillroll {arguments.command}"), arguments)
    except KeyboardInterrupt:
        return _EXIT_INTERRUPTED
    except (OSError, AnalysisException) as error:
        log.error("%s failed: %s", arguments.command, error)
        return 1
    except Exception:
        log.exception("%s failed", arguments.command)
        return 1
    return 0


def show(title: str, df: DataFrame) -> None:
    """Print a title and up to ``MAX_DISPLAY_ROWS`` rows. Spark adds a notice if rows are omitted."""
    print(title)
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def add_output_argument(parser: ArgumentParser) -> None:
    """Add an ``--output`` option to write the result instead of displaying it."""
    parser.add_argument(
        "--output", help="write the whole result to this new folder as Parquet"
    )


def show_or_write(title: str, df: DataFrame, output_path: str | None) -> None:
    """Write the DataFrame as Parquet if ``output_path`` is given; otherwise display it."""
    if output_path:
        df.write.parquet(output_path)
    else:
        show(title, df)


def show_or_write_all(
    reports: Mapping[str, DataFrame], output_path: str | None
) -> None:
    """Call :func:`show_or_write` for each report, using its name as the output subdirectory."""
    for name, df in reports.items():
        show_or_write(name, df, output_path and f"{output_path}/{name}")
