"""CLI commands for the streaming layer."""

from argparse import ArgumentParser, Namespace
from functools import partial
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.cli.common import add_command, add_output_argument, show_or_write
from tillroll.filesystem import Folder
from tillroll.schema import EXPORT_LINES, FEED_LINES, ORDER_REVISIONS, ORDERS
from tillroll.sources.streams import (
    read_sales_stream,
    read_table_stream,
    with_arrival_time,
)
from tillroll.streaming.catalogue import JOBS
from tillroll.streaming.leaderboard import start_leaderboard
from tillroll.streaming.replay import Job, replay, replay_files
from tillroll.streaming.run import LIVE_TRIGGER_SECONDS, StreamRun, await_job
from tillroll.workspace import get_shared_folder


def add_commands(subparsers) -> None:
    """Register the streaming subcommands."""
    _add_run_arguments(add_command(subparsers, "live-board", _live_board))
    stream_parser = add_command(subparsers, "stream", _stream)
    backfill_parser = add_command(subparsers, "backfill", _backfill)
    result_parser = add_command(subparsers, "result", _result)
    for parser in (stream_parser, backfill_parser, result_parser):
        parser.add_argument(
            "job", choices=JOBS, metavar="job", help="one of: %(choices)s"
        )
    for parser in (stream_parser, backfill_parser):
        parser.add_argument(
            "--history",
            help="a Parquet table of orders, for the jobs that start from one",
        )
    _add_run_arguments(stream_parser)
    backfill_parser.add_argument(
        "recording", help="a Parquet table of the job's past input"
    )
    backfill_parser.add_argument(
        "folder", help="a folder for the job's tables that doesn't exist yet"
    )
    backfill_parser.add_argument(
        "--stay-open",
        action="store_true",
        help="leave the last windows open, so that `stream --recorded` can go on",
    )
    result_parser.add_argument("folder", help="the job's folder")
    add_output_argument(result_parser)


def _add_run_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "source",
        help="the folder in which input lands, or socket://host:port for sales lines",
    )
    parser.add_argument(
        "--folder",
        help="where the job keeps its tables; give the same one again to resume",
    )
    parser.add_argument(
        "--recorded",
        action="store_true",
        help="the feed is Parquet with times of arrival, not bare lines",
    )
    parser.add_argument(
        "--every",
        type=float,
        default=LIVE_TRIGGER_SECONDS,
        metavar="SECONDS",
        help="how often to look for input",
    )
    parser.add_argument(
        "--drain", action="store_true", help="take in what has arrived, then stop"
    )
    parser.add_argument(
        "--end",
        action="store_true",
        help="nothing more will come: drain and close all windows",
    )
    parser.add_argument(
        "--disorder",
        type=int,
        default=0,
        metavar="SECONDS",
        help="how far out of order input may land",
    )


def _create_stream_run(spark: SparkSession, arguments: Namespace) -> StreamRun:
    folder = (
        arguments.folder
        or f"{get_shared_folder(spark)}/{arguments.command}-{spark.sparkContext.applicationId}"
    )
    print(f"Tables and checkpoints are in {folder}")
    run = StreamRun(
        folder, arguments.drain or arguments.end, arguments.every, arguments.disorder
    )
    if arguments.end:
        run.end_feed(spark)
    return run


def _read_source_stream(
    spark: SparkSession, arguments: Namespace, input_schema: StructType
) -> DataFrame:
    if input_schema == EXPORT_LINES:
        return read_sales_stream(spark, arguments.source)
    if input_schema == FEED_LINES and not arguments.recorded:
        return with_arrival_time(read_sales_stream(spark, arguments.source))
    return read_table_stream(spark, arguments.source, input_schema)


def _resolve_job(spark: SparkSession, arguments: Namespace) -> Job:
    job = JOBS[arguments.job]
    if not job.needs_history:
        return job.start
    if not arguments.history:
        raise ValueError(f"{arguments.job} needs --history")
    return partial(
        job.start, history=spark.read.schema(ORDERS).parquet(arguments.history)
    )


def _live_board(spark: SparkSession, arguments: Namespace) -> None:
    """Show and store the five best sellers of the last 30 seconds, every 10 seconds."""
    lines = _read_source_stream(spark, arguments, FEED_LINES)
    await_job(
        start_leaderboard(
            lines, _create_stream_run(spark, arguments), _print_leaderboards
        )
    )


def _stream(spark: SparkSession, arguments: Namespace) -> None:
    """Run a streaming job."""
    job = _resolve_job(spark, arguments)
    await_job(
        job(
            _read_source_stream(spark, arguments, JOBS[arguments.job].recorded_as),
            _create_stream_run(spark, arguments),
        )
    )


def _backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Backfill a streaming job's tables by replaying its recorded input."""
    job = _resolve_job(spark, arguments)
    input_schema = JOBS[arguments.job].recorded_as
    recorded_input = spark.read.schema(input_schema).parquet(arguments.recording)
    if input_schema == EXPORT_LINES:
        replay_files(recorded_input, job, arguments.folder)
    else:
        timestamp_column = (
            "revised_at" if input_schema == ORDER_REVISIONS else "received_at"
        )
        replay(
            recorded_input, job, arguments.folder, timestamp_column, arguments.stay_open
        )


def _result(spark: SparkSession, arguments: Namespace) -> None:
    """Show a streaming job's current results."""
    if not Folder(spark, arguments.folder).exists():
        raise FileNotFoundError(f"{arguments.folder} does not exist")
    show_or_write(
        arguments.job,
        JOBS[arguments.job].result(spark, arguments.folder),
        arguments.output,
    )


def _print_leaderboards(boards: DataFrame) -> None:
    sorted_boards = boards.orderBy("window_end", "position").withColumn(
        "window_end", F.col("window_end").cast("string")
    )
    for window_end, window_rows in groupby(
        sorted_boards.toLocalIterator(), attrgetter("window_end")
    ):
        print(f"Best sellers until {window_end}")
        for _, position, product_id, units in window_rows:
            print(
                (
                    f"  {position}. {product_id}: {units}"
                    if position
                    else "  nothing sold"
                ),
                flush=True,
            )
