"""Streaming leaderboard of best-selling products."""

from collections.abc import Callable
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.filesystem import Folder
from tillroll.operators.windows import (
    LEADERBOARD_SIZE,
    LEADERBOARD_WINDOWS,
    SlidingWindows,
    board_changes,
    by_window_end,
    windowed_totals_with_previous,
    windowed_top_products,
    windowed_totals,
)
from tillroll.sources.stores import append_batch
from tillroll.sources.streams import with_arrival_time
from tillroll.streaming.feed import parse_feed_sales
from tillroll.streaming.run import OutputTable, StreamRun, restore_timestamps, run_until

LEADERBOARDS = OutputTable(
    "boards",
    "window_end timestamp, position int, product_id string, total_quantity bigint",
)
LEADERBOARD_CHANGES = OutputTable(
    "board_changes",
    "window_end timestamp, product_id string, movement string, position int",
)

_WINDOWS_PER_TASK = 1_000_000

LeaderboardListener = Callable[[DataFrame], None]


def start_leaderboard(
    feed: DataFrame,
    run: StreamRun,
    on_boards: LeaderboardListener | None = None,
    windows: SlidingWindows = LEADERBOARD_WINDOWS,
    size: int = LEADERBOARD_SIZE,
) -> StreamingQuery:
    """Append each window's ranking to ``boards`` as it closes, and pass it to ``on_boards``.

    There are no gaps after the first window: a window with no sales gets a placeholder row at position 0.
    """
    totals = restore_timestamps(
        by_window_end(
            windowed_totals(parse_feed_sales(feed, run), "received_at", windows)
        )
    )
    return run.for_each_batch(
        totals,
        LEADERBOARDS,
        _LeaderboardWriter(
            LEADERBOARDS.path(run.folder), windows.slide, size, on_boards
        ),
    )


class _LeaderboardWriter:
    """Writes rankings for the windows closed by a micro-batch and fills in empty windows since the previous batch."""

    def __init__(
        self, path: str, slide: int, size: int, on_boards: LeaderboardListener | None
    ):
        self._path = path
        self._slide = slide
        self._size = size
        self._on_boards = on_boards
        self._last_end: int | None = None

    def __call__(self, totals: DataFrame, batch_id: int) -> None:
        spark = totals.sparkSession
        end_seconds = F.unix_seconds("window_end")
        first_end, last_end = totals.agg(F.min(end_seconds), F.max(end_seconds)).first()
        previous_end = self._reported_until(spark, batch_id)
        pending = range(
            first_end if previous_end is None else previous_end + self._slide,
            last_end + 1,
            self._slide,
        )
        window_ends_df = spark.range(
            pending.start,
            pending.stop,
            pending.step,
            numPartitions=1 + len(pending) // _WINDOWS_PER_TASK,
        )
        leaderboards_df = (
            window_ends_df.select(F.timestamp_seconds("id").alias("window_end"))
            .join(windowed_top_products(totals, self._size), "window_end", "left")
            .fillna({"position": 0})
        )
        batch_path = append_batch(leaderboards_df, self._path, batch_id)
        self._last_end = last_end
        if self._on_boards:
            self._on_boards(spark.read.schema(LEADERBOARDS.columns).parquet(batch_path))

    def _reported_until(self, spark: SparkSession, batch_id: int) -> int | None:
        """Return the latest window end written by earlier batches, reading it from the table after a restart."""
        if self._last_end is None and Folder(spark, self._path).exists():
            leaderboards_df = spark.read.schema(
                f"{LEADERBOARDS.columns}, batch_id bigint"
            ).parquet(self._path)
            return (
                leaderboards_df.filter(F.col("batch_id") < batch_id)
                .agg(F.unix_seconds(F.max("window_end")))
                .first()[0]
            )
        return self._last_end


def run_leaderboard_until_idle(lines_df: DataFrame, run: StreamRun) -> DataFrame:
    """Run the leaderboard on processing time until a window has no sales, then return all leaderboards so far."""
    idle_event = Event()

    def signal_if_idle(leaderboards_df: DataFrame) -> None:
        if not leaderboards_df.filter(F.col("position") == 0).isEmpty():
            idle_event.set()

    run_until(
        start_leaderboard(with_arrival_time(lines_df), run, signal_if_idle),
        idle_event.is_set,
    )
    return LEADERBOARDS.read(lines_df.sparkSession, run.folder)


def start_board_changes(
    feed: DataFrame,
    run: StreamRun,
    windows: SlidingWindows = LEADERBOARD_WINDOWS,
    size: int = LEADERBOARD_SIZE,
) -> StreamingQuery:
    """Append a row to ``board_changes`` whenever a product enters or leaves the leaderboard.

    Each window's state includes the previous window's totals, so the last leaderboard is checkpointed.
    """
    totals = windowed_totals_with_previous(
        parse_feed_sales(feed, run), "received_at", windows.slide, windows
    )
    return run.append_batches(
        restore_timestamps(totals), LEADERBOARD_CHANGES, partial(board_changes, n=size)
    )
