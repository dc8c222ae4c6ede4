"""Sliding-window sales aggregations, shared by batch and streaming jobs."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import sum_units
from tillroll.functions.parsing import trim_padding
from tillroll.operators.ordering import descending_by, top_n_per_group


@dataclass(frozen=True)
class SlidingWindows:
    """End-exclusive windows of ``length`` seconds that start at every multiple of ``slide``."""

    length: int
    slide: int

    def __post_init__(self) -> None:
        if timedelta(weeks=1) % timedelta(seconds=self.slide):
            raise ValueError(
                "the slide must divide a week, because the clock of live jobs is offset by whole weeks"
            )

    def of(self, time_column: str) -> Column:
        """Return the ``window`` column, which repeats a row for every window containing its timestamp."""
        return F.window(time_column, f"{self.length} seconds", f"{self.slide} seconds")


# Live leaderboard: top five products over the last 30 seconds, refreshed every 10 seconds, alerting above 50 units.
LEADERBOARD_WINDOWS = SlidingWindows(length=30, slide=10)
LEADERBOARD_SIZE = 5
SPIKE_THRESHOLD = 50


def valid_sale_events(events: DataFrame) -> DataFrame:
    """Trim product_id and keep events that have an event time, a quantity and a non-empty product_id."""
    return (
        events.select(
            "event_time",
            trim_padding(F.col("product_id")).alias("product_id"),
            "quantity",
        )
        .filter(F.col("event_time").isNotNull() & F.col("quantity").isNotNull())
        .filter(F.col("product_id") != "")
    )


def windowed_totals(
    sales: DataFrame, time_column: str, windows: SlidingWindows = LEADERBOARD_WINDOWS
) -> DataFrame:
    """Sum quantity into total_quantity per ``window`` and product_id."""
    return sales.groupBy(windows.of(time_column), "product_id").agg(
        F.sum("quantity").alias("total_quantity")
    )


def windowed_totals_with_previous(
    sales: DataFrame,
    time_column: str,
    lag_seconds: int,
    windows: SlidingWindows = LEADERBOARD_WINDOWS,
) -> DataFrame:
    """Return each product's total_quantity per window and its previous_quantity ``lag_seconds`` earlier.

    One wider window covers both, which avoids a join and needs only one stateful aggregation when streaming.
    """
    extended_windows = SlidingWindows(windows.length + lag_seconds, windows.slide)
    windowed_sales = sales.select(
        extended_windows.of(time_column),
        F.unix_seconds(time_column).alias("second"),
        "product_id",
        "quantity",
    )
    in_current_window = F.col("second") >= F.unix_seconds("window.end") - windows.length
    in_previous_window = (
        F.col("second") < F.unix_seconds("window.start") + windows.length
    )
    return (
        windowed_sales.groupBy("window", "product_id")
        .agg(
            sum_units(F.when(in_current_window, F.col("quantity"))).alias(
                "total_quantity"
            ),
            sum_units(F.when(in_previous_window, F.col("quantity"))).alias(
                "previous_quantity"
            ),
        )
        .transform(by_window_end)
    )


def by_window_end(rows: DataFrame) -> DataFrame:
    """Replace ``window`` with a leading ``window_end`` column, which identifies the window in reports."""
    return rows.select(F.col("window.end").alias("window_end"), "*").drop("window")


def positive_totals(totals: DataFrame) -> DataFrame:
    """Keep positive totals, dropping products whose sales in a window were fully reversed."""
    return totals.filter(F.col("total_quantity") > 0)


def windowed_top_products(totals: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``n`` positive totals per window_end, breaking ties by product_id."""
    sort_order = descending_by("total_quantity", "product_id")
    return top_n_per_group(
        positive_totals(totals), ["window_end"], n, sort_order
    ).select("window_end", "position", "product_id", "total_quantity")


def spike_alerts(totals: DataFrame, threshold: int = SPIKE_THRESHOLD) -> DataFrame:
    """Return the totals strictly above the threshold, regardless of rank."""
    return totals.filter(F.col("total_quantity") > threshold)


def trending_products(
    compared: DataFrame, min_quantity: int = 10, growth_factor: int = 3
) -> DataFrame:
    """Keep rows of :func:`windowed_totals_with_previous` that meet both ``min_quantity`` and ``growth_factor``."""
    total = F.col("total_quantity")
    return compared.filter(
        (total >= min_quantity) & (total >= F.col("previous_quantity") * growth_factor)
    )


def board_changes(compared: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Find products that entered or left the top ``n``, given the output of :func:`windowed_totals_with_previous`.

    ``entered`` rows have the product's new position; ``left`` rows have its previous position.
    """
    unpivoted_totals = compared.unpivot(
        ["window_end", "product_id"],
        [
            F.col("total_quantity").alias("entered"),
            F.col("previous_quantity").alias("left"),
        ],
        "movement",
        "total_quantity",
    )
    sort_order = descending_by("total_quantity", "product_id")
    return (
        top_n_per_group(
            positive_totals(unpivoted_totals), ["window_end", "movement"], n, sort_order
        )
        .groupBy("window_end", "product_id")
        .agg(
            F.count("*").alias("boards"),
            F.min(F.struct("movement", "position")).alias("change"),
        )
        .filter(F.col("boards") == 1)
        .select("window_end", "product_id", "change.*")
    )
