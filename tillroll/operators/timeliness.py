"""Latency metrics for streaming sources: outages, late events and their impact on the live leaderboard."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import floor_time
from tillroll.functions.measures import sum_money, sum_units
from tillroll.operators.ordering import consecutive_value_pairs
from tillroll.operators.windows import LEADERBOARD_WINDOWS, board_changes, by_window_end

# Allowed lateness for event-time jobs.
ON_TIME_SECONDS = 120

_DELAY_BUCKETS = {
    "within 5 s": 5,
    "within 30 s": 30,
    "within 2 min": 120,
    "within 10 min": 600,
    "within 1 h": 3600,
}


def arrived_within(seconds: int) -> Column:
    """Check whether the event arrived between 0 and ``seconds`` after its event time. Null timestamps yield false."""
    arrival = F.col("received_at")
    return F.coalesce(
        F.col("event_time").between(arrival - timedelta(seconds=seconds), arrival),
        F.lit(False),
    )


def find_outages(
    messages: DataFrame, min_seconds: int = LEADERBOARD_WINDOWS.length
) -> DataFrame:
    """Find gaps of at least ``min_seconds`` between consecutive arrivals.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last arrival are needed.
    """
    buckets = messages.groupBy(
        floor_time("received_at", min_seconds).alias("slot")
    ).agg(
        F.struct(
            F.min("received_at").alias("first"), F.max("received_at").alias("last")
        ).alias("arrivals")
    )
    gaps = consecutive_value_pairs(buckets, [], ["slot"], "arrivals").select(
        F.col("earlier.last").alias("silent_from"),
        F.col("later.first").alias("silent_until"),
        ((F.unix_micros("later.first") - F.unix_micros("earlier.last")) / 1e6).alias(
            "seconds"
        ),
    )
    return gaps.filter(F.col("seconds") >= min_seconds)


def delay_profile(events: DataFrame) -> DataFrame:
    """Aggregate events and revenue into eight delay buckets to show the latency versus completeness trade-off."""
    event_time = F.col("event_time")
    bucket = F.when(event_time.isNull(), "no time of sale").when(
        event_time > F.col("received_at"), "clock ahead"
    )
    for name, seconds in _DELAY_BUCKETS.items():
        bucket = bucket.when(arrived_within(seconds), name)
    return (
        events.groupBy(bucket.otherwise("later").alias("delay"))
        .agg(F.count("*").alias("event_count"), sum_money().alias("revenue"))
        .withColumn(
            "event_share",
            F.col("event_count") / F.sum("event_count").over(Window.partitionBy()),
        )
    )


def leaderboard_corrections(
    events: DataFrame, on_time_seconds: int = ON_TIME_SECONDS
) -> DataFrame:
    """Return products that would have ``entered`` or ``left`` each leaderboard if all late events were included."""
    sales = (
        events.filter(
            (F.col("event_time") <= F.col("received_at")) & (F.col("product_id") != "")
        )
        .groupBy("order_id", "event_time", "product_id", "quantity")
        .agg(F.bool_or(arrived_within(on_time_seconds)).alias("on_time"))
    )
    window_totals = sales.groupBy(
        LEADERBOARD_WINDOWS.of("event_time"), "product_id"
    ).agg(
        sum_units().alias("total_quantity"),
        sum_units(F.when(F.col("on_time"), F.col("quantity"))).alias(
            "previous_quantity"
        ),
    )
    return board_changes(by_window_end(window_totals))
