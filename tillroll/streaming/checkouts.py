"""Streaming jobs for typed checkout events, which can be late, out of order or duplicated."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.measures import sum_money
from tillroll.operators.keys import filter_not_null
from tillroll.operators.ordering import first_per_group
from tillroll.operators.timeliness import ON_TIME_SECONDS, arrived_within
from tillroll.operators.windows import (
    SlidingWindows,
    by_window_end,
    windowed_top_products,
    windowed_totals,
)
from tillroll.streaming.leaderboard import LEADERBOARDS
from tillroll.streaming.run import OutputTable, StreamRun, restore_timestamps

SESSION_GAP_SECONDS = 300
REVERSAL_SECONDS = 30

_EVENT_COLUMNS = (
    "order_id string, event_id bigint, received_at timestamp, event_time timestamp, customer_id string, "
    "product_id string, category string, price decimal(12,2), quantity int, region string, "
    "total_amount decimal(18,2)"
)
DEDUPLICATED_ORDERS = OutputTable("orders", _EVENT_COLUMNS)
UNTIMELY_EVENTS = OutputTable("untimely_events", _EVENT_COLUMNS)
SESSIONS = OutputTable(
    "sessions",
    "customer_id string, started_at timestamp, ended_at timestamp, order_count bigint, revenue decimal(28,2)",
)
REVERSALS = OutputTable(
    "reversals",
    "order_id string, event_time timestamp, customer_id string, product_id string, quantity int, "
    "sale_order_id string, sold_at timestamp",
)


def deduplicate_on_time_events(
    events: DataFrame, run: StreamRun, columns: Sequence[str]
) -> DataFrame:
    """Return deduplicated on-time events with order_id, event_time and ``columns``.

    Events are checked against their own arrival time before watermarking, so clock skew in one event
    can't close windows early for the others. ``groupBy``, unlike ``dropDuplicates``, merges
    duplicates before the shuffle.
    """
    dedup_cols = ["order_id", "event_time", *columns]
    on_time_df = events.filter(arrived_within(ON_TIME_SECONDS)).select(*dedup_cols)
    # Add one second because Spark drops rows that fall exactly on the watermark.
    on_time_df = run.with_event_time(on_time_df, "event_time", ON_TIME_SECONDS + 1)
    return (
        on_time_df.groupBy(*dedup_cols)
        .agg(F.count("*").alias("copies"))
        .select(*dedup_cols)
    )


def start_event_time_board(events: DataFrame, run: StreamRun) -> list[StreamingQuery]:
    """Append each event-time window's final ranking to ``boards``; quarantine events that are not on time."""
    sales_df = deduplicate_on_time_events(
        events.filter(F.col("product_id") != ""), run, ["product_id", "quantity"]
    )
    totals_df = windowed_totals(sales_df, "event_time")
    return [
        run.append_batches(
            restore_timestamps(by_window_end(totals_df)),
            LEADERBOARDS,
            windowed_top_products,
        ),
        run.append(events.filter(~arrived_within(ON_TIME_SECONDS)), UNTIMELY_EVENTS),
    ]


def start_sessions(
    events: DataFrame, run: StreamRun, gap_seconds: int = SESSION_GAP_SECONDS
) -> StreamingQuery:
    """Append each customer session once it closes, after more than ``gap_seconds`` of inactivity."""
    orders_df = deduplicate_on_time_events(
        filter_not_null(events, "customer_id"), run, ["customer_id", "total_amount"]
    )
    sessions_df = (
        orders_df.groupBy(
            "customer_id", F.session_window("event_time", f"{gap_seconds} seconds")
        )
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("customer_id").alias("order_count"),
            sum_money().alias("revenue"),
        )
        .filter(F.col("order_count") > 0)
        .drop("session_window")
    )
    # Merge sessions before the shuffle so a hot key, such as a reseller, doesn't overload a single task.
    local_merge_settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True
    }
    return run.with_settings(local_merge_settings).append(
        restore_timestamps(sessions_df), SESSIONS
    )


def start_order_dedup(events: DataFrame, run: StreamRun) -> StreamingQuery:
    """Append each order's first event to ``orders``, dropping duplicates no matter how late they arrive.

    The state store holds only order IDs, which identify the new orders in each micro-batch. The earliest
    event for each new order is then selected from the batch itself.
    """
    new_ids_df = (
        events.select("order_id").dropDuplicates().withColumn("is_new_id", F.lit(True))
    )

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        earliest_df = first_per_group(
            batch_df.filter(F.col("is_new_id").isNull()),
            ["order_id"],
            ["received_at", "event_id"],
        )
        return earliest_df.join(
            batch_df.filter("is_new_id").select("order_id"), "order_id", "left_semi"
        ).drop("is_new_id")

    return run.append_batches(
        events.unionByName(new_ids_df, allowMissingColumns=True),
        DEDUPLICATED_ORDERS,
        deduplicate_batch,
    )


def start_reversals(
    events: DataFrame, run: StreamRun, seconds: int = REVERSAL_SECONDS
) -> StreamingQuery:
    """Append every on-time event with a negative quantity to ``reversals``, with its matching sale, if any.

    The match is the customer's latest sale of the same product and absolute quantity in the preceding ``seconds``. Events are
    buffered in sliding windows twice that long, so a window holds all candidate sales for reversals in its second half.
    """
    key_cols = ["order_id", "customer_id", "product_id", "quantity"]
    on_time_df = (
        filter_not_null(events, *key_cols)
        .filter(arrived_within(ON_TIME_SECONDS))
        .select("event_time", *key_cols)
    )
    buffered_df = (
        run.with_event_time(on_time_df, "event_time", ON_TIME_SECONDS + 1)
        .select(
            SlidingWindows(2 * seconds, seconds).of("event_time"),
            F.unix_micros("event_time").alias("micros"),
            *key_cols,
        )
        .groupBy("window", "micros", *key_cols)
        .count()
        .withColumn("event_time", F.timestamp_micros("micros"))
    )
    return run.append_batches(
        restore_timestamps(by_window_end(buffered_df)),
        REVERSALS,
        partial(_match_reversals, seconds=seconds),
    )


def _match_reversals(closed: DataFrame, seconds: int) -> DataFrame:
    """Match each reversal to the latest preceding sale, using a forward fill to avoid a self-join."""
    is_reversal = F.col("quantity") < 0
    lookback = F.expr(f"INTERVAL {seconds} SECONDS")
    match_window = Window.partitionBy(
        "window_end", "customer_id", "product_id", F.abs(F.col("quantity").cast("long"))
    )
    fill_window = match_window.orderBy(
        "event_time", is_reversal, F.desc("order_id")
    ).rowsBetween(Window.unboundedPreceding, 0)
    latest_sale = F.last(
        F.when(~is_reversal, F.struct("order_id", "event_time")), ignorenulls=True
    ).over(fill_window)
    matched_sale = F.when(
        F.col("latest.event_time") >= F.col("event_time") - lookback, F.col("latest")
    )
    return (
        closed.withColumn("latest", latest_sale)
        .filter(is_reversal & (F.col("event_time") >= F.col("window_end") - lookback))
        .withColumns(
            {"sale_order_id": matched_sale.order_id, "sold_at": matched_sale.event_time}
        )
        .drop("window_end", "micros", "count", "latest")
    )
