"""Streaming alerts for demand and price anomalies. Each alert is appended to its table exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.models.usual import (
    find_count_anomalies,
    order_shares,
    find_price_outliers,
    median_prices,
)
from tillroll.operators.windows import (
    LEADERBOARD_WINDOWS,
    SPIKE_THRESHOLD,
    SlidingWindows,
    by_window_end,
    spike_alerts,
    windowed_totals_with_previous,
    trending_products,
    windowed_totals,
)
from tillroll.sources.stores import PRE_STREAM_BATCH_ID, append_batch
from tillroll.streaming.feed import parse_feed_sales
from tillroll.streaming.lookup import Lookup
from tillroll.streaming.run import OutputTable, StreamRun, restore_timestamps

SPIKES = OutputTable(
    "spikes", "window_end timestamp, product_id string, total_quantity bigint"
)
EPISODES = OutputTable(
    "episodes",
    "product_id string, started_at timestamp, ended_at timestamp, window_count int, peak_quantity bigint",
)
TRENDING = OutputTable(
    "trending",
    "window_end timestamp, product_id string, total_quantity bigint, previous_quantity bigint",
)
MEDIAN_PRICES = Lookup(
    "usual_prices", "product_id string, usual_price decimal(12,2)", key="product_id"
)
PRICE_ALERTS = OutputTable(
    "price_alerts",
    "event_id bigint, order_id string, product_id string, price decimal(12,2), usual_price decimal(12,2), "
    "direction string",
)
ORDER_SHARES = OutputTable(
    "order_shares", "product_id string, share double", key=("product_id",)
)
LEARNED_SPIKES = OutputTable(
    "learned_spikes",
    "window_end timestamp, product_id string, order_count bigint, expected_count double, score double",
)


def start_spike_alerts(
    feed: DataFrame,
    run: StreamRun,
    threshold: int = SPIKE_THRESHOLD,
    windows: SlidingWindows = LEADERBOARD_WINDOWS,
) -> StreamingQuery:
    """Alert on every window in which a product sells more than ``threshold`` units."""
    totals_df = windowed_totals(parse_feed_sales(feed, run), "received_at", windows)
    return run.append(
        restore_timestamps(by_window_end(spike_alerts(totals_df, threshold))), SPIKES
    )


def start_spike_episodes(
    feed: DataFrame,
    run: StreamRun,
    threshold: int = SPIKE_THRESHOLD,
    windows: SlidingWindows = LEADERBOARD_WINDOWS,
) -> StreamingQuery:
    """Merge each product's consecutive spike windows into one episode, emitted once it ends."""
    alerts_df = spike_alerts(
        windowed_totals(parse_feed_sales(feed, run), "received_at", windows), threshold
    )
    timestamped_df = alerts_df.select(
        F.window_time("window").alias("alerted_at"),
        "window.*",
        "product_id",
        "total_quantity",
    )
    # A session gap of 1.5 slide intervals merges only consecutive windows.
    episode_window = F.session_window("alerted_at", f"{windows.slide * 1.5} seconds")
    episodes_df = timestamped_df.groupBy("product_id", episode_window).agg(
        F.min("start").alias("started_at"),
        F.max("end").alias("ended_at"),
        F.count("*").cast("int").alias("window_count"),
        F.max("total_quantity").alias("peak_quantity"),
    )
    return run.append(restore_timestamps(episodes_df.drop("session_window")), EPISODES)


def start_trending(
    feed: DataFrame, run: StreamRun, windows: SlidingWindows = LEADERBOARD_WINDOWS
) -> StreamingQuery:
    """Report products that sell at least three times as many units as in the previous non-overlapping window."""
    totals_df = windowed_totals_with_previous(
        parse_feed_sales(feed, run), "received_at", windows.length, windows
    )
    return run.append(restore_timestamps(trending_products(totals_df)), TRENDING)


def start_price_alerts(
    events: DataFrame, run: StreamRun, history: DataFrame
) -> StreamingQuery:
    """Alert on checkouts whose price is an outlier relative to the product's median price.

    Medians are computed from ``history`` on the first run and persisted, so alerts are consistent across restarts.
    """
    MEDIAN_PRICES.fix(events.sparkSession, run, lambda: median_prices(history))

    def append_alerts(
        batch_df: DataFrame, medians_df: DataFrame, batch_id: int
    ) -> None:
        append_batch(
            find_price_outliers(batch_df, medians_df),
            PRICE_ALERTS.path(run.folder),
            batch_id,
        )

    prices_df = events.select("event_id", "order_id", "product_id", "price")
    return MEDIAN_PRICES.for_each_batch(prices_df, run, PRICE_ALERTS, append_alerts)


def start_learned_spike_alerts(
    events: DataFrame,
    run: StreamRun,
    history: DataFrame,
    windows: SlidingWindows = LEADERBOARD_WINDOWS,
) -> StreamingQuery:
    """Alert on windows in which a product's order count is anomalously high given its historical order share.

    The shares are computed on the first run and persisted.
    """
    shares_table = ORDER_SHARES.keyed_table(events.sparkSession, run.folder)
    if not shares_table.has_batch(PRE_STREAM_BATCH_ID):
        shares_table.upsert(order_shares(history), PRE_STREAM_BATCH_ID)
    shares_df = shares_table.read()
    unseen_share = shares_df.filter(F.col("product_id").isNull()).first().share
    counts_df = (
        run.with_event_time(events.select("received_at", "product_id"))
        .groupBy(windows.of("received_at"), "product_id")
        .agg(F.count("product_id").alias("order_count"))
    )
    counts_df = restore_timestamps(by_window_end(counts_df))
    return run.append_batches(
        counts_df,
        LEARNED_SPIKES,
        lambda df: find_count_anomalies(df, shares_df, unseen_share),
    )
