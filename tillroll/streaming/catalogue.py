"""Registry of streaming jobs by name, used by the CLI."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.schema import CHECKOUT_EVENTS, EXPORT_LINES, FEED_LINES, ORDER_REVISIONS
from tillroll.streaming import alerts, checkouts, estimates, feed, leaderboard, views
from tillroll.streaming.run import Queries


@dataclass(frozen=True)
class LiveJob:
    """A streaming job's recorded input schema, start function and result reader.

    If ``needs_history`` is set, the job takes the order history as an additional argument.
    """

    recorded_as: StructType
    start: Callable[..., Queries]
    result: Callable[[SparkSession, str], DataFrame]
    needs_history: bool = False


JOBS = {
    "board": LiveJob(
        FEED_LINES, leaderboard.start_leaderboard, leaderboard.LEADERBOARDS.read
    ),
    "board-changes": LiveJob(
        FEED_LINES,
        leaderboard.start_board_changes,
        leaderboard.LEADERBOARD_CHANGES.read,
    ),
    "spike-alerts": LiveJob(FEED_LINES, alerts.start_spike_alerts, alerts.SPIKES.read),
    "spike-episodes": LiveJob(
        FEED_LINES, alerts.start_spike_episodes, alerts.EPISODES.read
    ),
    "trending": LiveJob(FEED_LINES, alerts.start_trending, alerts.TRENDING.read),
    "category-revenue": LiveJob(
        FEED_LINES, views.start_category_revenue, views.CATEGORY_WINDOWS.read
    ),
    "running-totals": LiveJob(
        FEED_LINES, views.start_running_totals, views.RUNNING_TOTALS.read
    ),
    "live-view": LiveJob(
        FEED_LINES, views.start_live_view, views.current_totals, needs_history=True
    ),
    "archive": LiveJob(FEED_LINES, feed.start_archive, feed.feed_health),
    "export-ingest": LiveJob(
        EXPORT_LINES, views.start_export_ingest, views.MONTHLY_REVENUE.read
    ),
    "event-time-board": LiveJob(
        CHECKOUT_EVENTS, checkouts.start_event_time_board, leaderboard.LEADERBOARDS.read
    ),
    "sessions": LiveJob(
        CHECKOUT_EVENTS, checkouts.start_sessions, checkouts.SESSIONS.read
    ),
    "order-dedup": LiveJob(
        CHECKOUT_EVENTS, checkouts.start_order_dedup, checkouts.DEDUPLICATED_ORDERS.read
    ),
    "reversals": LiveJob(
        CHECKOUT_EVENTS, checkouts.start_reversals, checkouts.REVERSALS.read
    ),
    "active-buyers": LiveJob(
        CHECKOUT_EVENTS, estimates.start_active_buyers, estimates.ACTIVE_BUYERS.read
    ),
    "heavy-products": LiveJob(
        CHECKOUT_EVENTS, estimates.start_unit_counters, estimates.heavy_products
    ),
    "price-alerts": LiveJob(
        CHECKOUT_EVENTS,
        alerts.start_price_alerts,
        alerts.PRICE_ALERTS.read,
        needs_history=True,
    ),
    "learned-spikes": LiveJob(
        CHECKOUT_EVENTS,
        alerts.start_learned_spike_alerts,
        alerts.LEARNED_SPIKES.read,
        needs_history=True,
    ),
    "revised-totals": LiveJob(
        ORDER_REVISIONS,
        views.start_revised_totals,
        views.REVISED_TOTALS.read,
        needs_history=True,
    ),
}
