"""Checkout event queries: exact window aggregations in batch, and streaming jobs over replayed events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import timeliness, windows
from tillroll.plans.line_sql import top_five, trimmed, utc, window_ends
from tillroll.sources.tables import checkout_events, shop_orders
from tillroll.streaming import alerts, checkouts, leaderboard
from tillroll.streaming.replay import replay

_ON_TIME = "epoch_us(received_at) - epoch_us(event_time) BETWEEN 0 AND 120000000"


def _leaderboard_sql(condition: str) -> str:
    return top_five(f"""
    SELECT window_end, product_id, sum(quantity)::BIGINT AS total_quantity
    FROM (
        SELECT *, {window_ends("event_time")} AS window_end
        FROM (SELECT DISTINCT order_id, event_time, product_id, quantity FROM checkout_events WHERE {condition}))
    WHERE product_id <> '' GROUP BY ALL""")


def sliding_product_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum units per product and sliding event-time window, as the exact batch counterpart of the streaming view."""
    totals = windows.windowed_totals(
        windows.valid_sale_events(checkout_events(spark, sf_dir)), "event_time"
    )
    bounds = (
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    )
    return totals.select(*bounds, "product_id", "total_quantity")


SLIDING_PRODUCT_TOTALS_SQL = f"""
SELECT window_end - INTERVAL 30 SECOND AS window_start, window_end, product_id,
    sum(quantity)::BIGINT AS total_quantity
FROM (
    SELECT {window_ends("event_time")} AS window_end, {trimmed("product_id")} AS product_id, quantity
    FROM checkout_events WHERE event_time IS NOT NULL AND quantity IS NOT NULL)
WHERE product_id <> '' GROUP BY window_end, product_id
"""


def sliding_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five products per event-time window, including all late events."""
    return windows.windowed_top_products(sliding_product_totals(spark, sf_dir))


SLIDING_TOP_PRODUCTS_SQL = top_five(SLIDING_PRODUCT_TOTALS_SQL)


def stream_event_time_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the streaming top five by event time, handling late, out-of-order and duplicate events."""
    job_dir = replay(checkout_events(spark, sf_dir), checkouts.start_event_time_board)
    return leaderboard.LEADERBOARDS.read(spark, job_dir)


STREAM_EVENT_TIME_TOP_PRODUCTS_SQL = _leaderboard_sql(_ON_TIME)


def checkout_delay_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bucket checkouts by arrival delay, to help choose the allowed lateness for streaming jobs."""
    return timeliness.delay_profile(checkout_events(spark, sf_dir))


CHECKOUT_DELAY_PROFILE_SQL = """
SELECT CASE WHEN late IS NULL THEN 'no time of sale' WHEN late < 0 THEN 'clock ahead'
        WHEN late <= 5 THEN 'within 5 s' WHEN late <= 30 THEN 'within 30 s' WHEN late <= 120 THEN 'within 2 min'
        WHEN late <= 600 THEN 'within 10 min' WHEN late <= 3600 THEN 'within 1 h' ELSE 'later' END AS delay,
    count(*) AS event_count, coalesce(sum(total_amount), 0)::DECIMAL(28,2) AS revenue,
    count(*) / sum(count(*)) OVER () AS event_share
FROM (SELECT *, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS late FROM checkout_events)
GROUP BY delay
"""


def late_event_board_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the products that enter or leave the event-time top five once all late events are included."""
    return timeliness.leaderboard_corrections(checkout_events(spark, sf_dir))


LATE_EVENT_BOARD_CORRECTIONS_SQL = f"""
WITH live AS ({STREAM_EVENT_TIME_TOP_PRODUCTS_SQL}), final AS ({_leaderboard_sql("event_time <= received_at")})
SELECT window_end, product_id, 'entered' AS movement, position FROM final ANTI JOIN live USING (window_end, product_id)
UNION ALL
SELECT window_end, product_id, 'left', position FROM live ANTI JOIN final USING (window_end, product_id)
"""


def stream_customer_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each customer's streamed orders, with the order count and revenue per session."""
    return checkouts.SESSIONS.read(
        spark, replay(checkout_events(spark, sf_dir), checkouts.start_sessions)
    )


STREAM_CUSTOMER_SESSIONS_SQL = f"""
WITH events AS (
    SELECT DISTINCT customer_id, order_id, {utc("event_time")} AS sold_at, total_amount
    FROM checkout_events WHERE {_ON_TIME} AND customer_id IS NOT NULL),
paused AS (
    SELECT *, sold_at > lag(sold_at) OVER (PARTITION BY customer_id ORDER BY sold_at) + INTERVAL 300 SECOND AS pause
    FROM events)
SELECT customer_id, min(sold_at) AS started_at, max(sold_at) AS ended_at, count(*) AS order_count,
    coalesce(sum(total_amount), 0)::DECIMAL(28,2) AS revenue
FROM (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY customer_id ORDER BY sold_at) AS pauses FROM paused)
GROUP BY customer_id, pauses
"""


def stream_order_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate an at-least-once checkout stream, keeping the first event received for each order."""
    job_dir = replay(checkout_events(spark, sf_dir), checkouts.start_order_dedup)
    return checkouts.DEDUPLICATED_ORDERS.read(spark, job_dir)


STREAM_ORDER_DEDUP_SQL = f"""
SELECT order_id,
    * EXCLUDE (order_id) REPLACE ({utc("received_at")} AS received_at, {utc("event_time")} AS event_time)
FROM checkout_events QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, event_id) = 1
"""


def stream_sale_reversals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each streamed reversal to its original sale, keeping unmatched reversals so they can be identified."""
    return checkouts.REVERSALS.read(
        spark, replay(checkout_events(spark, sf_dir), checkouts.start_reversals)
    )


STREAM_SALE_REVERSALS_SQL = f"""
WITH events AS (
    SELECT DISTINCT order_id, {utc("event_time")} AS event_time, customer_id, product_id, quantity
    FROM checkout_events WHERE {_ON_TIME} AND customer_id IS NOT NULL AND product_id IS NOT NULL)
SELECT undo.*, sale.order_id AS sale_order_id, sale.event_time AS sold_at
FROM (FROM events WHERE quantity < 0) undo LEFT JOIN events sale
    ON sale.customer_id = undo.customer_id AND sale.product_id = undo.product_id
    AND sale.quantity = -undo.quantity::BIGINT
    AND sale.event_time BETWEEN undo.event_time - INTERVAL 30 SECOND AND undo.event_time
QUALIFY row_number() OVER (
    PARTITION BY undo.order_id, undo.event_time, undo.customer_id, undo.product_id, undo.quantity
    ORDER BY sale.event_time DESC, sale.order_id) = 1
"""


def stream_price_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag streamed orders priced far from the product's historical median price."""
    job = partial(alerts.start_price_alerts, history=shop_orders(spark, sf_dir))
    return alerts.PRICE_ALERTS.read(spark, replay(checkout_events(spark, sf_dir), job))


STREAM_PRICE_ALERTS_SQL = """
WITH usual AS (
    SELECT product_id, list_sort(list(price))[(count(*) + 1) // 2] AS usual_price
    FROM (SELECT DISTINCT * FROM shop_orders) WHERE price > 0 GROUP BY product_id HAVING count(*) >= 5)
SELECT event_id, order_id, product_id, price, usual_price, if(price > usual_price, 'high', 'low') AS direction
FROM checkout_events JOIN usual USING (product_id) WHERE price > 3 * usual_price OR 3 * price < usual_price
"""


def stream_learned_spike_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag streaming windows where a product's order count is anomalously high for its historical order share."""
    job = partial(alerts.start_learned_spike_alerts, history=shop_orders(spark, sf_dir))
    return alerts.LEARNED_SPIKES.read(
        spark, replay(checkout_events(spark, sf_dir), job)
    )


STREAM_LEARNED_SPIKE_ALERTS_SQL = f"""
WITH history AS (
    SELECT product_id, count(DISTINCT order_id) AS orders FROM shop_orders WHERE product_id IS NOT NULL GROUP BY ALL),
counts AS (
    SELECT window_end, product_id, count(*) AS order_count
    FROM (SELECT *, {window_ends("received_at")} AS window_end FROM checkout_events WHERE product_id IS NOT NULL)
    GROUP BY ALL),
expected AS (
    SELECT window_end, product_id, order_count,
        (coalesce(orders, 0) + 1) / (SELECT coalesce(sum(orders), 0) + count(*) + 1 FROM history)
            * sum(order_count) OVER (PARTITION BY window_end) AS expected_count
    FROM counts LEFT JOIN history USING (product_id))
SELECT *, (order_count - expected_count) / sqrt(expected_count) AS score
FROM expected WHERE order_count >= 5 AND score > 6
"""
