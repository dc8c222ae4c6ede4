"""Queries on the recorded feed of sales lines.

Most replay the feed through a streaming job and return its final output table. Every replay stops the job
partway and resumes it from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.timeliness import find_outages
from tillroll.plans.line_sql import (
    amount_lines,
    line_reason,
    quantity_lines,
    top_five,
    utc,
    window_ends,
)
from tillroll.sources.files import write_sales_lines
from tillroll.sources.streams import read_sales_stream
from tillroll.sources.tables import feed_lines
from tillroll.streaming import alerts, feed, leaderboard, views
from tillroll.streaming.replay import replay
from tillroll.streaming.run import StreamRun
from tillroll.workspace import scratch_path

_WINDOW_TOTALS = f"""
    SELECT window_end, product_id, sum(quantity)::BIGINT AS total_quantity
    FROM (SELECT *, {window_ends("received_at")} AS window_end FROM ({quantity_lines("feed_lines")}))
    GROUP BY ALL"""


def live_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five products of the last 30 seconds, every 10 seconds; position 0 marks an empty leaderboard."""
    return leaderboard.LEADERBOARDS.read(
        spark, replay(feed_lines(spark, sf_dir), leaderboard.start_leaderboard)
    )


LIVE_TOP_PRODUCTS_SQL = f"""
WITH reported AS (
    SELECT unnest(generate_series(min(held_until), max(held_until), INTERVAL 10 SECOND)) AS window_end
    FROM (SELECT {window_ends("received_at")} AS held_until FROM feed_lines))
SELECT window_end, coalesce(position, 0) AS position, product_id, total_quantity
FROM reported LEFT JOIN ({top_five(_WINDOW_TOTALS)}) USING (window_end)
"""


def live_board_wall_clock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the processing-time leaderboard on lines without timestamps, returning every refresh until it is empty.

    This query reads from a directory; the ``live-board`` command processes lines from a socket the same way.
    """
    scratch_dir = scratch_path(spark, "wall-clock-board")
    write_sales_lines(feed_lines(spark, sf_dir), f"{scratch_dir}/inbox")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
    }
    run = StreamRun(f"{scratch_dir}/job", trigger_seconds=1, settings=shuffle_conf)
    return leaderboard.run_leaderboard_until_idle(
        read_sales_stream(spark, f"{scratch_dir}/inbox"), run
    )


def stream_leaderboard_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a change event for every product that enters or leaves the streaming top five."""
    job_dir = replay(feed_lines(spark, sf_dir), leaderboard.start_board_changes)
    return leaderboard.LEADERBOARD_CHANGES.read(spark, job_dir)


STREAM_LEADERBOARD_CHANGES_SQL = f"""
WITH boards AS ({top_five(_WINDOW_TOTALS)}),
earlier AS (SELECT * REPLACE (window_end + INTERVAL 10 SECOND AS window_end) FROM boards)
SELECT window_end, product_id, 'entered' AS movement, position
FROM boards ANTI JOIN earlier USING (window_end, product_id)
UNION ALL
SELECT window_end, product_id, 'left', position FROM earlier ANTI JOIN boards USING (window_end, product_id)
"""


def stream_spike_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an alert for every product that sells more than 50 units within a 30-second window."""
    return alerts.SPIKES.read(
        spark, replay(feed_lines(spark, sf_dir), alerts.start_spike_alerts)
    )


STREAM_SPIKE_ALERTS_SQL = f"SELECT * FROM ({_WINDOW_TOTALS}) WHERE total_quantity > 50"


def stream_spike_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each product's consecutive spike alerts into one episode with its start, end and peak quantity."""
    return alerts.EPISODES.read(
        spark, replay(feed_lines(spark, sf_dir), alerts.start_spike_episodes)
    )


STREAM_SPIKE_EPISODES_SQL = f"""
SELECT product_id, min(window_end) - INTERVAL 30 SECOND AS started_at, max(window_end) AS ended_at,
    count(*)::INT AS window_count, max(total_quantity) AS peak_quantity
FROM (
    SELECT *, epoch(window_end) - 10 * row_number() OVER (PARTITION BY product_id ORDER BY window_end) AS run
    FROM ({STREAM_SPIKE_ALERTS_SQL}))
GROUP BY product_id, run
"""


def stream_trending_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find products that sell at least 10 units and at least three times as many as in the previous 30 seconds."""
    return alerts.TRENDING.read(
        spark, replay(feed_lines(spark, sf_dir), alerts.start_trending)
    )


STREAM_TRENDING_PRODUCTS_SQL = f"""
WITH totals AS ({_WINDOW_TOTALS})
SELECT this.*, coalesce(earlier.total_quantity, 0) AS previous_quantity
FROM totals this LEFT JOIN totals earlier
    ON earlier.product_id = this.product_id AND earlier.window_end = this.window_end - INTERVAL 30 SECOND
WHERE this.total_quantity >= 10 AND this.total_quantity >= 3 * previous_quantity
"""


def stream_category_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate streamed orders and revenue per category in 30-second tumbling windows."""
    return views.CATEGORY_WINDOWS.read(
        spark, replay(feed_lines(spark, sf_dir), views.start_category_revenue)
    )


STREAM_CATEGORY_REVENUE_SQL = f"""
SELECT window_end, category, count(*) AS order_count, sum(total_amount)::DECIMAL(28,2) AS revenue
FROM (SELECT *, {window_ends("received_at", 30, 30)} AS window_end FROM ({amount_lines("feed_lines")}))
GROUP BY ALL
"""


def stream_feed_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-minute feed health metrics from the archived and quarantined lines."""
    return feed.feed_health(
        spark, replay(feed_lines(spark, sf_dir), feed.start_archive)
    )


STREAM_FEED_ARCHIVE_SQL = f"""
SELECT date_trunc('minute', {utc("received_at")}) AS minute_start, {line_reason(3, 7, "int")} AS reason,
    count(*) AS row_count
FROM feed_lines GROUP BY ALL
"""


def feed_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps in the feed that last at least one leaderboard window."""
    return find_outages(feed_lines(spark, sf_dir))


FEED_OUTAGES_SQL = f"""
SELECT lag(arrival) OVER (ORDER BY arrival) AS silent_from, arrival AS silent_until,
    (epoch_us(arrival) - epoch_us(silent_from)) / 1e6 AS seconds
FROM (SELECT {utc("received_at")} AS arrival FROM feed_lines) QUALIFY seconds >= 30
"""
