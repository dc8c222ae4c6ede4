"""Queries that incrementally update a serving table from a replayed stream and return the table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.history import ORDER_REVISIONS_UPSERT_SQL
from tillroll.plans.line_sql import amount_lines, quantity_lines, trimmed, utc
from tillroll.sources.tables import (
    export_lines,
    feed_lines,
    order_revisions,
    shop_orders,
)
from tillroll.streaming import views
from tillroll.streaming.replay import replay, replay_files


def stream_running_product_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return running line and unit totals per product in the live feed, counted exactly once across restarts."""
    return views.RUNNING_TOTALS.read(
        spark, replay(feed_lines(spark, sf_dir), views.start_running_totals)
    )


STREAM_RUNNING_PRODUCT_TOTALS_SQL = f"""
SELECT product_id, count(*) AS order_count, sum(quantity)::BIGINT AS total_quantity,
    {utc("max(received_at)")} AS last_received_at
FROM ({quantity_lines("feed_lines")}) GROUP BY product_id
"""


def stream_export_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue per month and category, updated incrementally as sales files arrive."""
    return views.MONTHLY_REVENUE.read(
        spark, replay_files(export_lines(spark, sf_dir), views.start_export_ingest)
    )


STREAM_EXPORT_INGEST_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS month, category, count(*) AS order_count,
    sum(total_amount)::DECIMAL(28,2) AS revenue
FROM ({amount_lines("export_lines")}) GROUP BY ALL
"""


def batch_and_live_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return current units per product, combining the batch view with live orders not in the history."""
    job = partial(views.start_live_view, history=shop_orders(spark, sf_dir))
    return views.current_totals(spark, replay(feed_lines(spark, sf_dir), job))


BATCH_AND_LIVE_TOTALS_SQL = f"""
WITH sides AS (
    SELECT {trimmed("product_id")} AS product_id, quantity AS batch, 0 AS live
    FROM shop_orders WHERE quantity IS NOT NULL
    UNION ALL
    SELECT product_id, 0, quantity FROM ({quantity_lines("feed_lines")})
    WHERE order_id NOT IN (SELECT {trimmed("order_id")} FROM shop_orders))
SELECT product_id, sum(batch)::BIGINT AS batch_quantity, sum(live)::BIGINT AS live_quantity,
    batch_quantity + live_quantity AS total_quantity
FROM sides WHERE product_id <> '' GROUP BY product_id
"""


def stream_revised_product_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order counts and units per product, updated from a stream of corrections and cancellations."""
    job = partial(views.start_revised_totals, history=shop_orders(spark, sf_dir))
    return views.REVISED_TOTALS.read(
        spark, replay(order_revisions(spark, sf_dir), job, clock="revised_at")
    )


STREAM_REVISED_PRODUCT_TOTALS_SQL = f"""
SELECT product_id, count(*) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM ({ORDER_REVISIONS_UPSERT_SQL}) GROUP BY product_id
"""
