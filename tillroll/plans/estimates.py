"""Approximate queries, with stated error bounds, for metrics that are expensive to compute exactly."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.publishing import add_buyer_sketches, buyer_sketches
from tillroll.operators import sketches
from tillroll.sources.tables import checkout_events, shop_orders
from tillroll.streaming import estimates
from tillroll.streaming.replay import replay
from tillroll.workspace import scratch_path


def approx_distinct_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct orders, customers and products per category and month, with subtotals (about 1% error)."""
    return sketches.distinct_summary(shop_orders(spark, sf_dir))


def approx_rolling_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct buyers per region over the trailing 1, 7 and 30 days from stored daily sketches."""
    path = scratch_path(spark, "buyer-sketches")
    add_buyer_sketches(shop_orders(spark, sf_dir), path)
    return sketches.rolling_buyers(buyer_sketches(spark, path))


def approx_order_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate p25, p50, p90 and p99 order values per category, within 0.1% rank error."""
    return sketches.order_value_quantiles(shop_orders(spark, sf_dir))


def stream_approx_heavy_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters (products with at least 1% of streamed units) using a fixed number of counters."""
    return estimates.heavy_products(
        spark, replay(checkout_events(spark, sf_dir), estimates.start_unit_counters)
    )


def stream_approx_active_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct active buyers per region over the leaderboard's sliding window."""
    job_dir = replay(checkout_events(spark, sf_dir), estimates.start_active_buyers)
    return estimates.ACTIVE_BUYERS.read(spark, job_dir)
