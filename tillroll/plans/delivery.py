"""Shipping and delivery queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import delivery
from tillroll.sources.tables import shop_orders


def delivery_time_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 delivery times per region and month."""
    return delivery.delivery_percentiles(shop_orders(spark, sf_dir))


DELIVERY_TIME_PERCENTILES_SQL = """
SELECT region, month, order_count, list_avg(days) AS mean_days, days[(50 * order_count + 99) // 100] AS p50_days,
    days[(90 * order_count + 99) // 100] AS p90_days, days[(99 * order_count + 99) // 100] AS p99_days
FROM (
    SELECT region, strftime(order_date, '%Y-%m') AS month, count(*) AS order_count,
        list_sort(list(delivery_time_days)) AS days
    FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_date IS NOT NULL AND delivery_time_days >= 0
    GROUP BY ALL)
"""


def orders_in_transit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and value of orders placed but not yet delivered, per region and day."""
    return delivery.orders_in_transit(shop_orders(spark, sf_dir))


ORDERS_IN_TRANSIT_SQL = """
SELECT region, transit_date, count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(28,2) AS order_value
FROM (
    SELECT region, total_amount, order_date + unnest(range(delivery_time_days))::INT AS transit_date
    FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_date IS NOT NULL AND delivery_time_days > 0)
GROUP BY ALL
"""
