"""Queries for the core metrics of the order history."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import totals
from tillroll.sources.tables import shop_orders


def dataset_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count transactions, distinct categories and distinct products."""
    return totals.dataset_summary(shop_orders(spark, sf_dir))


DATASET_SUMMARY_SQL = """
SELECT count(*) AS transactions, count(DISTINCT category) AS categories, count(DISTINCT product_id) AS products
FROM shop_orders
"""


def product_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total units sold per product."""
    return totals.product_totals(shop_orders(spark, sf_dir))


PRODUCT_TOTALS_SQL = """
SELECT product_id, sum(quantity)::BIGINT AS total_quantity FROM shop_orders GROUP BY product_id
"""


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 15 products by units sold."""
    return totals.top_products(shop_orders(spark, sf_dir), n=15)


TOP_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, product_id NULLS LAST)::INT AS position, *
FROM ({PRODUCT_TOTALS_SQL}) QUALIFY position <= 15
"""


def categories_by_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue per category in descending order."""
    return totals.categories_by_revenue(shop_orders(spark, sf_dir))


CATEGORIES_BY_REVENUE_SQL = """
SELECT category, sum(total_amount)::DECIMAL(28,2) AS revenue FROM shop_orders GROUP BY category
ORDER BY revenue DESC NULLS LAST, category NULLS LAST
"""


def category_revenue_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank categories by revenue, each with its percentage of total revenue."""
    return totals.category_share(shop_orders(spark, sf_dir))


CATEGORY_REVENUE_SHARE_SQL = f"""
SELECT *, 100 * revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS share_pct,
    row_number() OVER (ORDER BY revenue DESC NULLS LAST, category NULLS LAST)::INT AS position
FROM ({CATEGORIES_BY_REVENUE_SQL})
"""


def monthly_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order count and revenue per month, ranked by descending order count."""
    return totals.monthly_activity(shop_orders(spark, sf_dir))


MONTHLY_ACTIVITY_SQL = """
SELECT *, row_number() OVER (ORDER BY order_count DESC, month NULLS LAST)::INT AS position
FROM (
    SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS order_count,
        sum(total_amount)::DECIMAL(28,2) AS revenue
    FROM shop_orders GROUP BY month)
"""


def busiest_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 12 months by order count."""
    return totals.busiest_months(shop_orders(spark, sf_dir))


BUSIEST_MONTHS_SQL = f"SELECT * FROM ({MONTHLY_ACTIVITY_SQL}) WHERE position <= 12"


def category_return_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank categories by order return rate."""
    return totals.categories_by_return_rate(shop_orders(spark, sf_dir))


CATEGORY_RETURN_RATES_SQL = """
SELECT *, row_number() OVER (ORDER BY return_rate_pct DESC, category NULLS LAST)::INT AS position
FROM (
    SELECT category, count(*) AS order_count, count(*) FILTER (returned = 'Yes') AS returned_count,
        (round_even(1000 * returned_count / order_count, 0) / 10)::DECIMAL(4,1) AS return_rate_pct
    FROM shop_orders GROUP BY category)
"""
