"""Customer analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers
from tillroll.sources.tables import shop_orders

_CUSTOMER_ORDERS = "SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL"


def customer_value_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(shop_orders(spark, sf_dir))


CUSTOMER_VALUE_SCORES_SQL = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM (
    SELECT customer_id, max(order_date) AS last_order_date, count(*) AS order_count,
        coalesce(sum(total_amount), 0)::DECIMAL(28,2) AS revenue
    FROM ({_CUSTOMER_ORDERS}) GROUP BY customer_id)
"""


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each cohort of customers, grouped by first order month."""
    return customers.cohort_retention(shop_orders(spark, sf_dir))


COHORT_RETENTION_SQL = f"""
WITH dated AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS won FROM ({_CUSTOMER_ORDERS})),
cells AS (
    SELECT strftime(won, '%Y-%m') AS cohort_month, date_diff('month', won, order_date)::INT AS months_since,
        count(DISTINCT customer_id) AS active_customers, coalesce(sum(total_amount), 0)::DECIMAL(28,2) AS revenue
    FROM dated GROUP BY ALL),
sizes AS (
    SELECT strftime(won, '%Y-%m') AS cohort_month, count(DISTINCT customer_id) AS cohort_size
    FROM dated GROUP BY ALL)
SELECT cohort_month, months_since, active_customers, cohort_size, active_customers / cohort_size AS retention,
    revenue
FROM cells JOIN sizes USING (cohort_month)
"""


def buyer_demographics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize sales by age band, gender and category."""
    return customers.demographics(shop_orders(spark, sf_dir))


BUYER_DEMOGRAPHICS_SQL = """
SELECT *, order_count / sum(order_count) OVER (PARTITION BY age_band, customer_gender) AS order_share
FROM (
    SELECT CASE WHEN customer_age BETWEEN 18 AND 70 THEN customer_age // 10 * 10 END AS age_band,
        customer_gender, category, count(*) AS order_count, count(DISTINCT customer_id) AS buyers,
        coalesce(sum(total_amount), 0)::DECIMAL(28,2) AS revenue
    FROM shop_orders GROUP BY ALL)
"""
