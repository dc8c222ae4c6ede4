"""Time series queries on sales."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import trends
from tillroll.sources.tables import shop_orders

_DAILY_DEMAND = """
    SELECT product_id, order_date, sum(quantity)::BIGINT AS units, count(*) AS order_count
    FROM (SELECT DISTINCT * FROM shop_orders)
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 GROUP BY ALL"""


def category_monthly_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly and year-to-date revenue per category, with month-over-month and year-over-year growth."""
    return trends.category_growth(shop_orders(spark, sf_dir))


CATEGORY_MONTHLY_GROWTH_SQL = """
WITH months AS (
    SELECT category, date_trunc('month', order_date) AS first_day, coalesce(sum(total_amount), 0) AS revenue
    FROM shop_orders WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT this.category, strftime(this.first_day, '%Y-%m') AS month, this.revenue::DECIMAL(28,2) AS revenue,
    sum(this.revenue) OVER (PARTITION BY this.category, year(this.first_day) ORDER BY this.first_day)
        ::DECIMAL(28,2) AS year_to_date,
    100 * (this.revenue - month_ago.revenue)::DOUBLE / month_ago.revenue AS month_growth_pct,
    100 * (this.revenue - year_ago.revenue)::DOUBLE / year_ago.revenue AS year_growth_pct
FROM months this
LEFT JOIN months month_ago ON month_ago.category IS NOT DISTINCT FROM this.category
    AND month_ago.first_day = this.first_day - INTERVAL 1 MONTH AND month_ago.revenue > 0
LEFT JOIN months year_ago ON year_ago.category IS NOT DISTINCT FROM this.category
    AND year_ago.first_day = this.first_day - INTERVAL 12 MONTH AND year_ago.revenue > 0
"""


def product_daily_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily units per product, with rolling 7-day and 28-day totals and a running total."""
    return trends.product_trend(shop_orders(spark, sf_dir))


PRODUCT_DAILY_TREND_SQL = """
SELECT *,
    sum(units) OVER (days RANGE INTERVAL 6 DAY PRECEDING)::BIGINT AS units_7d,
    sum(units) OVER (days RANGE INTERVAL 27 DAY PRECEDING)::BIGINT AS units_28d,
    sum(units) OVER days::BIGINT AS units_to_date
FROM (
    SELECT product_id, order_date, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM shop_orders WHERE product_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
WINDOW days AS (PARTITION BY product_id ORDER BY order_date)
"""


def peak_sales_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find periods of consecutive days with order counts above 1.5 times the daily median."""
    return trends.peak_periods(shop_orders(spark, sf_dir))


PEAK_SALES_PERIODS_SQL = """
WITH days AS (
    SELECT order_date, count(*) AS orders, coalesce(sum(total_amount), 0) AS revenue
    FROM shop_orders WHERE order_date IS NOT NULL GROUP BY ALL),
busy AS (
    SELECT *, lag(order_date) OVER (ORDER BY order_date) IS DISTINCT FROM order_date - 1 AS starts_run
    FROM days WHERE orders > 1.5 * (SELECT median(orders) FROM days))
SELECT min(order_date) AS first_day, max(order_date) AS last_day, count(*)::INT AS day_count,
    sum(orders)::BIGINT AS order_count, sum(revenue)::DECIMAL(28,2) AS revenue,
    first(order_date ORDER BY orders DESC, order_date) AS peak_day
FROM (SELECT *, sum(starts_run::INT) OVER (ORDER BY order_date) AS run FROM busy) GROUP BY run
"""


def daily_product_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days when a product sold at least 10 units and over five times its prior 28-day daily average."""
    return trends.daily_spikes(shop_orders(spark, sf_dir))


DAILY_PRODUCT_SPIKES_SQL = f"""
WITH days AS ({_DAILY_DEMAND})
SELECT this.product_id, this.order_date, this.units, this.order_count,
    coalesce(sum(earlier.units), 0) / 28 AS baseline
FROM days this LEFT JOIN days earlier
    ON earlier.product_id = this.product_id AND this.order_date - earlier.order_date BETWEEN 1 AND 28
WHERE this.units >= 10
GROUP BY ALL HAVING 28 * this.units > 5 * coalesce(sum(earlier.units), 0)
"""


def spike_free_baselines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each product's baseline daily units and alert threshold, excluding spikes by sigma clipping."""
    return trends.sigma_clipped_baselines(shop_orders(spark, sf_dir))


SPIKE_FREE_BASELINES_SQL = f"""
WITH RECURSIVE passes AS (
    SELECT product_id, count(*) AS sales_days, list(units::HUGEINT) AS remaining
    FROM ({_DAILY_DEMAND}) GROUP BY product_id
    UNION ALL
    SELECT product_id, sales_days, kept FROM (
        SELECT *, [v FOR v IN remaining
            IF n * v <= total OR (n * v - total) * (n * v - total) <= 9 * (n * squares - total * total)] AS kept
        FROM (
            SELECT *, len(remaining) AS n, list_sum(remaining) AS total,
                list_sum([v * v FOR v IN remaining]) AS squares
            FROM passes))
    WHERE len(kept) < n)
SELECT product_id, sales_days, sales_days - len(remaining) AS spike_days, list_avg(remaining) AS mean_units,
    list_avg(remaining) + 3 * list_stddev_pop(remaining) AS alert_threshold
FROM passes QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY len(remaining)) = 1
"""
