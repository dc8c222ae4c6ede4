"""Product catalogue queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import products
from tillroll.sources.tables import shop_orders


def monthly_best_sellers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five best-selling products per category and month, with their previous month's rank."""
    return products.monthly_best_sellers(shop_orders(spark, sf_dir))


MONTHLY_BEST_SELLERS_SQL = """
WITH totals AS (
    SELECT date_trunc('month', order_date) AS first_day, category, product_id,
        sum(quantity)::BIGINT AS total_quantity
    FROM shop_orders WHERE product_id IS NOT NULL AND category IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL HAVING total_quantity > 0),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY first_day, category ORDER BY total_quantity DESC, product_id)::INT
        AS position
    FROM totals)
SELECT strftime(this.first_day, '%Y-%m') AS month, this.category, this.position, this.product_id,
    this.total_quantity, earlier.position AS previous_position
FROM ranked this LEFT JOIN ranked earlier ON earlier.category = this.category
    AND earlier.product_id = this.product_id AND earlier.first_day = this.first_day - INTERVAL 1 MONTH
WHERE this.position <= 5
"""


def product_abc_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes, with cutoffs at 80% and 95% of cumulative revenue."""
    return products.abc_classes(shop_orders(spark, sf_dir))


PRODUCT_ABC_CLASSES_SQL = """
WITH earners AS (
    SELECT product_id, sum(total_amount)::DECIMAL(28,2) AS revenue
    FROM shop_orders WHERE product_id IS NOT NULL GROUP BY ALL HAVING revenue > 0),
ranked AS (
    SELECT *, row_number() OVER best AS position, sum(revenue) OVER best AS so_far, sum(revenue) OVER () AS whole
    FROM earners WINDOW best AS (ORDER BY revenue DESC, product_id))
SELECT product_id, revenue, position, so_far::DOUBLE / whole AS cumulative_share,
    CASE WHEN so_far - revenue < 0.80 * whole THEN 'A' WHEN so_far - revenue < 0.95 * whole THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
"""


def high_return_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 products by the Wilson lower bound of their return rate."""
    return products.high_return_products(shop_orders(spark, sf_dir))


HIGH_RETURN_PRODUCTS_SQL = """
WITH counted AS (
    SELECT product_id, count(*) AS n, count(*) FILTER (returned = 'Yes') AS returned_count,
        coalesce(sum(total_amount) FILTER (returned = 'Yes'), 0)::DECIMAL(28,2) AS returned_revenue,
        returned_count / n AS p, 1.96::DOUBLE AS z
    FROM (SELECT DISTINCT * FROM shop_orders) WHERE product_id IS NOT NULL GROUP BY product_id),
bounded AS (
    SELECT *, (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
        AS rate_lower_bound
    FROM counted WHERE n >= 10 AND returned_count >= 1)
SELECT row_number() OVER (ORDER BY rate_lower_bound DESC, product_id)::INT AS position,
    product_id, n AS order_count, returned_count, rate_lower_bound, returned_revenue
FROM bounded QUALIFY position <= 100
"""


def discount_profitability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute discount cost and profit per category and discount level."""
    return products.discount_profitability(shop_orders(spark, sf_dir))


DISCOUNT_PROFITABILITY_SQL = """
SELECT category, discount, count(*) AS order_count, count(*) FILTER (profit_margin < 0) AS loss_count,
    coalesce(sum(total_amount), 0)::DECIMAL(28,2) AS revenue,
    coalesce(sum(profit_margin), 0)::DECIMAL(28,2) AS profit,
    round(coalesce(sum(price::DECIMAL(24,2) * quantity * discount), 0), 2)::DECIMAL(28,2) AS discount_cost,
    CASE WHEN revenue > 0 THEN 100 * profit::DOUBLE / revenue END AS margin_pct
FROM shop_orders GROUP BY category, discount
"""


def product_price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each product's price history as validity intervals (SCD Type 2) for point-in-time lookups."""
    return products.price_history(shop_orders(spark, sf_dir))


PRODUCT_PRICE_HISTORY_SQL = """
WITH prices AS (
    SELECT product_id, order_date, price, count(DISTINCT order_id) AS orders FROM shop_orders
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND price > 0 GROUP BY ALL),
days AS (
    SELECT product_id, order_date, first(price ORDER BY orders DESC, price) AS price, sum(orders) AS orders
    FROM prices GROUP BY product_id, order_date),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date)
        - row_number() OVER (PARTITION BY product_id, price ORDER BY order_date) AS run
    FROM days)
SELECT product_id, min(order_date) AS valid_from,
    lead(min(order_date)) OVER (PARTITION BY product_id ORDER BY min(order_date)) AS valid_to,
    price, sum(orders)::BIGINT AS order_count
FROM runs GROUP BY product_id, price, run
"""
