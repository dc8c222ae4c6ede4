"""Data quality queries for the orders, the export files and the live feed."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quality
from tillroll.plans.line_sql import field, quantity_lines, trimmed
from tillroll.sources.tables import export_lines, feed_lines, shop_orders


def order_amount_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orders whose total doesn't match the amount computed from price, quantity and discount."""
    return quality.audit_amounts(shop_orders(spark, sf_dir))


ORDER_AMOUNT_AUDIT_SQL = """
SELECT DISTINCT order_id, total_amount, round(exact, 2)::DECIMAL(28,2) AS expected_amount,
    (total_amount - round(exact, 2))::DECIMAL(28,2) AS difference
FROM (SELECT *, price::DECIMAL(24,2) * quantity * (1 - discount) AS exact FROM shop_orders)
WHERE abs(total_amount - exact) > 0.005
"""


def column_quality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count nulls, distinct values and values outside the documented domain for each order column."""
    return quality.profile_columns(shop_orders(spark, sf_dir))


_DOMAINS = {
    "order_id": "SIMILAR TO 'O[0-9]+'",
    "customer_id": "SIMILAR TO 'C[0-9]+'",
    "product_id": "SIMILAR TO 'P[0-9]+'",
    "category": "IN ('Electronics', 'Fashion', 'Home', 'Beauty', 'Grocery', 'Sports', 'Toys')",
    "price": "BETWEEN 1 AND 1500",
    "discount": "BETWEEN 0 AND 0.30",
    "quantity": "BETWEEN 1 AND 5",
    "payment_method": "IN ('Credit Card', 'Debit Card', 'PayPal', 'UPI', 'COD')",
    "order_date": "BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'",
    "delivery_time_days": "BETWEEN 1 AND 10",
    "region": "IN ('North', 'South', 'East', 'West')",
    "returned": "IN ('Yes', 'No')",
    "total_amount": "> 0",
    "shipping_cost": "BETWEEN 2 AND 12",
    "profit_margin": "= profit_margin",
    "customer_age": "BETWEEN 18 AND 70",
    "customer_gender": "IN ('Male', 'Female', 'Other')",
}
COLUMN_QUALITY_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count, count(*) FILTER (NOT ({name} {domain})) AS invalid_count
    FROM shop_orders""" for name, domain in _DOMAINS.items())


def product_category_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find products recorded under multiple categories, each with its most frequent category."""
    return quality.find_category_conflicts(shop_orders(spark, sf_dir))


PRODUCT_CATEGORY_CONFLICTS_SQL = f"""
WITH bookings AS (
    SELECT product_id,
        translate({trimmed("category")}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS cleaned,
        count(*) AS orders, sum(total_amount) AS revenue
    FROM shop_orders WHERE product_id <> '' AND cleaned <> '' GROUP BY product_id, cleaned),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, cleaned) AS place FROM bookings)
SELECT product_id, count(*) AS category_count, sum(orders)::BIGINT AS order_count,
    arg_min(cleaned, place) AS main_category, (sum(orders) FILTER (place > 1))::BIGINT AS other_orders,
    coalesce(sum(revenue) FILTER (place > 1), 0)::DECIMAL(28,2) AS other_revenue
FROM ranked GROUP BY product_id HAVING count(*) > 1
"""


def export_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each export file for a header, lines with the wrong field count and previously seen order IDs."""
    return quality.audit_files(export_lines(spark, sf_dir))


EXPORT_FILE_AUDIT_SQL = f"""
WITH lines AS (
    SELECT *, {field(1)} AS first_field, first_field <> 'order_id' AND {trimmed("line")} <> '' AS is_data
    FROM export_lines),
marked AS (
    SELECT *, CASE WHEN is_data AND first_field <> ''
        THEN row_number() OVER (PARTITION BY first_field ORDER BY file_name, line_no) > 1 END AS repeated
    FROM lines)
SELECT file_name, count(*) AS line_count, arg_min(first_field, line_no) = 'order_id' AS has_header,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND len(string_split(line, ',')) <> 17) AS wrong_width,
    count(*) FILTER (repeated) AS repeated_orders, coalesce(bool_and(repeated), false) AS resent
FROM marked GROUP BY file_name
"""


def feed_history_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each order in the live feed against the order history."""
    return quality.reconcile_feed(feed_lines(spark, sf_dir), shop_orders(spark, sf_dir))


FEED_HISTORY_RECONCILIATION_SQL = f"""
WITH fed AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS deliveries
    FROM ({quantity_lines("feed_lines")}) WHERE order_id <> ''
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, message_id DESC) = 1)
SELECT fed.order_id, deliveries, fed.product_id AS feed_product_id, fed.quantity AS feed_quantity,
    history.product_id AS history_product_id, history.quantity AS history_quantity,
    CASE WHEN history.order_id IS NULL THEN 'new'
        WHEN fed.product_id = history.product_id AND fed.quantity = history.quantity THEN 'same'
        ELSE 'different' END AS status
FROM fed LEFT JOIN (SELECT DISTINCT * FROM shop_orders) history ON fed.order_id = history.order_id
"""
