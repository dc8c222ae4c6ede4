"""Spark SQL report of top products and revenue by category, from CSV files read by header name."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.files import SALES_VIEW, read_sales_by_header, register_sales
from tillroll.workspace import stored

log = logging.getLogger(__name__)

# Unpivot each sale into a product row and a category row, so both sections need only one scan.
TOTALS_STATEMENT = f"""
SELECT is_product, label,
    CAST(round(sum(amount), 2) AS DOUBLE) AS revenue, CAST(sum(units) AS BIGINT) AS total_quantity
FROM {SALES_VIEW} LATERAL VIEW stack(2,
    true, product_id, quantity, NULL,
    false, category, NULL, CAST(total_amount AS DECIMAL(38, 8))) AS is_product, label, units, amount
GROUP BY is_product, label
"""

REPORT_STATEMENT = """
WITH products AS (
    SELECT label, total_quantity FROM {totals} WHERE is_product
    ORDER BY total_quantity DESC, label NULLS LAST LIMIT 10),
categories AS (
    SELECT label, revenue FROM {totals} WHERE NOT is_product)
SELECT 'top_products' AS section, row_number() OVER (ORDER BY total_quantity DESC, label NULLS LAST) AS position,
    label, total_quantity, NULL AS revenue
FROM products
UNION ALL
SELECT 'category_revenue', row_number() OVER (ORDER BY revenue DESC, label NULLS LAST), label, NULL, revenue
FROM categories
"""


def build_sql_report(spark: SparkSession, path: str) -> DataFrame:
    """Build the ``top_products`` and ``category_revenue`` sections, and log the inferred schema and row count."""
    row_counts = []
    sales = register_sales(
        read_sales_by_header(spark, path, infer=True, on_count=row_counts.append)
    )
    log.info("%d transactions, read as\n%s", row_counts[0], sales.schema.treeString())
    return spark.sql(
        REPORT_STATEMENT, totals=stored(spark.sql(TOTALS_STATEMENT), "report-totals")
    )
