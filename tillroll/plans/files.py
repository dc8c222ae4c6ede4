"""Sales file queries: aggregating raw lines, parsing typed records, loading and exporting."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.file_totals import aggregate_files
from tillroll.jobs.order_load import dry_run_load
from tillroll.operators import lines, records
from tillroll.operators.summaries import trend_report
from tillroll.operators.totals import best_sellers
from tillroll.plans.line_sql import (
    CSV_FIELDS,
    CSV_RECORDS,
    amount_lines,
    line_reason,
    quantity_lines,
    try_cast,
)
from tillroll.schema import ORDER_COLUMNS
from tillroll.sources import files
from tillroll.sources.synthetic import generate_sales
from tillroll.sources.tables import export_lines, shop_orders
from tillroll.workspace import scratch_path


def _unpack_sales_files(spark: SparkSession, sf_dir: str) -> str:
    """Write the archived export lines, unchanged, as text input for the file jobs and return the path."""
    path = scratch_path(spark, "sales-files")
    files.write_sales_lines(export_lines(spark, sf_dir), path)
    return path


def product_quantity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum units per product from the raw sales files into a tab-separated batch view and read it back."""
    view_path = scratch_path(spark, "product-quantity")
    aggregate_files(
        spark, lines.PRODUCT_QUANTITY, _unpack_sales_files(spark, sf_dir), view_path
    )
    return files.read_totals(spark, view_path, "product_id", "total_quantity", "bigint")


PRODUCT_QUANTITY_JOB_SQL = f"""
SELECT product_id, sum(quantity)::BIGINT AS total_quantity
FROM ({quantity_lines("export_lines")}) GROUP BY product_id
"""


def category_revenue_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum revenue per category from the raw sales files into a tab-separated batch view and read it back."""
    view_path = scratch_path(spark, "category-revenue")
    aggregate_files(
        spark, lines.CATEGORY_REVENUE, _unpack_sales_files(spark, sf_dir), view_path
    )
    return files.read_totals(spark, view_path, "category", "revenue", "decimal(28,2)")


CATEGORY_REVENUE_JOB_SQL = f"""
SELECT category, sum(total_amount)::DECIMAL(28,2) AS revenue
FROM ({amount_lines("export_lines")}) GROUP BY category
"""


def best_sellers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten best sellers in the raw sales files, with the number of distinct products sold."""
    return best_sellers(
        lines.product_quantities(
            files.read_sales_lines(spark, _unpack_sales_files(spark, sf_dir))
        )
    )


BEST_SELLERS_JOB_SQL = f"""
SELECT row_number() OVER (ORDER BY total_quantity DESC, product_id)::INT AS position,
    product_id, total_quantity, count(*) OVER () AS distinct_products
FROM ({PRODUCT_QUANTITY_JOB_SQL}) QUALIFY position <= 10
"""


def sales_trend_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the transaction count, top products, revenue per category and busiest months in the sales files."""
    return trend_report(
        files.register_sales(
            files.read_sales_csv(spark, _unpack_sales_files(spark, sf_dir))
        )
    )


SALES_TREND_REPORT_SQL = f"""
WITH sales AS ({CSV_RECORDS}),
sections AS (
    SELECT 'transactions' AS section, count(*) AS order_count FROM sales
    UNION ALL BY NAME
    SELECT 'top_products' AS section, product_id AS label, sum(quantity)::BIGINT AS total_quantity
    FROM sales GROUP BY label
    UNION ALL BY NAME
    SELECT 'category_revenue' AS section, category AS label, sum(total_amount) AS revenue
    FROM sales GROUP BY label
    UNION ALL BY NAME
    SELECT 'busiest_months' AS section, strftime(order_date, '%Y-%m') AS label, count(*) AS order_count,
        sum(total_amount) AS revenue
    FROM sales GROUP BY label)
SELECT section,
    row_number() OVER (PARTITION BY section
        ORDER BY coalesce(order_count, total_quantity, revenue) DESC, label)::INT AS position,
    label, order_count, total_quantity, revenue::DECIMAL(28,2) AS revenue
FROM sections
QUALIFY section = 'category_revenue' OR position <= if(section = 'top_products', 10, 12)
"""


def typed_export_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the archived lines into the 17 typed columns, flagging and keeping malformed records."""
    return records.parse_records(
        files.repartition_small_scan(
            export_lines(spark, sf_dir).select("line_id", "line")
        )
    )


_LOST_FIELDS = " OR ".join(
    f"(fields[{position}] <> '' AND {name} IS NULL)"
    for position, name in enumerate(ORDER_COLUMNS, start=1)
)
TYPED_EXPORT_LINES_SQL = f"""
SELECT line_id, {", ".join(ORDER_COLUMNS)}, len(fields) <> 17 OR {_LOST_FIELDS} AS damaged
FROM ({CSV_RECORDS})
"""


def csv_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each column's type from its values, showing where malformed values force a fallback to string."""
    return records.column_types(
        files.repartition_small_scan(export_lines(spark, sf_dir))
    )


_FIRST_FIT = " ".join(
    f"WHEN count({try_cast('value', name)}) = count(value) THEN '{name}'"
    for name in ("int", "bigint", "double", "date")
)
CSV_SCHEMA_INFERENCE_SQL = f"""
WITH names AS (SELECT unnest(range(1, 18)) AS position, unnest({list(ORDER_COLUMNS)}) AS column_name),
cells AS (SELECT generate_subscripts(fields, 1) AS position, nullif(unnest(fields), '') AS value FROM ({CSV_FIELDS}))
SELECT position::INT AS position, column_name,
    CASE WHEN count(value) = 0 THEN 'string' {_FIRST_FIT} ELSE 'string' END AS inferred_type,
    count(value) AS value_count
FROM names LEFT JOIN cells USING (position) GROUP BY position, column_name
"""


def reject_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the lines that each of the two aggregation jobs keeps or rejects, by reason."""
    return lines.reject_counts(export_lines(spark, sf_dir))


REJECT_COUNTS_SQL = f"""
WITH judged AS (
    SELECT 'product_quantity' AS job, {line_reason(3, 7, "int")} AS reason, line FROM export_lines
    UNION ALL SELECT 'category_revenue', {line_reason(4, 13, "decimal(18,2)")}, line FROM export_lines
    UNION ALL SELECT job, unnest(['blank', 'header', 'short', 'malformed', 'empty_key', 'kept']), NULL
    FROM (SELECT unnest(['product_quantity', 'category_revenue']) AS job))
SELECT job, reason, count(line) AS row_count FROM judged GROUP BY job, reason
"""


def loaded_export_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run a load of the archived lines, returning one row per order and excluding quarantined lines."""
    return dry_run_load(files.repartition_small_scan(export_lines(spark, sf_dir)))


LOADED_EXPORT_LINES_SQL = f"""
SELECT order_id, line_id, strftime(order_date, '%Y-%m') AS month, order_date, product_id, category, quantity,
    total_amount
FROM ({CSV_RECORDS})
WHERE len(fields) = 17 AND order_id IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL
    AND quantity IS NOT NULL AND order_date IS NOT NULL AND total_amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC, line_id DESC) = 1
"""


def sales_csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the order history to CSV and read it back. The only change is that empty strings become null."""
    export_path = scratch_path(spark, "sales-export")
    files.write_sales_csv(
        files.repartition_small_scan(shop_orders(spark, sf_dir)), export_path
    )
    return files.read_sales_export(spark, export_path)


SALES_CSV_ROUND_TRIP_SQL = """
SELECT * REPLACE (
    nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id,
    nullif(product_id, '') AS product_id, nullif(category, '') AS category,
    nullif(payment_method, '') AS payment_method, nullif(region, '') AS region,
    nullif(returned, '') AS returned, nullif(customer_gender, '') AS customer_gender)
FROM shop_orders
"""


def synthetic_sales_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate reproducible synthetic sales the size of the order history, export them to CSV and read them back."""
    export_path = scratch_path(spark, "synthetic-sales")
    files.write_sales_csv(
        generate_sales(spark, shop_orders(spark, sf_dir).count()), export_path
    )
    return files.read_sales_export(spark, export_path)
