"""Queries that write tables: the published views, the cube and the revised order history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs import publishing
from tillroll.jobs.handover import LayeredOrderStore
from tillroll.jobs.history import OrderHistory
from tillroll.plans.line_sql import QUOTED_FIELDS, try_cast
from tillroll.sources.tables import feed_lines, order_revisions, shop_orders
from tillroll.workspace import scratch_path

CLOSING_TIME = datetime(2026, 1, 2, tzinfo=UTC)


def batch_views_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the product, category, month and overall views together and read them back."""
    path = scratch_path(spark, "batch-views")
    publishing.publish_views(shop_orders(spark, sf_dir), path)
    return publishing.batch_views(spark, path).read()


BATCH_VIEWS_PUBLISH_SQL = """
SELECT CASE 0 WHEN grouping(product_id) THEN 'product' WHEN grouping(category) THEN 'category'
        WHEN grouping(month) THEN 'month' ELSE 'all' END AS view_name,
    coalesce(product_id, category, month) AS label, count(*) AS order_count,
    count(*) FILTER (returned = 'Yes') AS returned_count, sum(quantity)::BIGINT AS total_quantity,
    sum(total_amount)::DECIMAL(28,2) AS revenue
FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM shop_orders)
GROUP BY GROUPING SETS ((product_id), (category), (month), ())
"""


def sales_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the dashboard cube over month, category, region and payment method and read it back."""
    path = scratch_path(spark, "sales-cube")
    publishing.publish_cube(shop_orders(spark, sf_dir), path)
    return publishing.cube_table(spark, path).read()


SALES_CUBE_SQL = """
SELECT grouping(month, category, region, payment_method)::INT AS rolled_up,
    month, category, region, payment_method, count(*) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(total_amount), 0)::DECIMAL(28,2) AS revenue,
    coalesce(sum(total_amount) FILTER (returned = 'Yes'), 0)::DECIMAL(28,2) AS returned_revenue,
    coalesce(sum(profit_margin), 0)::DECIMAL(28,2) AS profit
FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM shop_orders)
GROUP BY CUBE (month, category, region, payment_method) HAVING count(*) > 0
"""


def _build_order_history(spark: SparkSession, sf_dir: str) -> OrderHistory:
    history = OrderHistory(spark, scratch_path(spark, "order-history"))
    history.create(shop_orders(spark, sf_dir))
    return history


def order_revisions_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the revisions into the stored order history in two chronological batches and return the result."""
    history = _build_order_history(spark, sf_dir)
    revisions = order_revisions(spark, sf_dir)
    revised_at_seconds = F.unix_seconds("revised_at")
    in_first_batch = (
        revised_at_seconds <= revisions.agg(F.avg(revised_at_seconds)).first()[0]
    )
    history.merge(revisions.filter(in_first_batch))
    history.merge(revisions.filter(~in_first_batch))
    return history.read()


ORDER_REVISIONS_UPSERT_SQL = """
SELECT DISTINCT *, NULL::BIGINT AS revision_id FROM shop_orders ANTI JOIN order_revisions USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (revised_at, cancelled) FROM (
    SELECT * FROM order_revisions
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revised_at DESC, revision_id DESC) = 1)
WHERE NOT cancelled
"""


def monthly_revenue_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order counts and revenue before and after the revisions for each rewritten month."""
    return _build_order_history(spark, sf_dir).merge(order_revisions(spark, sf_dir))


MONTHLY_REVENUE_RESTATEMENT_SQL = f"""
WITH states AS (
    SELECT DISTINCT order_id, order_date, total_amount, true AS is_old FROM shop_orders
    UNION ALL SELECT order_id, order_date, total_amount, false FROM ({ORDER_REVISIONS_UPSERT_SQL}))
SELECT strftime(order_date, '%Y-%m') AS month,
    count(*) FILTER (is_old) AS orders_before, count(*) FILTER (NOT is_old) AS orders_after,
    coalesce(sum(total_amount) FILTER (is_old), 0)::DECIMAL(28,2) AS revenue_before,
    coalesce(sum(total_amount) FILTER (NOT is_old), 0)::DECIMAL(28,2) AS revenue_after
FROM states GROUP BY month HAVING bool_or(order_id IN (SELECT order_id FROM order_revisions))
"""


def live_feed_handover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return both storage layers after the end-of-day close moves the feed's new orders into the history."""
    store = LayeredOrderStore(spark, scratch_path(spark, "layers"))
    store.create(shop_orders(spark, sf_dir))
    store.receive(feed_lines(spark, sf_dir))
    store.close(CLOSING_TIME)
    return store.read().select(
        "order_id", "status", "product_id", "quantity", "message_id"
    )


LIVE_FEED_HANDOVER_SQL = f"""
WITH fed AS (
    SELECT *, fields[1] AS order_id, fields[3] AS product_id, {try_cast("fields[7]", "int")} AS quantity
    FROM (SELECT *, {QUOTED_FIELDS} AS fields FROM feed_lines) WHERE len(fields) = 17)
SELECT DISTINCT order_id, 'history' AS status, product_id, quantity, NULL::BIGINT AS message_id FROM shop_orders
UNION ALL
SELECT order_id, if(epoch_us(received_at) < {CLOSING_TIME.timestamp():.0f}000000, 'absorbed', 'live'), product_id,
    quantity, message_id
FROM fed ANTI JOIN shop_orders USING (order_id) WHERE order_id <> '' AND product_id <> '' AND quantity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, message_id) = 1
"""
