"""Serving tables maintained incrementally by streaming jobs. Each batch writes only the rows it changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import month_label, month_start
from tillroll.functions.measures import sum_money, sum_units
from tillroll.functions.parsing import trim_padding
from tillroll.operators.keys import filter_not_null, distinct_orders
from tillroll.operators.lines import (
    CATEGORY_REVENUE,
    category_amounts,
    product_quantities,
)
from tillroll.operators.revisions import (
    with_default_revision_columns,
    get_effective_revisions,
    get_latest_revisions,
)
from tillroll.operators.totals import product_totals
from tillroll.operators.windows import SlidingWindows, by_window_end
from tillroll.sources.stores import PRE_STREAM_BATCH_ID
from tillroll.streaming.feed import parse_feed_sales
from tillroll.streaming.lookup import Lookup
from tillroll.streaming.run import OutputTable, StreamRun, restore_timestamps
from tillroll.workspace import cached

CATEGORY_WINDOWS = OutputTable(
    "category_windows",
    "window_end timestamp, category string, order_count bigint, revenue decimal(28,2)",
)
RUNNING_TOTALS = OutputTable(
    "running_totals",
    "product_id string, order_count bigint, total_quantity bigint, last_received_at timestamp",
    key=("product_id",),
)
MONTHLY_REVENUE = OutputTable(
    "monthly_revenue",
    "month string, category string, order_count bigint, revenue decimal(28,2)",
    key=("month", "category"),
)
BATCH_VIEW = OutputTable(
    "batch_view", "product_id string, total_quantity bigint", key=("product_id",)
)
BATCH_ORDERS = Lookup("batch_orders", "order_id string", key="order_id")
LIVE_VIEW = OutputTable(
    "live_view", "product_id string, total_quantity bigint", key=("product_id",)
)
ORIGINAL_ORDERS = Lookup(
    "original_orders",
    "order_id string, product_id string, quantity int",
    key="order_id",
)
ORDER_LEDGER = OutputTable(
    "order_ledger",
    "order_id string, product_id string, quantity int, cancelled boolean, revised_at timestamp, revision_id bigint",
    key=("order_id",),
)
REVISED_TOTALS = OutputTable(
    "revised_totals",
    "product_id string, order_count bigint, total_quantity bigint",
    key=("product_id",),
    alive="order_count > 0",
)


def start_category_revenue(
    feed: DataFrame, run: StreamRun, seconds: int = 30
) -> StreamingQuery:
    """Append the order count and revenue per category as each tumbling window closes."""
    totals_df = (
        parse_feed_sales(feed, run, CATEGORY_REVENUE)
        .groupBy(SlidingWindows(seconds, seconds).of("received_at"), "category")
        .agg(F.count("category").alias("order_count"), sum_money().alias("revenue"))
        .filter(F.col("order_count") > 0)
    )
    return run.append(restore_timestamps(by_window_end(totals_df)), CATEGORY_WINDOWS)


def start_running_totals(feed: DataFrame, run: StreamRun) -> StreamingQuery:
    """Maintain each product's line count, total quantity and latest arrival time since the feed began."""
    totals_df = (
        product_quantities(feed)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("quantity").alias("total_quantity"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return run.upsert(totals_df, RUNNING_TOTALS)


def start_export_ingest(lines: DataFrame, run: StreamRun) -> StreamingQuery:
    """Maintain revenue by order month and category as sales files arrive. Months are never finalized."""
    revenue_df = (
        category_amounts(lines, also=["order_date"])
        .groupBy(month_start().alias("month"), "category")
        .agg(F.count("*").alias("order_count"), sum_money().alias("revenue"))
        .withColumn("month", month_label("month"))
    )
    return run.upsert(revenue_df, MONTHLY_REVENUE)


def start_live_view(
    feed: DataFrame, run: StreamRun, history: DataFrame
) -> StreamingQuery:
    """Maintain the total quantity per product for feed orders that are not in the batch view.

    The first run snapshots the batch view of ``history`` and its order IDs, so the two views
    stay disjoint even if the history grows afterwards.
    """
    batch_view, live_view = (
        output.keyed_table(feed.sparkSession, run.folder)
        for output in (BATCH_VIEW, LIVE_VIEW)
    )
    trimmed_df = history.withColumns(
        {name: trim_padding(F.col(name)) for name in ("order_id", "product_id")}
    )
    valid_df = filter_not_null(trimmed_df, "quantity").filter(F.col("product_id") != "")
    batch_view.upsert(product_totals(valid_df), PRE_STREAM_BATCH_ID)
    BATCH_ORDERS.fix(feed.sparkSession, run, trimmed_df.select("order_id").distinct)

    def add_new_orders(
        lines: DataFrame, known_orders_df: DataFrame, batch_id: int
    ) -> None:
        orders = lines.groupBy("order_id", "product_id").agg(
            F.sum("quantity").alias("quantity")
        )
        with cached(
            product_totals(orders.join(known_orders_df, "order_id", "left_anti"))
        ) as deltas_df:
            live_view.add(deltas_df, batch_id)

    lines = product_quantities(feed, also=["order_id"]).select(
        "order_id", "product_id", "quantity"
    )
    return BATCH_ORDERS.for_each_batch(
        lines.fillna({"order_id": ""}), run, LIVE_VIEW, add_new_orders
    )


def current_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quantity per product across the two views that :func:`start_live_view` writes to ``folder``."""
    batch_df = BATCH_VIEW.read(spark, folder).withColumnRenamed(
        "total_quantity", "batch_quantity"
    )
    live_df = LIVE_VIEW.read(spark, folder).withColumnRenamed(
        "total_quantity", "live_quantity"
    )
    joined_df = batch_df.join(live_df, "product_id", "full").fillna(0)
    return joined_df.withColumn(
        "total_quantity", F.col("batch_quantity") + F.col("live_quantity")
    )


def start_revised_totals(
    revisions: DataFrame, run: StreamRun, history: DataFrame
) -> StreamingQuery:
    """Maintain order count and quantity per product as corrections and cancellations arrive in any order.

    An order's current values come from the ledger if it has been revised, and from ``history`` otherwise. A newer
    revision retracts those values and adds its own. Products with no remaining orders are deleted.
    """
    ledger, view = (
        output.keyed_table(revisions.sparkSession, run.folder)
        for output in (ORDER_LEDGER, REVISED_TOTALS)
    )
    orders = ORIGINAL_ORDERS.fix(
        history.sparkSession,
        run,
        lambda: distinct_orders(history, "product_id", "quantity"),
    )
    view.upsert(
        _signed_totals(
            with_default_revision_columns(orders).withColumn("sign", F.lit(1))
        ),
        PRE_STREAM_BATCH_ID,
    )
    order_state = F.struct("product_id", "quantity", "cancelled")

    def apply_revisions(
        batch_df: DataFrame, original_df: DataFrame, batch_id: int
    ) -> None:
        if ledger.has_batch(batch_id):
            return
        current = get_latest_revisions(
            ledger.lookup(batch_df).unionByName(
                with_default_revision_columns(original_df)
            )
        )
        with cached(
            get_effective_revisions(batch_df, current, replaced=order_state)
        ) as changes_df:
            entries = F.array(
                order_state.withField("sign", F.lit(1)),
                F.col("replaced").withField("sign", F.lit(-1)),
            )
            # Write the view first: after a failure between the writes, the unchanged ledger yields the same changes.
            with cached(
                _signed_totals(changes_df.select(F.inline(entries)))
            ) as deltas_df:
                view.add(deltas_df, batch_id)
            ledger.upsert(changes_df, batch_id)

    return ORIGINAL_ORDERS.for_each_batch(
        revisions.select(*ledger.schema.names), run, REVISED_TOTALS, apply_revisions
    )


def _signed_totals(entries_df: DataFrame) -> DataFrame:
    signed_quantity = F.col("quantity").cast("bigint") * F.col("sign")
    return (
        entries_df.filter(~F.col("cancelled"))
        .groupBy("product_id")
        .agg(
            F.sum("sign").alias("order_count"),
            sum_units(signed_quantity).alias("total_quantity"),
        )
    )
