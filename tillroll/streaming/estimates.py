"""Approximate streaming aggregations whose state doesn't grow with product or customer cardinality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.measures import distinct_sketch
from tillroll.operators.keys import filter_not_null
from tillroll.operators.ordering import descending_by, top_n
from tillroll.operators.windows import (
    LEADERBOARD_WINDOWS,
    SlidingWindows,
    by_window_end,
)
from tillroll.streaming.run import OutputTable, StreamRun, restore_timestamps

ACTIVE_BUYERS = OutputTable(
    "active_buyers",
    "window_end timestamp, region string, event_count bigint, buyers bigint",
)
# The null product_id row holds the residual units not tracked by any counter, so the table sums to the total.
UNIT_COUNTERS = OutputTable(
    "unit_counters", "product_id string, units bigint", key=("product_id",)
)

# Each count is underestimated by at most 1/2001 of total units.
MAX_COUNTERS = 2_000


def start_active_buyers(
    events: DataFrame, run: StreamRun, windows: SlidingWindows = LEADERBOARD_WINDOWS
) -> StreamingQuery:
    """Append the exact event count and approximate distinct buyer count per region as each window closes."""
    active_buyers_df = (
        run.with_event_time(events.select("received_at", "region", "customer_id"))
        .groupBy(windows.of("received_at"), "region")
        .agg(
            F.count("customer_id").alias("event_count"),
            F.hll_sketch_estimate(distinct_sketch("customer_id")).alias("buyers"),
        )
        .filter(F.col("event_count") > 0)
    )
    return run.append(
        restore_timestamps(by_window_end(active_buyers_df)), ACTIVE_BUYERS
    )


def start_unit_counters(
    events: DataFrame, run: StreamRun, counters: int = MAX_COUNTERS
) -> StreamingQuery:
    """Maintain a Misra-Gries summary of units per product: at most ``counters`` rows plus one residual row."""
    table = UNIT_COUNTERS.keyed_table(events.sparkSession, run.folder)
    sales_df = filter_not_null(events, "product_id").filter(F.col("quantity") > 0)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(
            reduce_counters(table.read().unionByName(batch_df), counters), batch_id
        )

    return run.for_each_batch(
        sales_df.select("product_id", F.col("quantity").alias("units")),
        UNIT_COUNTERS,
        merge_batch,
    )


def reduce_counters(units_df: DataFrame, counters: int) -> DataFrame:
    """Sum units per product, then decrement each sum by the largest one outside the top ``counters``.

    This is the merge algorithm of Agarwal et al. (2012). After any number of merges, a count is
    underestimated by at most the total divided by ``counters + 1``.
    """
    totals_df = (
        filter_not_null(units_df, "product_id")
        .groupBy("product_id")
        .agg(F.sum("units").alias("units"))
    )
    decrement = F.max(
        F.when(F.col("position") > counters, F.col("units")).otherwise(0)
    ).over(Window.partitionBy())
    counters_df = (
        top_n(totals_df, counters + 1, descending_by("units", "product_id"))
        .select("product_id", (F.col("units") - decrement).alias("units"))
        .filter(F.col("units") > 0)
    )
    # Compute the residual by assigning all units to the null product_id, then subtracting each counter.
    null_product_id = F.lit(None).cast("string").alias("product_id")
    adjustments = F.array(
        F.struct("product_id", "units"),
        F.struct(null_product_id, (-F.col("units")).alias("units")),
    )
    combined_df = units_df.select(null_product_id, "units").union(
        counters_df.select(F.inline(adjustments))
    )
    return combined_df.groupBy("product_id").agg(F.sum("units").alias("units"))


def heavy_products(
    spark: SparkSession,
    folder: str,
    min_share: float = 0.01,
    counters: int = MAX_COUNTERS,
) -> DataFrame:
    """Return heavy hitters in ``folder`` that may have at least ``min_share`` of all units, with no false negatives."""
    summary_df = UNIT_COUNTERS.read(spark, folder)
    estimates_df = summary_df.select(
        "product_id",
        F.col("units").alias("estimated_units"),
        summary_df.agg(F.sum("units")).scalar().alias("all_units"),
    )
    is_candidate = F.col("estimated_units") >= F.col("all_units") * (
        min_share - 1 / counters
    )
    return filter_not_null(estimates_df, "product_id").filter(is_candidate)
