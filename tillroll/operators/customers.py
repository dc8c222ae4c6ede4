"""Customer reports: RFM scores, cohort retention and demographics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, month_number, month_start
from tillroll.functions.measures import sum_money
from tillroll.operators.keys import filter_not_null, distinct_orders
from tillroll.operators.ordering import exact_percentiles
from tillroll.schema import MONEY, VALID_RANGES
from tillroll.workspace import checkpointed

_QUINTILES = {f"p{percent}": percent for percent in (20, 40, 60, 80)}


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value.

    A score is one plus the number of exact quintile boundaries below the customer's value, so ties get the
    same score. Only those twelve boundaries are collected to the driver; the customers are never sorted.
    """
    customers = checkpointed(
        _customer_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count("*").alias("order_count"),
            sum_money().alias("revenue"),
        )
    )
    measures = {
        "recency_score": F.unix_date("last_order_date").cast(MONEY),
        "frequency_score": F.col("order_count").cast(MONEY),
        "revenue_score": F.col("revenue"),
    }
    unpivoted = customers.withColumns(measures).unpivot(
        [], list(measures), "score", "value"
    )
    scores = {name: F.lit(1) for name in measures}
    for boundaries in exact_percentiles(
        unpivoted, ["score"], "value", _QUINTILES
    ).collect():
        for quintile in _QUINTILES:
            scores[boundaries.score] += (
                measures[boundaries.score] > boundaries[quintile]
            ).cast("int")
    return customers.withColumns(scores)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each monthly acquisition cohort."""
    active_months = (
        _customer_orders(orders)
        .groupBy("customer_id", month_start().alias("month"))
        .agg(sum_money().alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort_totals = active_months.groupBy(
        "cohort", (month_number("month") - month_number("cohort")).alias("months_since")
    ).agg(F.count("*").alias("active_customers"), sum_money("revenue").alias("revenue"))
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_totals.withColumn("cohort_size", cohort_size).select(
        month_label("cohort").alias("cohort_month"),
        "months_since",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def demographics(orders: DataFrame) -> DataFrame:
    """Aggregate orders, distinct buyers and revenue by ten-year age band, gender and category."""
    age = F.col("customer_age")
    group_cols = ["age_band", "customer_gender"]
    banded_orders = orders.withColumn(
        "age_band", F.when(age.between(*VALID_RANGES["customer_age"]), age - age % 10)
    )
    category_totals = banded_orders.groupBy(*group_cols, "category").agg(
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("buyers"),
        sum_money().alias("revenue"),
    )
    group_order_count = F.sum("order_count").over(Window.partitionBy(*group_cols))
    return category_totals.withColumn(
        "order_share", F.col("order_count") / group_order_count
    )


def _customer_orders(orders: DataFrame) -> DataFrame:
    """Return deduplicated orders with a non-null customer_id and order_date."""
    valid_orders = filter_not_null(orders, "customer_id", "order_date")
    return distinct_orders(valid_orders, "customer_id", "order_date", "total_amount")
