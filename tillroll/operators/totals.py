"""Core aggregations over typed sales: units sold, revenue, monthly activity and return rates.

All rows are included, even duplicates and returned orders. Strings are compared exactly, and null keys form
their own group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, month_start
from tillroll.functions.measures import is_returned, percent_half_even, ratio, sum_units
from tillroll.operators.ordering import descending_by, rank_small_table, top_n


def product_totals(sales: DataFrame) -> DataFrame:
    """Sum units sold per product."""
    return sales.groupBy("product_id").agg(F.sum("quantity").alias("total_quantity"))


def top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by units sold."""
    return top_n(
        product_totals(sales), n, descending_by("total_quantity", "product_id")
    )


def best_sellers(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return :func:`top_products`, adding the count of products with a non-null total to each row.

    Both branches read the same per-product totals, so Spark scans the sales once and reuses the shuffle.
    """
    product_count = product_totals(sales).agg(F.count("total_quantity")).scalar()
    return top_products(sales, n).withColumn("distinct_products", product_count)


def category_revenue(sales: DataFrame) -> DataFrame:
    """Sum revenue per category."""
    return sales.groupBy("category").agg(F.sum("total_amount").alias("revenue"))


def categories_by_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue per category in descending order."""
    return category_revenue(sales).orderBy(*descending_by("revenue", "category"))


def category_share(sales: DataFrame) -> DataFrame:
    """Return each category's revenue, percentage of total revenue and rank."""
    share = ratio(F.col("revenue") * 100, F.sum("revenue").over(Window.partitionBy()))
    return rank_small_table(
        category_revenue(sales).withColumn("share_pct", share),
        descending_by("revenue", "category"),
    )


def monthly_activity(sales: DataFrame) -> DataFrame:
    """Return the row count and revenue per month, ranked by descending row count.

    The number of months is small, so ranking them in a single task is safe.
    """
    monthly_totals = (
        sales.groupBy(month_start().alias("month"))
        .agg(F.count("*").alias("order_count"), F.sum("total_amount").alias("revenue"))
        .withColumn(
            "position",
            F.row_number().over(Window.orderBy(*descending_by("order_count", "month"))),
        )
    )
    return monthly_totals.withColumn("month", month_label("month"))


def busiest_months(sales: DataFrame, n: int = 12) -> DataFrame:
    """Return the top ``n`` months by row count, which are not necessarily the most recent."""
    return monthly_activity(sales).filter(F.col("position") <= n)


def return_rate(sales: DataFrame) -> DataFrame:
    """Compute the percentage of rows marked as returned in each category, regardless of quantity."""
    return (
        sales.groupBy("category")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_returned()).alias("returned_count"),
        )
        .withColumn(
            "return_rate_pct",
            percent_half_even(F.col("returned_count"), F.col("order_count")),
        )
    )


def categories_by_return_rate(sales: DataFrame) -> DataFrame:
    """Rank categories by :func:`return_rate` in descending order."""
    return rank_small_table(
        return_rate(sales), descending_by("return_rate_pct", "category")
    )


def dataset_summary(sales: DataFrame) -> DataFrame:
    """Return a single row with the total row count and exact distinct category and product counts."""
    group_counts = sales.groupBy("category", "product_id").agg(
        F.count("*").alias("rows")
    )
    return group_counts.agg(
        sum_units("rows").alias("transactions"),
        F.count_distinct("category").alias("categories"),
        F.count_distinct("product_id").alias("products"),
    )
