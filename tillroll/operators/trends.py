"""Sales time series: growth, rolling totals, peak periods and spike detection.

Orders are aggregated by day or month before time-based windows are applied, so each window partition has at
most one row per calendar day, regardless of the product's or category's order volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, month_number, month_start
from tillroll.functions.measures import ratio, sum_money, sum_units
from tillroll.operators.keys import (
    filter_not_null,
    distinct_orders,
    sort_aggregate,
    split_skewed_keys,
)
from tillroll.schema import MONEY


def category_growth(orders: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue per category, with month-over-month and year-over-year growth.

    Growth is null when the base month is missing or its revenue is not positive.
    """
    monthly_revenue = (
        filter_not_null(orders, "order_date")
        .groupBy("category", month_start().alias("month"))
        .agg(sum_money().alias("revenue"))
        .withColumn("month_number", month_number("month"))
    )
    category_window = Window.partitionBy("category").orderBy("month_number")
    ytd_window = Window.partitionBy("category", F.year("month")).orderBy("month_number")

    def compute_growth_pct(lag_months: int) -> Column:
        base_revenue = F.max("revenue").over(
            category_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.when(
            base_revenue > 0,
            ratio((F.col("revenue") - base_revenue) * 100, base_revenue),
        )

    return monthly_revenue.select(
        "category",
        month_label("month").alias("month"),
        "revenue",
        F.sum("revenue").over(ytd_window).cast(MONEY).alias("year_to_date"),
        compute_growth_pct(1).alias("month_growth_pct"),
        compute_growth_pct(12).alias("year_growth_pct"),
    )


def product_trend(orders: DataFrame) -> DataFrame:
    """Compute daily units per product, with rolling 7-day, rolling 28-day and cumulative totals."""
    daily_totals = (
        filter_not_null(orders, "product_id", "order_date")
        .groupBy("product_id", "order_date")
        .agg(sum_units().alias("units"))
    )
    start_offsets = {
        "units_7d": -6,
        "units_28d": -27,
        "units_to_date": Window.unboundedPreceding,
    }
    window_sums = {
        name: F.sum("units").over(_product_day_window(start, 0))
        for name, start in start_offsets.items()
    }
    return _with_day_number(daily_totals).withColumns(window_sums).drop("day_number")


def peak_periods(orders: DataFrame, factor: float = 1.5) -> DataFrame:
    """Find runs of consecutive days whose order counts each exceed ``factor`` times the daily median.

    Daily aggregation leaves one row per calendar day, so the median and the runs are computed in a single task.
    """
    daily_totals = (
        filter_not_null(orders, "order_date")
        .groupBy("order_date")
        .agg(F.count("*").alias("orders"), sum_money().alias("revenue"))
    )
    # Gaps and islands: date and row number increase together within a run, so their difference identifies it.
    run_id = F.unix_date("order_date") - F.row_number().over(
        Window.orderBy("order_date")
    )
    return (
        daily_totals.withColumn(
            "typical", F.median("orders").over(Window.partitionBy())
        )
        .filter(F.col("orders") > F.col("typical") * factor)
        .withColumn("run", run_id)
        .groupBy("run")
        .agg(
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("last_day"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("orders").alias("order_count"),
            sum_money("revenue").alias("revenue"),
            F.min_by("order_date", F.struct(-F.col("orders"), "order_date")).alias(
                "peak_day"
            ),
        )
        .drop("run")
    )


def daily_demand(orders: DataFrame, shuffle_once: bool = False) -> DataFrame:
    """Compute ``units`` and ``order_count`` per product and date, excluding duplicates and non-positive quantities.

    Deduplication and aggregation each need a shuffle. With ``shuffle_once`` they share one by product and date,
    at the cost of a column-pruned pass to detect keys too large for one task; only those still need both shuffles.
    """
    sales = filter_not_null(orders, "product_id", "order_date").filter(
        F.col("quantity") > 0
    )
    keys = ["product_id", "order_date"]
    aggregations = {"units": F.sum("quantity"), "order_count": F.count("*")}
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    if not shuffle_once:
        return distinct_orders(sales, *keys, "quantity").groupBy(*keys).agg(*agg_exprs)
    splits = split_skewed_keys(sales.select("order_id", *keys, "quantity"), *keys)
    unskewed, skewed = (
        distinct_orders(df, *keys, "quantity", by_sorting=True) for df in splits
    )
    return sort_aggregate(unskewed, *keys, **aggregations).unionByName(
        skewed.groupBy(*keys).agg(*agg_exprs)
    )


def daily_spikes(
    orders: DataFrame, baseline_days: int = 28, factor: int = 5, min_units: int = 10
) -> DataFrame:
    """Find days when a product's units exceed ``factor`` times its daily mean over the prior ``baseline_days``."""
    units = F.col("units")
    prior_units = F.col("before")
    # Repartition first; the window's own shuffle would include day_number as well as the date.
    daily_totals = daily_demand(orders, shuffle_once=True).repartition("product_id")
    return (
        _with_day_number(daily_totals)
        .withColumn(
            "before",
            F.coalesce(
                F.sum(units).over(_product_day_window(-baseline_days, -1)), F.lit(0)
            ),
        )
        .filter((units >= min_units) & (units * baseline_days > prior_units * factor))
        .select(
            "product_id",
            "order_date",
            units,
            "order_count",
            (prior_units / baseline_days).alias("baseline"),
        )
    )


def sigma_clipped_baselines(orders: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Compute each product's baseline daily units using sigma clipping.

    This is equivalent to repeatedly removing days more than ``num_stddevs`` standard deviations above the mean.
    Each removal only lowers the threshold, so clipping converges to the longest prefix of the sorted values
    whose maximum is within its own threshold. One pass of running sums finds that prefix without iterating.
    The comparison uses exact integer arithmetic, so a value equal to the threshold is retained.
    """
    units = F.col("units").cast("decimal(19,0)")
    cumulative_window = Window.partitionBy("product_id").orderBy("units")
    prefix_sums = daily_demand(orders).select(
        "product_id",
        "units",
        F.count("*").over(cumulative_window).alias("days"),
        F.sum(units).over(cumulative_window).alias("total"),
        F.sum(units * units).over(cumulative_window).alias("squares"),
    )
    day_count, total = F.col("days"), F.col("total")
    # The deviation from the mean is scaled by `day_count`, and the variance by `day_count` squared.
    scaled_deviation = day_count * units - total
    scaled_variance = day_count * F.col("squares") - total * total
    inlier_count = F.when(
        scaled_deviation * scaled_deviation <= scaled_variance * num_stddevs**2,
        day_count,
    )
    threshold = (
        total.cast("double") + F.sqrt(scaled_variance) * num_stddevs
    ) / day_count
    return prefix_sums.groupBy("product_id").agg(
        F.count("*").alias("sales_days"),
        (F.count("*") - F.max(inlier_count)).alias("spike_days"),
        F.max_by(ratio(total, day_count), inlier_count).alias("mean_units"),
        F.max_by(threshold, inlier_count).alias("alert_threshold"),
    )


def _with_day_number(df: DataFrame) -> DataFrame:
    return df.withColumn("day_number", F.unix_date("order_date"))


def _product_day_window(start: int, end: int) -> WindowSpec:
    """Return a per-product range window from ``start`` to ``end`` days relative to the current row, inclusive."""
    return (
        Window.partitionBy("product_id").orderBy("day_number").rangeBetween(start, end)
    )
