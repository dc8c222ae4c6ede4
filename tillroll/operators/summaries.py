"""Multi-level order aggregations from a single scan: batch views, the trend report and the sales cube."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, month_start
from tillroll.functions.measures import is_returned, sum_money, sum_units
from tillroll.operators.ordering import descending_by, rank_small_table, top_n
from tillroll.schema import MONEY
from tillroll.workspace import checkpointed

VIEW_NAMES = ("product", "category", "month", "all")
VIEW_MEASURES = ("order_count", "returned_count", "total_quantity", "revenue")
# Trend report sections and the columns each one populates.
REPORT_SECTIONS = {
    "transactions": ("order_count",),
    "top_products": ("label", "total_quantity"),
    "category_revenue": ("label", "revenue"),
    "busiest_months": ("label", "order_count", "revenue"),
}
CUBE_DIMENSIONS = ("month", "category", "region", "payment_method")


def summary_views(orders: DataFrame) -> DataFrame:
    """Aggregate orders, returns, units and revenue by view_name and label. The ``all`` view always has a row."""
    keys = {"product": "product_id", "category": "category", "month": "month"}
    view_name = F.coalesce(
        *(F.when(F.grouping(key) == 0, name) for name, key in keys.items()),
        F.lit("all"),
    )
    # An all-null placeholder ensures `all` has a row even for empty input, without affecting the aggregates.
    placeholder_row = orders.sparkSession.range(1, numPartitions=1).select()
    return (
        orders.withColumns({"month": month_start(), "is_order": F.lit(True)})
        .unionByName(placeholder_row, allowMissingColumns=True)
        .groupingSets([*([key] for key in keys.values()), []], *keys.values())
        .agg(
            view_name.alias("view_name"),
            F.count("is_order").alias("order_count"),
            F.count_if(is_returned()).alias("returned_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("total_amount").cast(MONEY).alias("revenue"),
        )
        .filter((F.col("order_count") > 0) | (F.col("view_name") == "all"))
        .select(
            "view_name",
            F.coalesce("product_id", "category", month_label("month")).alias("label"),
            *VIEW_MEASURES,
        )
    )


def trend_report(
    sales: DataFrame, num_products: int = 10, num_months: int = 12
) -> DataFrame:
    """Build a report with four ranked sections: transactions, top_products, category_revenue and busiest_months."""
    views = checkpointed(summary_views(sales))

    def get_view(name: str) -> DataFrame:
        return views.filter(F.col("view_name") == name)

    ranked_views = {
        "transactions": get_view("all").withColumn("position", F.lit(1)),
        "top_products": top_n(
            get_view("product"), num_products, descending_by("total_quantity", "label")
        ),
        "category_revenue": rank_small_table(
            get_view("category"), descending_by("revenue", "label")
        ),
        "busiest_months": top_n(
            get_view("month"), num_months, descending_by("order_count", "label")
        ),
    }
    sections = [
        ranked_views[name].select(F.lit(name).alias("section"), "position", *columns)
        for name, columns in REPORT_SECTIONS.items()
    ]
    report = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sections
    )
    return report.select(
        "section", "position", "label", "order_count", "total_quantity", "revenue"
    )


def sales_cube(orders: DataFrame) -> DataFrame:
    """Aggregate measures for all 16 grouping sets of month, category, region and payment method.

    ``rolled_up`` is a bitmask of the omitted dimensions: 8, 4, 2 and 1, respectively. Orders are
    pre-aggregated at the finest grain, so only the aggregated rows are expanded 16 times.
    """
    pre_aggregated = orders.groupBy(
        month_start().alias("month"), *CUBE_DIMENSIONS[1:]
    ).agg(
        F.count("*").alias("order_count"),
        sum_units().alias("total_quantity"),
        sum_money().alias("revenue"),
        sum_money(F.when(is_returned(), F.col("total_amount"))).alias(
            "returned_revenue"
        ),
        sum_money("profit_margin").alias("profit"),
    )
    measures = {name: sum_units(name) for name in ("order_count", "total_quantity")}
    measures |= {
        name: sum_money(name) for name in ("revenue", "returned_revenue", "profit")
    }
    return (
        pre_aggregated.withColumn("month", month_label("month"))
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(expr.alias(name) for name, expr in measures.items()),
        )
        .select("rolled_up", *CUBE_DIMENSIONS, *measures)
    )
