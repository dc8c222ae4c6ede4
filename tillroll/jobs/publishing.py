"""Publish the tables that dashboards read. An interrupted run leaves the previous versions in place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, IntegerType, LongType, StringType

from tillroll.operators.sketches import daily_buyer_sketches
from tillroll.operators.summaries import (
    CUBE_DIMENSIONS,
    VIEW_MEASURES,
    VIEW_NAMES,
    sales_cube,
    summary_views,
)
from tillroll.schema import MONEY, build_schema
from tillroll.sources.stores import PartitionedTable

_VIEWS = build_schema(
    view_name=StringType(),
    label=StringType(),
    order_count=LongType(),
    returned_count=LongType(),
    total_quantity=LongType(),
    revenue=MONEY,
)
_CUBE = build_schema(
    rolled_up=IntegerType(),
    **dict.fromkeys(CUBE_DIMENSIONS, StringType()),
    order_count=LongType(),
    total_quantity=LongType(),
    revenue=MONEY,
    returned_revenue=MONEY,
    profit=MONEY,
)
_BUYER_SKETCHES = build_schema(
    region=StringType(), order_date=DateType(), buyers=BinaryType()
)


class InconsistentViewsError(RuntimeError):
    """Raised when the batch views can't be published because their totals don't reconcile."""


def batch_views(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the published views. Each is a separate Parquet table, read with e.g. ``read(["product"])``."""
    return PartitionedTable(spark, path, _VIEWS)


def publish_views(orders: DataFrame, path: str) -> None:
    """Rebuild the product, category, month and overall views, and publish all four atomically."""
    views = batch_views(orders.sparkSession, path)
    views.replace(
        summary_views(orders), part=F.col("view_name"), check=check_views_agree
    )


def check_views_agree(views: DataFrame) -> None:
    """Raise :class:`InconsistentViewsError` unless all views have the same totals."""
    total_rows = views.groupBy("view_name").sum(*VIEW_MEASURES).collect()
    totals = dict.fromkeys(VIEW_NAMES, (0,) * len(VIEW_MEASURES))
    totals |= {
        name: tuple(value or 0 for value in values) for name, *values in total_rows
    }
    if len(set(totals.values())) > 1:
        raise InconsistentViewsError(
            f"the views' totals of {', '.join(VIEW_MEASURES)} differ: {totals}"
        )


def cube_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the published cube, partitioned by ``rolled_up`` since dashboards read one rollup level at a time."""
    return PartitionedTable(spark, path, _CUBE)


def publish_cube(orders: DataFrame, path: str) -> None:
    """Rebuild and publish the sales cube."""
    cube_table(orders.sparkSession, path).replace(
        sales_cube(orders), part=F.col("rolled_up")
    )


def buyer_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored distinct-buyer sketches for each region and day."""
    return spark.read.schema(_BUYER_SKETCHES).parquet(path)


def add_buyer_sketches(orders: DataFrame, path: str) -> None:
    """Append buyer sketches for the orders. Appending the same orders twice doesn't change the estimates."""
    daily_buyer_sketches(orders).write.mode("append").parquet(path)
