"""Readers for the shop's Parquet tables. Each is a file or folder named ``<table>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema


def shop_orders(spark: SparkSession, directory: str) -> DataFrame:
    """Read the order history, typed but not cleaned. Rows with the same order_id are duplicates."""
    return spark.read.schema(schema.ORDERS).parquet(f"{directory}/shop_orders.parquet")


def export_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read the raw lines of the sales exports, each with its file name and line number."""
    return spark.read.schema(schema.EXPORT_LINES).parquet(
        f"{directory}/export_lines.parquet"
    )


def feed_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read the recorded live feed: raw sales lines with their arrival time."""
    return spark.read.schema(schema.FEED_LINES).parquet(
        f"{directory}/feed_lines.parquet"
    )


def checkout_events(spark: SparkSession, directory: str) -> DataFrame:
    """Read recorded checkout events, delivered at least once, with their event time and arrival time."""
    return spark.read.schema(schema.CHECKOUT_EVENTS).parquet(
        f"{directory}/checkout_events.parquet"
    )


def order_revisions(spark: SparkSession, directory: str) -> DataFrame:
    """Read late-arriving corrections and cancellations. Each revision contains the full order record."""
    return spark.read.schema(schema.ORDER_REVISIONS).parquet(
        f"{directory}/order_revisions.parquet"
    )
