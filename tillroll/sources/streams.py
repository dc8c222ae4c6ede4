"""Streaming sources for sales data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SOCKET_SCHEME = "socket://"

# By default, Spark ignores files more than a week older than the latest file it has seen.
_ALL_FILES_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": True}


def read_sales_stream(spark: SparkSession, source: str, **options: str) -> DataFrame:
    """Stream raw sales into a ``line`` column from ``socket://host:port`` or a folder of text files of any age.

    Sockets are not replayable, so only a file source lets a stopped job resume without data loss.
    """
    reader = spark.readStream.options(**options)
    if source.startswith(SOCKET_SCHEME):
        host, _, port = source.removeprefix(SOCKET_SCHEME).rpartition(":")
        if not host or not port.isdigit():
            raise ValueError(f"expected {SOCKET_SCHEME}host:port, not {source}")
        lines_df = reader.load(format="socket", host=host, port=port)
    else:
        lines_df = reader.options(**_ALL_FILES_OPTIONS).text(source)
    return lines_df.withColumnRenamed("value", "line")


def read_table_stream(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream Parquet files from a folder with the given schema, regardless of file age."""
    return (
        spark.readStream.schema(schema)
        .options(**_ALL_FILES_OPTIONS | options)
        .parquet(folder)
    )


def with_arrival_time(lines_df: DataFrame) -> DataFrame:
    """Add the processing time as ``received_at`` to lines that have no timestamp.

    Windows close only when the watermark advances, so a heartbeat row with a null line is added to
    every micro-batch. This keeps the query emitting results when there are no sales.
    """
    rate_df = lines_df.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    heartbeat_df = rate_df.select(F.lit(None).cast("string").alias("line"))
    return lines_df.unionByName(heartbeat_df, allowMissingColumns=True).withColumn(
        "received_at", F.current_timestamp()
    )
