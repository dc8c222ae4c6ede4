"""Parse the raw sales feed for windowed jobs and archive its messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import floor_time, to_utc_wall_time
from tillroll.operators.lines import KEPT, PRODUCT_QUANTITY, LineRule, classify_lines
from tillroll.streaming.run import OutputTable, StreamRun

MESSAGES = OutputTable(
    "messages",
    "message_id bigint, received_at timestamp, line string, reason string, shelf string, date date, hour int",
)


def parse_feed_sales(
    feed: DataFrame, run: StreamRun, rule: LineRule = PRODUCT_QUANTITY
) -> DataFrame:
    """Parse the feed into the rule's key and measure, with received_at as the event-time column.

    Invalid lines are kept with a null key and measure: they add no sales but still advance the watermark.
    """
    return run.with_event_time(
        classify_lines(feed, rule).select("received_at", rule.key, rule.measure)
    )


def start_archive(feed: DataFrame, run: StreamRun) -> StreamingQuery:
    """Write every raw message exactly once to the ``shelf=archive`` or ``shelf=quarantine`` partition.

    Both are further partitioned by UTC date and hour. A single sink writes them, so they stay consistent.
    """
    received_at_utc = to_utc_wall_time("received_at")
    messages_df = classify_lines(
        feed.filter(F.col("line").isNotNull()), PRODUCT_QUANTITY
    ).select(
        *feed.columns,
        "reason",
        F.when(F.col("reason") == KEPT, "archive")
        .otherwise("quarantine")
        .alias("shelf"),
        received_at_utc.cast("date").alias("date"),
        F.hour(received_at_utc).alias("hour"),
    )
    return run.append(messages_df, MESSAGES, partition_by=["shelf", "date", "hour"])


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages that :func:`start_archive` wrote to ``folder``, by minute and reason."""
    minute_start = floor_time("received_at", 60).alias("minute_start")
    return (
        MESSAGES.read(spark, folder)
        .groupBy(minute_start, "reason")
        .agg(F.count("*").alias("row_count"))
    )
