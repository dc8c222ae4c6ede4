"""End-of-day merge of new orders from the streaming layer into the history table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillroll.functions.dates import month_label
from tillroll.jobs.history import deduplicate_and_partition_by_date
from tillroll.operators.ordering import first_per_group
from tillroll.operators.records import VALID, validate_records
from tillroll.schema import FEED_LINES, ORDER_TYPES, build_schema
from tillroll.sources.stores import PartitionedTable
from tillroll.workspace import ScratchSpace

_REQUIRED_COLUMNS = ("order_id", "product_id", "quantity")
_LIVE_SCHEMA = build_schema(
    **ORDER_TYPES, message_id=LongType(), received_at=TimestampType()
)
_QUARANTINE_SCHEMA = StructType([*FEED_LINES, StructField("reason", StringType())])
_MERGED = "absorbed"


class LayeredOrderStore:
    """Three tables in one folder: ``history``, ``live`` for unmerged orders and ``quarantine`` for invalid lines."""

    def __init__(self, spark: SparkSession, folder: str):
        self.history = PartitionedTable(spark, f"{folder}/history", _LIVE_SCHEMA)
        self.live = PartitionedTable(spark, f"{folder}/live", _LIVE_SCHEMA)
        self.quarantine = PartitionedTable(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA
        )

    def create(self, orders: DataFrame) -> None:
        """Create the history table from the deduplicated orders, partitioned by month."""
        if self.history.version().number:
            raise FileExistsError(f"{self.history.path} already holds an order history")
        month = F.coalesce(month_label(), F.lit("undated"))
        self.history.replace(
            deduplicate_and_partition_by_date(orders).to(_LIVE_SCHEMA),
            month,
            arranged=True,
        )

    def receive(self, feed: DataFrame) -> None:
        """Ingest messages into the live table idempotently, keeping the earliest valid record for each order."""
        with ScratchSpace() as scratch:
            records = scratch.store(
                validate_records(feed, _REQUIRED_COLUMNS, from_files=False),
                "feed-records",
            )
            invalid_records = (
                records.filter(F.col("outcome") != VALID)
                .withColumnRenamed("outcome", "reason")
                .to(_QUARANTINE_SCHEMA)
            )
            self.quarantine.replace(
                self.quarantine.read().union(invalid_records).distinct(),
                F.col("reason"),
            )
            valid_records = self.live.read().union(
                records.filter(F.col("outcome") == VALID).to(_LIVE_SCHEMA)
            )
            earliest_records = first_per_group(
                valid_records, ["order_id"], ["received_at", "message_id"]
            )
            self.live.replace(
                earliest_records.join(self.history.read(), "order_id", "left_anti"),
                F.lit("live"),
            )

    def close(self, cutoff_time: datetime) -> None:
        """Move live orders received before ``cutoff_time`` into a new partition of the history table.

        The history is written first and already merged orders are skipped, so it is safe to retry a partial run.
        """
        orders_to_merge = self._unabsorbed().filter(F.col("received_at") < cutoff_time)
        partition = f"{_MERGED}-{self.history.version().number}"
        self.history.replace(orders_to_merge, F.lit(partition), only={partition})
        self.live.replace(self._unabsorbed(), F.lit("live"))

    def read(self) -> DataFrame:
        """Return each order once, even during :meth:`close`, with its ``status``: history, absorbed or live."""
        status = F.when(F.col("received_at").isNull(), "history").otherwise(_MERGED)
        live_orders = self._unabsorbed().withColumn("status", F.lit("live"))
        return self.history.read().withColumn("status", status).unionByName(live_orders)

    def _unabsorbed(self) -> DataFrame:
        merged_partitions = [
            partition
            for partition in self.history.version().parts
            if partition.startswith(_MERGED)
        ]
        return self.live.read().join(
            self.history.read(merged_partitions), "order_id", "left_anti"
        )
