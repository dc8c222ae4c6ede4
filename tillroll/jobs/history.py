"""Store the order history, partitioned by month, and merge late-arriving revisions into it."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, month_start
from tillroll.functions.measures import sum_money
from tillroll.operators.keys import prefilter_by_keys
from tillroll.operators.revisions import (
    with_default_revision_columns,
    get_effective_revisions,
)
from tillroll.schema import ORDER_COLUMNS, ORDER_REVISIONS
from tillroll.sources.stores import PartitionedTable, Version
from tillroll.workspace import stored

_UNDATED_PARTITION = "undated"
_CANCELLED_PARTITION = "cancelled"


class OrderHistory:
    """A table with one row per order, at its current revision.

    Cancellations are kept as tombstones in a separate partition, so that an older revision arriving
    out of order can't restore a cancelled order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, ORDER_REVISIONS)

    def create(self, orders: DataFrame) -> None:
        """Create the history from the deduplicated orders. Fail if it already exists, as it may contain revisions."""
        if self.table.version().number:
            raise FileExistsError(f"{self.table.path} already holds an order history")
        self.table.replace(
            with_default_revision_columns(deduplicate_and_partition_by_date(orders)),
            _partition_value(),
            arranged=True,
        )

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Return non-cancelled orders with their ``revision_id``, optionally limited to ``months`` (yyyy-MM)."""
        return (
            self.table.read(months)
            .filter(~F.col("cancelled"))
            .select(*ORDER_COLUMNS, "revision_id")
        )

    def merge(self, revisions: DataFrame) -> DataFrame:
        """Apply a batch of revisions as upserts and deletes.

        Only the affected partitions are rewritten, and they are committed atomically.
        Returns each affected month's order count and revenue before and after, or no rows for a replayed batch.
        """
        base_version = self.table.version()
        if not base_version.number:
            raise FileNotFoundError(f"{self.table.path} holds no order history")
        current_orders = prefilter_by_keys(
            self.table.read(version=base_version), revisions, ["order_id"]
        )
        changes = stored(
            get_effective_revisions(
                revisions, current_orders, replaced=_partition_value()
            ),
            "revisions",
        )
        # Safe to collect: the partition count is bounded by the number of calendar months.
        new_partitions, old_partitions = changes.agg(
            F.collect_set(_partition_value()), F.collect_set("replaced")
        ).first()
        affected_partitions = {*new_partitions, *old_partitions}
        if affected_partitions:
            unchanged_orders = self.table.read(affected_partitions, base_version).join(
                changes, "order_id", "left_anti"
            )
            self.table.replace(
                unchanged_orders.unionByName(changes.drop("replaced")),
                _partition_value(),
                only=affected_partitions,
                base=base_version,
            )
        return self._restatement(
            affected_partitions - {_CANCELLED_PARTITION}, base_version
        )

    def _restatement(self, months: Collection[str], base_version: Version) -> DataFrame:
        old_orders = self.table.read(months, base_version).withColumn(
            "is_old", F.lit(True)
        )
        new_orders = self.table.read(months).withColumn("is_old", F.lit(False))
        is_old = F.col("is_old")
        amount = F.col("total_amount")
        return (
            old_orders.unionByName(new_orders)
            .groupBy(month_start().alias("month"))
            .agg(
                F.count_if(is_old).alias("orders_before"),
                F.count_if(~is_old).alias("orders_after"),
                sum_money(F.when(is_old, amount)).alias("revenue_before"),
                sum_money(F.when(~is_old, amount)).alias("revenue_after"),
            )
            .withColumn("month", month_label("month"))
        )


def deduplicate_and_partition_by_date(orders: DataFrame) -> DataFrame:
    """Deduplicate and range-partition orders by date in one shuffle. Including ``order_id`` splits skewed dates."""
    return orders.repartitionByRange("order_date", "order_id").distinct()


def _partition_value() -> Column:
    return F.when(F.col("cancelled"), _CANCELLED_PARTITION).otherwise(
        F.coalesce(month_label(), F.lit(_UNDATED_PARTITION))
    )
