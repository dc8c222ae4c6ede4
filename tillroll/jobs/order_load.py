"""Load raw sales files into a typed orders table and quarantine invalid records."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll.functions.dates import month_label
from tillroll.operators.ordering import first_per_group
from tillroll.operators.records import SKIPPED, VALID, validate_records
from tillroll.schema import EXPORT_LINES, ORDER_TYPES, build_schema
from tillroll.sources.stores import PartitionedTable
from tillroll.workspace import scratch_path, stored

log = logging.getLogger(__name__)

_LOADED_SCHEMA = build_schema(**ORDER_TYPES, line_id=LongType(), month=StringType())
_QUARANTINE_SCHEMA = StructType([*EXPORT_LINES, StructField("reason", StringType())])


@dataclass(frozen=True)
class LoadReport:
    """Line counts by load outcome. The four counts sum to the number of input lines."""

    skipped: int
    quarantined: int
    superseded: int
    loaded: int


def get_orders_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the orders table written by :func:`load_orders`, partitioned by month."""
    return PartitionedTable(spark, f"{folder}/orders", _LOADED_SCHEMA)


def quarantine(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table of invalid lines with their file, line number and reason, partitioned by reason."""
    return PartitionedTable(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)


def load_orders(numbered_lines: DataFrame, folder: str) -> LoadReport:
    """Parse the lines and overwrite the orders and quarantine tables in ``folder``.

    Orders are deduplicated by keeping the last valid line in file order, so corrected files can be resent.
    Files are ordered by name, with ``file_path`` as a tiebreaker if that column is present.
    """
    spark = numbered_lines.sparkSession
    outcome = F.col("outcome")
    is_valid = outcome == VALID
    # Parsing is expensive, so materialize the result. Raw text is only needed for quarantined records.
    records = validate_records(numbered_lines).withColumn(
        "line", F.when(~is_valid, F.col("line"))
    )
    records = stored(records, "records")

    invalid_records = records.filter(~outcome.isin(VALID, SKIPPED)).withColumnRenamed(
        "outcome", "reason"
    )
    quarantine(spark, folder).replace(invalid_records, part=F.col("reason"))
    sort_order = [
        F.desc(name)
        for name in ("file_name", "file_path", "line_no", "line_id")
        if name in records.columns
    ]
    latest_records = first_per_group(records.filter(is_valid), ["order_id"], sort_order)
    get_orders_table(spark, folder).replace(
        latest_records.withColumn("month", month_label()), part=F.col("month")
    )

    line_count, skipped_count, valid_count = records.agg(
        F.count("*"), F.count_if(outcome == SKIPPED), F.count_if(is_valid)
    ).first()
    loaded_count = get_orders_table(spark, folder).read().count()
    report = LoadReport(
        skipped_count,
        quarantined=line_count - skipped_count - valid_count,
        superseded=valid_count - loaded_count,
        loaded=loaded_count,
    )
    log.info("%s: %s", folder, report)
    return report


def dry_run_load(numbered_lines: DataFrame) -> DataFrame:
    """Load the lines into a scratch folder and return the main columns of the resulting orders table."""
    spark = numbered_lines.sparkSession
    folder = scratch_path(spark, "order-load")
    load_orders(numbered_lines, folder)
    output_columns = (
        "order_id",
        "line_id",
        "month",
        "order_date",
        "product_id",
        "category",
        "quantity",
        "total_amount",
    )
    return get_orders_table(spark, folder).read().select(*output_columns)
