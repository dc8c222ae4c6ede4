"""Aggregate raw sales files into a tab-separated batch view of totals per key."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillroll.filesystem import Folder
from tillroll.operators.lines import KEPT, MALFORMED, REASONS, LineRule, classify_lines
from tillroll.sources.files import read_sales_lines, write_totals
from tillroll.workspace import checkpointed

log = logging.getLogger(__name__)


def aggregate_files(
    spark: SparkSession, rule: LineRule, input_path: str, output_path: str
) -> dict[str, int]:
    """Sum the rule's measure per key, write the totals to a new folder, and return line counts by reason.

    The input is scanned once: a single aggregation counts the dropped lines and sums the valid ones.
    """
    if Folder(spark, output_path).exists():
        raise FileExistsError(f"the output folder {output_path} already exists")
    aggregates = checkpointed(
        classify_lines(read_sales_lines(spark, input_path), rule)
        .groupBy("reason", rule.key)
        .agg(F.sum(rule.measure).alias("total"), F.count("*").alias("lines"))
    )
    write_totals(
        aggregates.filter(F.col("reason") == KEPT).select(rule.key, "total"),
        output_path,
    )
    line_counts = dict.fromkeys(REASONS, 0) | dict(
        aggregates.groupBy("reason").sum("lines").collect()
    )
    level = logging.WARNING if line_counts[MALFORMED] else logging.INFO
    log.log(
        level,
        "%s: %d lines had a %s that doesn't parse",
        rule.job,
        line_counts[MALFORMED],
        rule.measure,
    )
    return line_counts
