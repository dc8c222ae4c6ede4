"""Rankings, running totals and consecutive-row pairs that stay parallel regardless of group size.

A window over a whole table or a skewed group runs in a single task. These operators either limit the
rows to the top N before the shuffle, or range-partition them, process each partition independently
and handle the partition boundaries using one summary row per partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.workspace import checkpointed

SortOrder = Sequence[Column | str]


def descending_by(measure: str, tie_breaker: str) -> list[Column]:
    """Build a sort order: measure descending, then tie-breaker ascending, with nulls last in both."""
    return [F.desc_nulls_last(measure), F.asc_nulls_last(tie_breaker)]


def rank_small_table(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a 1-based ``position`` to a small table, such as one row per category or month. Runs in a single task."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))


def top_n(df: DataFrame, n: int, order_by: SortOrder) -> DataFrame:
    """Return the top ``n`` rows with a leading 1-based ``position``. Each task emits only its local top ``n``."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, by: Sequence[str], n: int, order_by: SortOrder
) -> DataFrame:
    """Return the top ``n`` rows of each group with their 1-based ``position``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``n`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def first_per_group(df: DataFrame, by: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, by, 1, order_by).drop("position")


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum ``running_<name>`` and the group total ``all_<name>`` for each measure."""
    partitioned = _with_range_partition_id(df, [*by, *order_by]).withColumn(
        "_piece", F.struct(*by, "_slice")
    )
    subtotals = partitioned.groupBy("_piece").agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )

    group_window = Window.partitionBy(*(F.col("_piece")[name] for name in by)).orderBy(
        "_piece._slice"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        "_piece",
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"running_{name}"
            )
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"all_{name}") for name in measures),
    )

    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}")
        + F.coalesce(F.sum(value).over(running_window), F.lit(0))
        for name, value in measures.items()
    }
    return (
        partitioned.join(offsets, "_piece")
        .withColumns(running_totals)
        .drop("_piece", "_slice")
    )


def with_positions(
    df: DataFrame, order_by: SortOrder, position_type: str = "int"
) -> DataFrame:
    """Add a global 1-based row number as ``position``."""
    numbered = with_running_totals(df, order_by, {"rows": F.lit(1)})
    return numbered.select(
        *df.columns, F.col("running_rows").cast(position_type).alias("position")
    )


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``value_count``, ``mean`` and one column for each named percentile, per group.

    Uses the nearest-rank method: the smallest observed value with at least that share of the group at or
    below it. Equal values are pre-aggregated before the shuffle. The values must not be null.
    """
    histogram = df.groupBy(*by, value_col).agg(F.count("*").alias("times"))
    cumulative = with_running_totals(
        histogram, [value_col], {"times": F.col("times")}, by
    )
    return cumulative.groupBy(*by).agg(
        F.sum("times").alias("value_count"),
        (
            F.sum(F.col(value_col).cast("double") * F.col("times")) / F.sum("times")
        ).alias("mean"),
        *(
            F.min(
                F.when(
                    F.col("running_times") * 100 >= F.col("all_times") * percent,
                    F.col(value_col),
                )
            ).alias(name)
            for name, percent in percentiles.items()
        ),
    )


def consecutive_value_pairs(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``earlier`` and ``later`` values of consecutive rows in each group. No column may be null."""
    partitioned = _with_range_partition_id(df, [*by, *order_by])
    window = Window.partitionBy(*by, "_slice").orderBy(*order_by)
    local_pairs = partitioned.select(
        F.lag(value_col).over(window).alias("earlier"), F.col(value_col).alias("later")
    )

    row_struct = F.struct(F.struct(*by).alias("_group"), *order_by, value_col)
    boundary_pairs = (
        partitioned.groupBy("_slice")
        .agg(F.min(row_struct).alias("first"), F.max(row_struct).alias("last"))
        .withColumn("before", F.lag("last").over(Window.orderBy("_slice")))
        .filter(F.col("before._group") == F.col("first._group"))
        .select(
            F.col("before")[value_col].alias("earlier"),
            F.col("first")[value_col].alias("later"),
        )
    )
    return local_pairs.filter(F.col("earlier").isNotNull()).unionByName(boundary_pairs)


def _with_range_partition_id(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition by the sort order and add the partition ID as ``_slice``.

    The range boundaries are sampled, so the result is checkpointed to keep them identical for every later use.
    """
    return checkpointed(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )
