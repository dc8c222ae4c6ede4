"""Key-based filtering, deduplication, joins and skew handling."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shuffle_partitions

# With a few fixed-width columns, this many rows make a hash table of some tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
# A partition is skewed if its row count exceeds this multiple of the mean.
_CROWDED_FACTOR = 1.5

Prefilter = Callable[[DataFrame], DataFrame]


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return rows.filter(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def distinct_orders(
    orders: DataFrame, *columns: str, by_sorting: bool = False
) -> DataFrame:
    """Deduplicate orders, returning order_id and the given columns.

    Repeated loads produce exact duplicates, so only the required columns have to be shuffled. ``by_sorting``
    uses less memory when the orders are already partitioned by some of the columns.
    """
    if by_sorting:
        return sort_aggregate(orders, *columns, "order_id").select("order_id", *columns)
    return orders.select("order_id", *columns).distinct()


def sort_aggregate(rows: DataFrame, *keys: str, **totals: Column) -> DataFrame:
    """Return the keys and named aggregates of each group, for small groups that are already co-located.

    On such input, every ``groupBy`` builds two hash tables in the same task. This uses a single sort instead,
    which later operations on the leading keys can reuse.
    """
    window = Window.partitionBy(*keys)
    row_number = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    agg_cols = [agg_expr.over(window).alias(name) for name, agg_expr in totals.items()]
    return (
        rows.select(*keys, *agg_cols, row_number.alias("_number"))
        .filter("_number = 1")
        .drop("_number")
    )


def split_skewed_keys(orders: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Repartition orders for deduplication, splitting off skewed keys so that no task is overloaded.

    The first DataFrame is partitioned by the keys. The second holds the keys that would land in a skewed
    partition, such as during a flash sale, and is also partitioned by order_id.
    """
    is_skewed = in_skewed_partition(orders, *keys)
    skewed_orders = orders.filter(is_skewed)
    # No partition key can spread a heavily duplicated order, so deduplicate those rows first.
    is_still_skewed = in_skewed_partition(skewed_orders, *keys, "order_id")
    skewed_orders = skewed_orders.filter(~is_still_skewed).unionByName(
        skewed_orders.filter(is_still_skewed).distinct()
    )
    # Set the partition count explicitly: rows with the same key compress so well that Spark would over-coalesce.
    repartitioned = skewed_orders.repartition(
        shuffle_partitions(orders.sparkSession), *keys, "order_id"
    )
    return orders.filter(~is_skewed).repartition(*keys), repartitioned


def in_skewed_partition(rows: DataFrame, *keys: str) -> Column:
    """Return a predicate matching the rows that a shuffle by the keys would put in a skewed partition.

    This costs one pass that counts per partition, not per key, so only those counts are shuffled and collected.
    If no partition is skewed, the predicate is constant and Spark prunes the branch it guards from the plan.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    partition_id = F.pmod(F.hash(*keys), F.lit(num_partitions))
    partition_sizes = dict(rows.groupBy(partition_id).count().collect())
    skew_threshold = _CROWDED_FACTOR * sum(partition_sizes.values()) / num_partitions
    return partition_id.isin(
        [index for index, size in partition_sizes.items() if size > skew_threshold]
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe key equality. Supports inner, left, semi and anti joins."""
    right_aliases = {name: f"_other_{name}" for name in on}
    join_condition = [F.col(name).eqNullSafe(F.col(right_aliases[name])) for name in on]
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count the rows and add a broadcast hint if they are within the limit. Assumes a few fixed-width columns."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter a large table before joining it to a small one, so that most of it is never shuffled.

    All rows whose key occurs in ``keys_df`` are kept, but false positives are possible. Only 8-byte key hashes
    are broadcast, so their count bounds the broadcast size. With too many, the table is returned unfiltered.
    """
    return build_key_prefilter(keys_df, on)(table)


def build_key_prefilter(keys_df: DataFrame, on: Sequence[str]) -> Prefilter:
    """Build a reusable :func:`prefilter_by_keys` function to apply to several tables."""
    if keys_df.count() > MAX_BROADCAST_ROWS:
        return lambda table: table
    key_hashes = F.broadcast(keys_df.select(F.xxhash64(*on).alias("_key_hash")))
    return lambda table: table.join(
        key_hashes, F.xxhash64(*on) == F.col("_key_hash"), "left_semi"
    )
