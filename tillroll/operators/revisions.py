"""Precedence rules for upserting late-arriving order revisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import first_per_group


def revision_precedence() -> Column:
    """Return the sort key for order versions. The highest takes precedence; unrevised orders sort lowest."""
    return F.struct("revised_at", "revision_id")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each order, breaking ties by the highest revision ID."""
    return first_per_group(
        revisions, ["order_id"], [F.desc("revised_at"), F.desc("revision_id")]
    )


def with_default_revision_columns(orders: DataFrame) -> DataFrame:
    """Add the revision columns with defaults that mark each order as unrevised."""
    return orders.withColumns(
        {
            "revision_id": F.lit(None).cast("bigint"),
            "revised_at": F.lit(None).cast("timestamp"),
            "cancelled": F.lit(False),
        }
    )


def get_effective_revisions(
    revisions: DataFrame, current: DataFrame, replaced: Column
) -> DataFrame:
    """Return the latest revisions that supersede an order's ``current`` version or insert a new order.

    The ``replaced`` column holds the given expression evaluated on the superseded version, or null for a new
    order. Stale and duplicate revisions are filtered out, so revisions can arrive in any order.
    """
    current_versions = current.select(
        "order_id", revision_precedence().alias("standing"), replaced.alias("replaced")
    )
    return (
        get_latest_revisions(revisions)
        .join(current_versions, "order_id", "left")
        .filter(
            F.col("standing").isNull() | (revision_precedence() > F.col("standing"))
        )
        .drop("standing")
    )
