"""Deterministic random values that depend only on the seed, the row number and a salt.

``rand(seed)`` depends on the partitioning, whereas hashing the row number produces the same dataset on any
cluster and after any task retry.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowRandomGenerator:
    """Random value generator keyed on the row number ``row``. Different salts give independent values."""

    row: Column
    seed: int

    def integer(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Sample an integer uniformly between ``low`` and ``high``, inclusive."""
        row_hash = F.xxhash64(F.lit(f"{self.seed}/{salt}"), self.row)
        return F.pmod(row_hash, F.lit(high - low + 1)) + low

    def amount(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Sample an amount with two decimal places uniformly between ``low`` and ``high``, inclusive."""
        return self.integer(salt, low * 100, high * 100).cast(
            "decimal(12,0)"
        ) * Decimal("0.01")

    def choice(self, salt: str, values: Sequence) -> Column:
        """Sample one of ``values`` uniformly."""
        return F.get(
            F.lit(list(values)), self.integer(salt, 0, len(values) - 1).cast("int")
        )

    def weighted(self, salt: str, weights: Mapping[object, int]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its integer weight."""
        sample = self.integer(salt, 1, sum(weights.values()))
        choice_expr = F.lit(None)
        cumulative_weight = sum(weights.values())
        for value, weight in reversed(weights.items()):
            choice_expr = F.when(sample <= cumulative_weight, F.lit(value)).otherwise(
                choice_expr
            )
            cumulative_weight -= weight
        return choice_expr
