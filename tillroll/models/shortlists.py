"""Aggregate and rank each customer's product affinities within a task, emitting only the top candidates."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CANDIDATE_SCHEMA = "customer_id string, owns bigint, position int, rank bigint, share double, pull double, close boolean"
# A product's affinity to itself. No other affinity can offset it, so purchased products are never recommended.
PURCHASED_SENTINEL = float("-inf")

# Widens a score's upper bound to cover float32 rounding error.
_ROUNDING_MARGIN = 1 + 1e-6


@dataclass(frozen=True)
class Shortlist:
    """Select each customer's top ``n`` candidates, plus any in the top ``depth`` that unread affinities could promote.

    Candidates are the products with an affinity and at least the ``depth`` most popular unpurchased products.
    ``last_ranks`` holds the ascending, inclusive upper bounds of the popularity rank buckets, and ``shares`` holds
    the popularity share of a product in each bucket.
    """

    n: int
    depth: int
    taste: float
    last_ranks: np.ndarray
    shares: np.ndarray

    def contenders(
        self, purchases: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield ranked candidates from purchases sorted by customer.

        A candidate is flagged ``close`` if unread affinities could change its position.

        Each input row represents ``owns`` purchases. ``pulls`` holds their affinities to the products in ``ranks``,
        and ``unread`` is an upper bound on what their remaining affinities add to any one product. A customer who
        spans batches is carried over as one aggregated row, so even a reseller needs only one sum per product.
        """
        carryover = None
        for batch in filter(len, purchases):
            customers = _sum_affinities(
                batch if carryover is None else pa.concat_batches([carryover, batch])
            )
            carryover = customers[-1:]
            yield self._ranked(customers[:-1])
        if carryover is not None:
            yield self._ranked(carryover)

    def _ranked(self, customers: pa.RecordBatch) -> pa.RecordBatch:
        purchase_counts = customers["owns"].to_numpy()
        unread_bound = customers["unread"].to_numpy() * self.taste
        row_idx, rank, affinity = self._candidates(customers)
        share = self._share(rank)
        affinity = affinity / (purchase_counts + 1)[row_idx]
        score = (share + affinity * self.taste).astype(np.float32)
        upper_bound = (
            score + (unread_bound / (purchase_counts + 1))[row_idx]
        ) * _ROUNDING_MARGIN

        # At least n unpurchased products reach this score on popularity alone, so prune below it before sorting.
        selected = np.flatnonzero(
            upper_bound >= self._share(purchase_counts + self.n)[row_idx]
        )
        # Positive floats sort like their bit patterns, and a stable sort keeps tied scores in rank order.
        selected = selected[
            np.argsort(
                (row_idx[selected] << 32) - score[selected].view(np.int32),
                kind="stable",
            )
        ]
        group_start = np.searchsorted(row_idx[selected], np.arange(len(customers)))[
            row_idx[selected]
        ]
        position = np.arange(len(selected)) - group_start + 1
        cutoff = score[selected[group_start + np.minimum(position, self.n) - 1]]
        can_qualify = (
            (position <= self.depth)
            & (unread_bound[row_idx[selected]] > 0)
            & (upper_bound[selected] >= cutoff)
        )
        is_shortlisted = (position <= self.n) | can_qualify
        selected = selected[is_shortlisted]
        position = position[is_shortlisted]

        row_idx = row_idx[selected]
        can_move_up = (
            (position > 1)
            & (unread_bound[row_idx] > 0)
            & (upper_bound[selected] >= np.roll(score[selected], 1))
        )
        return pa.record_batch(
            {
                "customer_id": customers["customer_id"].take(row_idx),
                "owns": purchase_counts[row_idx],
                "position": position.astype(np.int32),
                "rank": rank[selected],
                "share": share[selected],
                "pull": affinity[selected],
                "close": can_move_up | np.roll(can_move_up, -1),
            }
        )

    def _candidates(
        self, customers: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, rank and affinity of every candidate and purchase, in rank order for each row."""
        row_idx, rank, affinity = _flatten_affinities(customers)
        # Each purchase may exclude one of the most popular products, so include one extra per purchase.
        popular_counts = np.minimum(
            customers["owns"].to_numpy() + self.depth, self.last_ranks[-1]
        )
        offsets = np.cumsum(popular_counts) - popular_counts
        top_row_idx = np.repeat(np.arange(len(customers)), popular_counts)
        top_rank = np.arange(len(top_row_idx)) - offsets[top_row_idx] + 1
        top_affinity = np.zeros(len(top_row_idx))
        is_tail = rank > popular_counts[row_idx]
        top_affinity[offsets[row_idx[~is_tail]] + rank[~is_tail] - 1] = affinity[
            ~is_tail
        ]
        return (
            np.r_[top_row_idx, row_idx[is_tail]],
            np.r_[top_rank, rank[is_tail]],
            np.r_[top_affinity, affinity[is_tail]],
        )

    def _share(self, rank: np.ndarray) -> np.ndarray:
        return np.r_[self.shares, 0.0][np.searchsorted(self.last_ranks, rank)]


def _sum_affinities(purchases: pa.RecordBatch) -> pa.RecordBatch:
    """Aggregate purchases to one row per customer, with affinities summed per product and sorted by rank."""
    customer_ids = purchases["customer_id"]
    is_group_start = np.r_[
        True,
        pc.not_equal(customer_ids[1:], customer_ids[:-1]).to_numpy(
            zero_copy_only=False
        ),
    ]
    group_starts = np.flatnonzero(is_group_start)
    row_idx, rank, affinity = _flatten_affinities(purchases)
    stride = rank.max() + 1
    keys, key_idx = np.unique(
        (np.cumsum(is_group_start) - 1)[row_idx] * stride + rank, return_inverse=True
    )
    offsets = np.searchsorted(keys, np.arange(len(group_starts) + 1) * stride).astype(
        np.int32
    )
    columns = {
        "customer_id": customer_ids.take(group_starts),
        "ranks": pa.ListArray.from_arrays(offsets, keys % stride),
        "pulls": pa.ListArray.from_arrays(offsets, np.bincount(key_idx, affinity)),
        **{
            name: np.add.reduceat(purchases[name].to_numpy(), group_starts)
            for name in ("owns", "unread")
        },
    }
    return (
        pa.record_batch(columns).select(purchases.schema.names).cast(purchases.schema)
    )


def _flatten_affinities(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_idx = np.repeat(
        np.arange(len(batch)), batch["ranks"].value_lengths().to_numpy()
    )
    return (
        row_idx,
        batch["ranks"].flatten().to_numpy(),
        batch["pulls"].flatten().to_numpy(),
    )
