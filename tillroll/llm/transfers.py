"""Plan minimum-cost block transfers that rebalance shards to new capacities.

The flow problem is solved on per-shard byte totals, then rounded to whole blocks using their sizes.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np

# Per-byte cost of moving data from a source shard to a target shard. Must be a positive integer.
MoveCost = Callable[[int, int], int]

# Split a bucket across shards only if the target's deficit exceeds this fraction of its capacity.
_GAP_TOLERANCE = 0.01


class Block(NamedTuple):
    """The unit of transfer: one piece of a text hash bucket, with its current shard."""

    shard: int
    bucket: int
    piece: int
    size: int


def plan_transfers(
    blocks: Sequence[Block], weights: Sequence[float], cost: MoveCost | None = None
) -> dict[Block, int]:
    """Map each block that must move to its target shard, with shard capacities proportional to ``weights``.

    Shards with a zero or missing weight are drained. Leaving a block in place is free. Without ``cost``, all moves
    cost the same, which minimizes bytes moved. A shard's last blocks move first, as they span few files.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError("weights can't be negative, and one must be positive")
    by_shard = defaultdict(list)
    for block in sorted(blocks, reverse=True):
        by_shard[block.shard].append(block)
    sizes = [_size(shard_blocks) for shard_blocks in by_shard.values()]
    capacities = _allocate_proportionally(sum(sizes), weights)
    costs = [
        [
            0 if src == dst else cost(src, dst) if cost else 1
            for dst in range(len(weights))
        ]
        for src in by_shard
    ]
    flow = min_cost_flow(sizes, capacities, costs)

    # Any deficit left by rounding to whole blocks carries over to the next transfer to the same shard.
    moves = {}
    deficits = np.zeros(len(weights), np.int64)

    def assign_blocks(batch: list[Block], target: int) -> None:
        moves.update(dict.fromkeys(batch, int(target)))
        deficits[target] -= _size(batch)

    for (shard, shard_blocks), outflows in zip(by_shard.items(), flow):
        for target in (
            target for target in np.flatnonzero(outflows) if target != shard
        ):
            deficits[target] += outflows[target]
            for _, pieces in groupby(
                [block for block in shard_blocks if block not in moves],
                lambda block: block.bucket,
            ):
                if _size(bucket := list(pieces)) <= deficits[target]:
                    assign_blocks(bucket, target)
            for block in shard_blocks:
                if block not in moves and deficits[target] > max(
                    block.size / 2, _GAP_TOLERANCE * capacities[target]
                ):
                    assign_blocks([block], target)
        if shard >= len(weights) or not weights[shard]:
            for block in [block for block in shard_blocks if block not in moves]:
                assign_blocks(
                    [block], max(np.flatnonzero(weights), key=deficits.__getitem__)
                )
    return moves


def min_cost_flow(
    supplies: Sequence[int], capacities: Sequence[int], costs: Sequence[Sequence[int]]
) -> np.ndarray:
    """Compute the minimum-cost flow from each source to each sink using successive shortest paths."""
    supply = np.array(supplies, np.int64)
    capacity = np.array(capacities, np.int64)
    if supply.sum() > capacity.sum():
        raise ValueError("the capacities don't hold the supplies")
    cost = np.array(costs, float).reshape(len(supply), len(capacity))
    flow = np.zeros(cost.shape, np.int64)
    while supply.any():
        sources, sinks = _find_shortest_path(supply > 0, capacity > 0, cost, flow > 0)
        bottleneck = min(
            capacity[sinks[0]], supply[sources[-1]], *flow[sources[:-1], sinks[1:]]
        )
        flow[sources, sinks] += bottleneck
        flow[sources[:-1], sinks[1:]] -= bottleneck
        supply[sources[-1]] -= bottleneck
        capacity[sinks[0]] -= bottleneck
    return flow


def _find_shortest_path(
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
    cost: np.ndarray,
    has_flow: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Bellman-Ford on the residual graph and return the augmenting path's sources and sinks in reverse order."""
    source_dist = np.where(has_supply, 0.0, np.inf)
    sink_dist = np.full(len(has_capacity), np.inf)
    prev_sink = np.full(len(has_supply), -1)
    prev_source = np.full(len(has_capacity), -1)
    while True:
        forward = source_dist[:, None] + cost
        improved = forward.min(axis=0) < sink_dist
        if not improved.any():
            break
        prev_source[improved], sink_dist[improved] = (
            forward.argmin(axis=0)[improved],
            forward.min(axis=0)[improved],
        )
        backward = np.where(has_flow, sink_dist - cost, np.inf)
        improved = backward.min(axis=1) < source_dist
        prev_sink[improved], source_dist[improved] = (
            backward.argmin(axis=1)[improved],
            backward.min(axis=1)[improved],
        )

    sources = []
    sinks = [np.where(has_capacity, sink_dist, np.inf).argmin()]
    while sinks[-1] >= 0:
        sources.append(prev_source[sinks[-1]])
        sinks.append(prev_sink[sources[-1]])
    return np.array(sources), np.array(sinks[:-1])


def _allocate_proportionally(total: int, weights: Sequence[float]) -> list[int]:
    """Return integer allocations proportional to ``weights`` that sum exactly to ``total``."""
    boundaries = list(accumulate(map(Fraction, weights), initial=0))
    return np.diff(
        [total * boundary // boundaries[-1] for boundary in boundaries]
    ).tolist()


def _size(blocks: Sequence[Block]) -> int:
    return sum(block.size for block in blocks)
