"""Test min-cost flow against brute force, and resharding against the input rows."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tests.llm.building import (
    documents,
    has_clashing_columns,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.sharding import ShardedCorpus
from tillroll.llm.transfers import Block, min_cost_flow, plan_transfers


def size_of(text):
    return len((text or "").encode()) + 1


def shard_sizes(rows, size_fn=lambda row: size_of(row.text)):
    """Return each shard's size in bytes, after asserting that its slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return {
        shard: sum(map(size_fn, shard_rows)) for shard, shard_rows in shards.items()
    }


def test_min_cost_flow_matches_brute_force():
    rng = random.Random(2)
    for _ in range(60):
        sources, sinks = rng.choices(range(4), k=5), rng.choices(range(4), k=6)
        costs = [rng.choices(range(10), k=4) for _ in range(4)]
        supplies, capacities = (
            [units.count(n) for n in range(4)] for units in (sources, sinks)
        )
        flow = min_cost_flow(supplies, capacities, costs)
        assert (
            flow.min() >= 0
            and flow.sum(axis=1).tolist() == supplies
            and (flow.sum(axis=0) <= capacities).all()
        )
        min_cost = min(
            sum(costs[src][dst] for src, dst in zip(sources, order))
            for order in permutations(sinks)
        )
        assert (flow * costs).sum() == min_cost


def test_transfer_plan_uses_lowest_cost_routes():
    blocks = [Block(shard, 10 * shard + n, 0, 1) for shard in (0, 1) for n in range(10)]
    transfers = plan_transfers(
        blocks, [1] * 4, cost=lambda src, dst: 1 if src + dst == 3 else 9
    )
    assert Counter((block.shard, target) for block, target in transfers.items()) == {
        (0, 3): 5,
        (1, 2): 5,
    }


def test_resharding_moves_only_surplus_and_reuses_unaffected_files(spark, tmp_path):
    rows = [(n, generate_text(n, 5 + n % 30)) for n in range(3000)]
    total_bytes = sum(size_of(text) for _, text in rows)
    corpus = ShardedCorpus(spark, str(tmp_path))
    corpus.create(documents(spark, rows), shards=3)
    for weights in ([1, 1, 1, 1], [3, 0, 1]):
        before, folders_before = corpus.read().collect(), set(corpus.folders())
        moved_bytes = corpus.reshard(weights)
        after = corpus.read().collect()
        target_sizes = {
            shard: total_bytes * weight / sum(weights)
            for shard, weight in enumerate(weights)
            if weight
        }
        assert sorted(row[:2] for row in after) == rows and shard_sizes(
            after
        ) == pytest.approx(target_sizes, rel=0.01)
        surplus = sum(
            max(0, size - target_sizes.get(shard, 0))
            for shard, size in shard_sizes(before).items()
        )
        moved_rows = [
            new
            for old, new in zip(sorted(before), sorted(after))
            if old.shard != new.shard
        ]
        assert (
            moved_bytes
            == sum(size_of(row.text) for row in moved_rows)
            == pytest.approx(surplus, rel=0.01)
        )
        assert folders_before & set(corpus.folders())
    with pytest.raises(FileExistsError):
        corpus.create(documents(spark, rows), shards=2)


def test_resharding_preserves_edge_case_rows_and_spreads_heavily_duplicated_text(
    spark, tmp_path
):
    rows = [(n, generate_text(n if n % 3 else 0, 40)) for n in range(3000)]
    rows += [
        (None, "é"),
        (None, None),
        (-1, ""),
        (-2, generate_text(1, 10_000)),
        rows[1],
        rows[1],
    ]
    corpus = ShardedCorpus(spark, str(tmp_path))
    corpus.create(
        with_conflicting_columns(
            documents(spark, rows), "shard", "slot", "size", "_metadata"
        ),
        shards=2,
    )
    corpus.reshard([1] * 8)
    after = corpus.read().collect()
    assert Counter(row[:2] for row in after) == Counter(rows)
    assert all(has_clashing_columns(row, "size", "_metadata") for row in after)
    target_size = sum(size_of(text) for _, text in rows) / 8
    assert shard_sizes(after) == pytest.approx(
        dict.fromkeys(range(8), target_size), rel=0.03
    )


def test_empty_input(spark, tmp_path):
    corpus = ShardedCorpus(spark, str(tmp_path))
    corpus.create(documents(spark, []), shards=2)
    assert corpus.reshard([1] * 3) == 0 and corpus.read().collect() == []
    assert corpus.read().columns[-2:] == ["shard", "slot"]


def test_sample_documents_fill_eight_balanced_shards_with_duplicates_colocated(
    spark, samples
):
    directory = str(samples / "sf0.01")
    texts = dict(
        queries.read_table(spark, directory, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.resharded_documents(spark, directory).collect()
    expected = [
        (doc_id, size_of(text), zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    target_size = sum(map(size_of, texts.values())) / 8
    assert shard_sizes(rows, lambda row: row.size) == pytest.approx(
        dict.fromkeys(range(8), target_size), rel=0.01
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
