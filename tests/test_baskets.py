"""Test market basket analysis and graph algorithms against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.building import orders, collect_sorted_rows, table
from tillroll.operators import baskets, graph, pairs
from tillroll.sources.tables import shop_orders

PRODUCTS = [f"P{i}" for i in range(70)] + [
    "",
    "p\x00a",
    "p\x00b",
    "\uff21",
    "\U0001f600",
]


@pytest.fixture(scope="module")
def contents():
    """Return many small baskets of adjacent products, bulk baskets, a repeated bundle and one with every product."""
    rng = random.Random(5)
    product_groups = [PRODUCTS[start : start + 5] for start in range(0, 75, 5)]
    small = [
        rng.sample(group, rng.randint(1, 3))
        for group in product_groups
        for _ in range(40)
    ]
    bulk = [rng.sample(PRODUCTS[40:], rng.randint(8, 16)) for _ in range(9)]
    bundles = [PRODUCTS[:30:5]] * 4
    return [
        set(basket) for basket in (*small, *bulk, *bundles, [*PRODUCTS, "only once"])
    ]


@pytest.fixture(scope="module", params=[100, 3], ids=["whole baskets", "many tiles"])
def found(request, spark, contents):
    sales = [
        {"customer_id": f"C{n}", "product_id": product}
        for n, basket in enumerate(contents)
        for product in basket
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pairs, "CHUNK_SIZE", request.param)
        yield pairs.build_baskets(
            orders(spark, sales + sales[:50] + [{"customer_id": None}])
        )


def count_itemsets(contents, size):
    return Counter(
        itemset for basket in contents for itemset in combinations(sorted(basket), size)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def test_top_co_purchases_match_brute_force(found, contents):
    item_counts = count_itemsets(contents, 1)
    co_purchases = defaultdict(list)
    for (a, b), pair_count in count_itemsets(contents, 2).items():
        if pair_count >= 2:
            co_purchases[a].append((-pair_count, b))
            co_purchases[b].append((-pair_count, a))
    expected = [
        (
            a,
            rank,
            b,
            -neg_count,
            -neg_count / item_counts[a,],
            -neg_count * len(contents) / item_counts[a,] / item_counts[b,],
        )
        for a in sorted(co_purchases)
        for rank, (neg_count, b) in enumerate(sorted(co_purchases[a])[:5], start=1)
    ]
    assert collect_sorted_rows(baskets.top_co_purchases(found)) == [
        pytest.approx(row) for row in expected
    ]


def test_frequent_itemsets_match_brute_force(found, contents):
    # The basket with every product adds one to each itemset's count, so it needn't be enumerated.
    counts = sum(
        (count_itemsets(contents[:-1], size) for size in range(2, 17)), Counter()
    )
    expected = [
        (list(itemset), len(itemset), count + 1)
        for itemset, count in counts.items()
        if count + 1 >= 5
    ]
    assert max(size for _, size, _ in expected) > 3
    assert collect_sorted_rows(
        baskets.find_frequent_itemsets(found).drop("support")
    ) == sorted(expected)


def test_product_families_match_brute_force(found, contents):
    item_counts = count_itemsets(contents, 1)
    edges = [
        (a, b)
        for (a, b), pair_count in count_itemsets(contents, 2).items()
        if pair_count >= 2
        and 20 * pair_count >= item_counts[a,] + item_counts[b,] - pair_count
    ]
    families = reference_components(set().union(*contents), edges)
    assert len({len(family) for family in families.values()}) > 2
    expected = sorted(
        (product, min(family), len(family)) for product, family in families.items()
    )
    assert collect_sorted_rows(baskets.product_families(found)) == expected


def test_connected_components_follow_long_chains_across_tasks(spread_out):
    rng = random.Random(2)
    nodes = [f"N{i:04}" for i in range(1500)]
    rng.shuffle(nodes)
    edges = [
        *pairwise(nodes[:900]),
        *pairwise(nodes[900:1000]),
        *((nodes[1000], spoke) for spoke in nodes[1000:]),
    ]
    rng.shuffle(edges)
    roots = {
        node: min(component)
        for node, component in reference_components(nodes, edges).items()
    }
    components_df = graph.connected_components(
        table(spread_out, "a string, b string", edges + edges[:9])
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def reference_page_rank(nodes, weights, damping=0.85):
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * transitions / transitions.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )


def test_page_rank_with_hub_dangling_nodes_and_spider_trap(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_BUNDLE", 4)
    nodes = ["hub", "ping", "pong", "alone", *map(str, range(20))]
    weights = {("hub", str(n)): n + 1 for n in range(20)} | {
        (str(n), "hub"): 1 for n in range(10)
    }
    weights |= {("0", "ping"): 2, ("ping", "pong"): 1, ("pong", "ping"): 1}
    scores_df = graph.page_rank(
        table(spark, "node string", [(node,) for node in nodes]),
        table(
            spark,
            "source string, target string, weight bigint",
            [(*edge, w) for edge, w in weights.items()],
        ),
    )
    assert dict(scores_df.collect()) == pytest.approx(
        reference_page_rank(nodes, weights), rel=0.001
    )


def test_next_purchase_rank_matches_reference_on_sample(spark, samples):
    orders_df = shop_orders(spark, str(samples / "sf0.01"))
    purchases = sorted(
        set(
            orders_df.select("customer_id", "order_date", "order_id", "product_id")
            .dropna()
            .collect()
        )
    )
    weights = Counter(
        (prev.product_id, curr.product_id)
        for prev, curr in pairwise(purchases)
        if prev.customer_id == curr.customer_id and prev.product_id != curr.product_id
    )
    scores = dict(baskets.next_purchase_rank(orders_df).collect())
    assert scores == pytest.approx(
        reference_page_rank(sorted({row.product_id for row in purchases}), weights),
        rel=0.001,
    )
    assert sum(scores.values()) == pytest.approx(1, abs=1e-9)
