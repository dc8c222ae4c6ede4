"""Tests for source mixing: targets match a reference, and sampling rates satisfy the optimality conditions."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import physical_plan
from tests.llm.building import (
    documents,
    make_df,
    has_clashing_columns,
    with_conflicting_columns,
)
from tillroll.llm import mixing, queries


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    targets = {}
    while weights:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name
            for name in weights
            if weights[name] * size_per_weight > 3 * sizes[name]
        ]
        targets |= {
            name: min(weights.pop(name) * size_per_weight, 3 * sizes[name])
            for name in capped or list(weights)
        }
    return targets


def assert_balanced(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        group = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in group
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in group
        )
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            target, rel=2e-4
        )
        assert (
            abs(sum(row.copies * row.size for row in group) - target)
            <= max(row.size for row in group) / 2
        )


@pytest.mark.parametrize("tilt", [0.0, 1.0])
def test_sampling_rates_meet_targets_with_skewed_and_null_sources(spread_out, tilt):
    rng = random.Random(3)
    config = mixing.MixConfig(length_tilt=tilt)
    sources = (
        ["hot"] * 900
        + ["B"] * 40
        + ["a"] * 130
        + ["é"] * 2
        + ["😀"] * 300
        + ["￿"] * 70
        + [None] * 150
    )
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1.2)), "en", source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (None, "w", "en", "a"),
        (-1, None, None, "void"),
        (-2, "", "en", "a"),
        (-3, "w " * 20_000, "en", "hot"),
    ]
    docs = with_conflicting_columns(
        documents(spread_out, rows + rows[:3]), "size", "rate"
    )
    sizes = mixing.document_sizes(docs)
    plan = mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, (1, 2, 3)), config
    )
    result = mixing.with_copies(docs, plan, config).collect()

    assert len(result) == len(rows) + 3 and all(map(has_clashing_columns, result))
    assert_balanced(result)
    assert all(row.copies == 0 for row in result if not row.text)
    multipliers = dict(plan.select("source", "multiplier").collect())
    for row in (row for row in result if row.size):
        assert row.rate == pytest.approx(
            min(3, math.exp(min(2, multipliers[row.source] * row.size**tilt)))
        )


def test_upsamples_with_custom_weights_and_sizes_without_shuffling_text(spark):
    rows = [
        (n, "x" * 10, "en", source)
        for n, source in enumerate(["a", "b", "unlisted"] * 10)
    ]
    docs = with_conflicting_columns(documents(spark, rows), "size", "copies")
    weights = make_df(
        spark,
        [("a", 1), ("a", 8), ("b", 1), ("absent", 5), (None, None)],
        "source string, weight int",
    )
    config = mixing.MixConfig(scale=2, max_copies=4)
    size_col = F.col("n_chars")
    mix = mixing.apply_mix(
        docs,
        mixing.plan_mix(mixing.document_sizes(docs, size_col), weights, config),
        config,
        size_col,
    )
    result = mix.collect()
    assert Counter(row.source for row in result) == {"a": 40, "b": 20}
    assert mix.columns == docs.columns and all(
        has_clashing_columns(row, "size", "copies") for row in result
    )
    assert "hashpartitioning" not in physical_plan(
        mix
    ) and "Python" not in physical_plan(mix)


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    sizes = mixing.document_sizes(docs)
    assert (
        mixing.apply_mix(
            docs, mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, (1, 2)))
        ).collect()
        == []
    )


def test_sample_mix_is_balanced_and_independent_of_partitioning(
    spark, spread_out, samples, tmp_path
):
    rows = queries.source_mix(spark, str(samples / "sf0.01")).collect()
    assert_balanced(rows)
    assert all(row.taken == row.copies * row.size for row in rows)
    docs = queries.read_table(spark, str(samples / "sf0.01"), "documents")
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(queries.source_mix(spread_out, str(tmp_path)).collect()) == sorted(
        rows
    )
