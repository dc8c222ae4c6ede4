"""Tests for near-duplicate grouping against an all-pairs reference, and for the sketches' theoretical properties."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import physical_plan
from tests.llm.building import (
    documents,
    has_clashing_columns,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tillroll.llm import near_dedup, queries
from tillroll.llm.minhash import SimilarityConfig, Sketcher

BIGRAM_CONFIG = SimilarityConfig(shingle_words=2)


def reference_groups(rows, shingle_size):
    def get_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for (a, set_a), (b, set_b) in combinations(shingles.items(), 2):
        passes_size_filter = (
            0 < 4 * max(len(set_a), len(set_b)) <= 5 * min(len(set_a), len(set_b))
        )
        if (
            group_ids[a] != group_ids[b]
            and passes_size_filter
            and 5 * len(set_a & set_b) >= 4 * len(set_a | set_b)
        ):
            low, high = sorted([group_ids[a], group_ids[b]])
            group_ids = {
                doc_id: low if root == high else root
                for doc_id, root in group_ids.items()
            }
    return Counter(
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], doc_id == group_ids[doc_id])
        for doc_id, _ in rows
    )


def mutate_text(text, n_changes, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def collect_duplicate_groups(spark, rows, config):
    return Counter(
        map(
            tuple,
            near_dedup.near_duplicate_groups(documents(spark, rows), config).collect(),
        )
    )


def test_large_clusters_around_similarity_threshold_match_reference(
    spread_out, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_BREADTH", 4)
    monkeypatch.setattr(near_dedup, "_MEMBERS_PER_SLICE", 16)
    rng = random.Random(5)
    base = generate_text(1, 100)
    prefix = generate_text(2, 80)
    chain = [generate_text(3, 120)]
    texts = [mutate_text(base, rng.randrange(1, 8), rng) for _ in range(250)]
    texts += [
        f"{prefix} {generate_text(n, rng.randrange(9, 30))}" for n in range(10, 160)
    ]
    for _ in range(40):
        chain.append(mutate_text(chain[-1], 5, rng))
    texts += chain + [chain[0]] * 200
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert collect_duplicate_groups(
        spread_out, rows, BIGRAM_CONFIG
    ) == reference_groups(rows, 2)


def test_handles_edge_case_rows_and_pair_at_exact_threshold(spark):
    long_text = generate_text(4, 100_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "one ",
        "É",
        "é",
        "a b c d e",
        "A\tb c\nd e f",
        "p q r s",
        "p q r s t",
    ]
    rows = [
        *enumerate(
            [*texts, long_text, f"{long_text} end", long_text[: len(long_text) // 2]],
            -3,
        ),
        (5, "a b c d e"),
    ]
    assert collect_duplicate_groups(
        spark, [*rows, (None, "one")], BIGRAM_CONFIG
    ) == reference_groups(rows, 2) + Counter([(None, 1, None, True)])


def test_keeps_one_row_per_group(spark):
    text = generate_text(1, 300)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (4, None),
        (5, None),
        (6, generate_text(2, 300)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept")
    deduped_df = near_dedup.drop_near_duplicates(docs)
    rows = deduped_df.collect()
    assert deduped_df.columns == docs.columns and all(
        has_clashing_columns(row, "kept") for row in rows
    )
    assert Counter(row.doc_id for row in rows) == Counter([2, None, 4, 5, 6])


def test_unique_ids_avoid_sort_and_second_shuffle(spread_out):
    rows = [
        (1, generate_text(1, 60)),
        (2, generate_text(1, 60)),
        (3, generate_text(2, 60)),
        (None, generate_text(1, 60)),
    ]
    docs = documents(spread_out, rows).select(
        "text", "doc_id", F.lit(7).alias("losing_id")
    )
    deduped_df = near_dedup.drop_near_duplicates(docs)
    plan = physical_plan(deduped_df)
    assert "Sort" not in plan and plan.count("Exchange hashpartitioning(doc_id") == 1
    assert Counter(map(tuple, deduped_df.collect())) == Counter(
        (text, doc_id, 7) for doc_id, text in rows if doc_id != 2
    )


def test_handles_empty_input(spark):
    assert collect_duplicate_groups(spark, [], BIGRAM_CONFIG) == Counter()


def test_sample_documents_match_reference(spark, samples):
    sf_dir = str(samples / "sf0.01")
    rows = (
        queries.read_table(spark, sf_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(
        map(tuple, queries.near_duplicate_documents(spark, sf_dir).collect())
    ) == reference_groups(rows, 2)


@pytest.mark.parametrize("shared", [4, 40, 4000])
def test_minhash_estimates_jaccard_and_parity_never_overestimates_distance(shared):
    sketcher = Sketcher(SimilarityConfig(shingle_words=1))
    match_rates = []
    for trial in range(100):
        words = [f"{trial}-{n}".encode() for n in range(shared * 5 // 4)]
        texts = [b" ".join(words[:shared]), b" ".join(words)]
        signature_a, signature_b = (
            sketcher.signature(sketcher.shingle_hashes(text)) for text in texts
        )
        match_rates.append((signature_a == signature_b).mean())
        small_sketch, large_sketch = map(sketcher.sketch, texts)
        assert (small_sketch["buckets"] == large_sketch["buckets"]).any()
        folded_parity = np.bitwise_xor.reduce(
            large_sketch["parity"].reshape(-1, len(small_sketch["parity"]))
        )
        assert (
            np.bitwise_count(
                (folded_parity ^ small_sketch["parity"]).view(np.uint64)
            ).sum()
            <= shared // 4
        )
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.015)
