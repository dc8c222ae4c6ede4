"""Test tree encoding against tiktoken on unsplit texts, and token statistics against plain Python."""

import hashlib
import math
import random
from collections import Counter

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import physical_plan
from tests.llm.building import (
    documents,
    make_df,
    has_clashing_columns,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm import bpe, queries, token_counts

PIECES = [
    *" \n\t\r\x1c\x85\xa0 '.!sltrevmd01é中。²😀́",
    "  ",
    "\n\n",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=40).map("".join) | st.text(
    st.characters(codec="utf-8"), max_size=40
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks()


@pytest.fixture(scope="module")
def whole(ranks):
    encoding = tiktoken.Encoding(
        "whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def codec(ranks):
    return bpe.TreeCodec(ranks, leaf_size=2)


@settings(max_examples=1500, deadline=None)
@given(first=TEXTS, second=TEXTS, third=TEXTS)
def test_join_is_associative_and_matches_encoding_of_concatenated_text(
    codec, whole, first, second, third
):
    a, b, c = map(codec.encode, (first, second, third))
    expected = (first + second + third, whole(first + second + third))
    assert (
        codec.join(codec.join(a, b), c) == codec.join(a, codec.join(b, c)) == expected
    )


@pytest.mark.parametrize("unit", ["a", " ", "\n", "=", "7", "中", "thequickbrownfox"])
def test_encodes_runs_without_safe_split_point(ranks, whole, unit):
    text = f"x {unit * (20_001 // len(unit))}y"
    assert bpe.TreeCodec(ranks).encode(text).ids == whole(text)


@pytest.mark.parametrize("leaf_size", [7, 150, 1024])
def test_chunk_boundaries_inside_and_between_long_matches(ranks, whole, leaf_size):
    rng = random.Random(leaf_size)
    codec = bpe.TreeCodec(ranks, leaf_size)
    alphabets = [
        "ACGT",
        "a",
        "lrves",
        "0123456789",
        " ",
        " \n\t",
        "-=*'.",
        "'",
        "漢字かな",
        "é😀",
        "\x1c\x85 ",
    ]

    def generate_run():
        chars = rng.choices(
            rng.choice(alphabets), k=rng.choice([1, 2, 130, 140, 300, 1500])
        )
        return rng.choice(["", " ", "'", "'l"]) + "".join(chars)

    for _ in range(200):
        text = generate_run() + generate_run() + generate_run()
        assert codec.encode(text).ids == whole(text)


def test_long_match_is_remerged_only_near_chunk_boundaries(ranks, whole, monkeypatch):
    text = "".join(random.Random(0).choices("ACGT", k=30_000))
    codec = bpe.TreeCodec(ranks)
    windows = []
    monkeypatch.setattr(
        codec,
        "_merge",
        lambda piece, merge=codec._merge: windows.append(piece) or merge(piece),
    )
    assert codec.encode(text).ids == whole(text)
    assert 0 < sum(map(len, windows)) < len(text) / 10


@pytest.mark.parametrize("unit", ["=", "a", "\n", "-="])
def test_repeating_run_merges_each_distinct_window_once(
    ranks, whole, monkeypatch, unit
):
    text = f"x {unit * (40_003 // len(unit))}"
    windows = []
    merge = bpe.TreeCodec._merge_by_heap
    monkeypatch.setattr(
        bpe.TreeCodec,
        "_merge_by_heap",
        lambda self, piece: windows.append(piece) or merge(self, piece),
    )
    assert bpe.TreeCodec(ranks).encode(text).ids == whole(text)
    assert len(windows) == len(set(windows)) and 0 < sum(map(len, windows)) < len(text)


def test_edge_case_rows_round_trip_through_token_ids(spark, ranks, whole):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice\x00😀"),
        (3, "twice\x00😀"),
        (4, generate_text(1, 200_000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "token_ids", "decoded")
    result = bpe.with_decoded(bpe.with_token_ids(docs_df, ranks), ranks).collect()
    assert len(result) == len(rows) and all(map(has_clashing_columns, result))
    assert all(
        row.token_ids == whole(row.text or "")
        and row.decoded.decode() == (row.text or "")
        for row in result
    )
    round_trip_df = bpe.with_round_trip(docs_df, ranks)
    assert round_trip_df.collect() == result and "Exchange" not in physical_plan(
        round_trip_df
    )
    assert bpe.with_round_trip(docs_df.limit(0), ranks).collect() == []

    token_ids_df = make_df(
        spark, [(None,), ([None, ranks[b"a"], ranks[b"\xff"]],)], "token_ids array<int>"
    )
    assert sorted(
        row.decoded for row in bpe.with_decoded(token_ids_df, ranks).collect()
    ) == [b"", b"a\xff"]


def test_sample_documents_are_encoded_once_and_match_tiktoken(spark, samples, whole):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    directory = str(samples / "sf0.01")
    rows = queries.read_table(spark, directory, "documents").collect()
    docs = [(row.doc_id, row.text, whole(row.text)) for row in rows]
    result_df = queries.token_round_trip(spark, directory)
    expected = [
        (doc_id, len(ids), hash_text(" ".join(map(str, ids))), hash_text(text))
        for doc_id, text, ids in docs
    ]
    assert sorted(result_df.collect()) == sorted(expected)
    assert physical_plan(result_df).partition("Initial Plan")[0].count("encode(") == 1

    profile = queries.token_length_profile(spark, directory).collect()
    assert {row.n_tokens: row.n_documents for row in profile} == Counter(
        len(ids) for *_, ids in docs
    )


def test_suffix_sums_give_totals_quantiles_and_truncation_losses_per_group(
    spread_out, ranks, whole
):
    rows = [
        (n, generate_text(n % 40, n % 40), "en", [None, "web", "web"][n % 3])
        for n in range(150)
    ]
    rows += [
        rows[1],
        (None, None, None, None),
        (200, generate_text(0, 50_000), "en", "web"),
    ]
    docs_df = with_conflicting_columns(documents(spread_out, rows), "n_tokens")
    profile_df = token_counts.length_profile(
        token_counts.length_histogram(docs_df, ranks, ["source"]), ["source"]
    )
    lengths_by_source = {
        source: sorted(len(whole(row[1] or "")) for row in rows if row[3] == source)
        for source in (None, "web")
    }

    profile_rows = profile_df.collect()
    assert len(profile_rows) == sum(
        len(set(lengths)) for lengths in lengths_by_source.values()
    )
    for row in profile_rows:
        lengths = lengths_by_source[row.source]
        tail_lengths = [length for length in lengths if length >= row.n_tokens]
        assert (row.documents_from, row.tokens_from) == (
            len(tail_lengths),
            sum(tail_lengths),
        )
        assert (row.total_documents, row.total_tokens) == (len(lengths), sum(lengths))
        assert row.quantile == sum(length <= row.n_tokens for length in lengths) / len(
            lengths
        )
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )

    percentiles = [0, 50, 99.5, 100]
    limits = [0, 1, 33, 2048, 10**10]
    assert set(
        token_counts.length_quantiles(profile_df, percentiles, ["source"]).collect()
    ) == {
        (
            source,
            percentile,
            lengths[max(0, math.ceil(percentile * len(lengths) / 100) - 1)],
        )
        for source, lengths in lengths_by_source.items()
        for percentile in percentiles
    }
    assert set(
        token_counts.truncation_losses(profile_df, limits, ["source"]).collect()
    ) == {
        (
            source,
            limit,
            sum(n > limit for n in lengths),
            sum(lengths) - retained_tokens,
            retained_tokens,
        )
        for source, lengths in lengths_by_source.items()
        for limit, retained_tokens in (
            (limit, sum(min(n, limit) for n in lengths)) for limit in limits
        )
    }


def test_empty_input_gives_empty_length_profile(spark, ranks):
    assert (
        token_counts.length_profile(
            token_counts.length_histogram(documents(spark, []), ranks)
        ).collect()
        == []
    )


def test_duplicates_in_one_batch_each_get_token_ids_and_decoded_bytes(
    spark, ranks, whole
):
    texts = [
        generate_text(1, 400),
        None,
        generate_text(2, 9),
        generate_text(1, 400),
        "",
        generate_text(1, 400),
        generate_text(2, 9),
    ]
    docs_df = documents(spark, list(enumerate(texts))).coalesce(1)
    expected = [
        (n, whole(text or ""), (text or "").encode()) for n, text in enumerate(texts)
    ]
    for result_df in (
        bpe.with_round_trip(docs_df, ranks),
        bpe.with_decoded(bpe.with_token_ids(docs_df, ranks), ranks),
    ):
        assert (
            sorted(
                map(tuple, result_df.select("doc_id", "token_ids", "decoded").collect())
            )
            == expected
        )
