"""Test the pruned top-k inner product search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_table
from tests.llm.building import make_df, run_sql, with_conflicting_columns
from tillroll.llm import queries, search


def make_vectors_df(spark, rows, element_type="long"):
    return make_df(spark, rows, f"vec_id long, embedding array<{element_type}>")


def brute_force_search(query_rows, corpus_rows, k, skip_own_id=True):
    for query_id, query in query_rows:
        candidates = [
            row for row in corpus_rows if row[0] != query_id or not skip_own_id
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


def generate_skewed_vectors(count, dim=12):
    rng = np.random.default_rng(7)
    return (
        rng.normal(size=(count, dim))
        * 0.7 ** np.arange(dim)
        * rng.lognormal(2, 1, size=(count, 1))
    )


def test_multiple_tiles_with_ties_and_heavily_duplicated_vector(spread_out):
    matrix = generate_skewed_vectors(900).round().astype(int)
    matrix[::3], matrix[10] = matrix[np.linalg.norm(matrix, axis=1).argmax()], 0
    rows = list(enumerate(matrix.tolist()))
    result_df = search.top_inner_products(
        make_vectors_df(spread_out, rows[::5]),
        make_vectors_df(spread_out, rows),
        4,
        tile_bytes=6000,
    )
    assert sorted(result_df.collect()) == list(brute_force_search(rows[::5], rows, 4))


def test_double_vectors_with_self_matches_allowed(spark):
    rows = list(enumerate(generate_skewed_vectors(300).tolist()))
    df = make_vectors_df(spark, rows, "double")
    actual = sorted(search.top_inner_products(df, df, 3, skip_own_id=False).collect())
    assert np.array(actual) == pytest.approx(
        np.array(list(brute_force_search(rows, rows, 3, skip_own_id=False)))
    )


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid = [
        (1, [3 * 10**9, 1]),
        (2, [3 * 10**9, 2]),
        (3, [-1, -2, -3]),
        (4, []),
        (5, [1, 1]),
    ]
    invalid = [
        (None, [1]),
        (6, None),
        (7, [1, None]),
        (8, [2**62]),
        (5, [1, 1]),
        (5, [9, 9]),
    ]
    df = with_conflicting_columns(
        make_vectors_df(spark, valid + invalid), "length", "score", "block"
    )
    assert sorted(search.top_inner_products(df, df, 9).collect()) == list(
        brute_force_search(valid, valid, 9)
    )
    assert search.top_inner_products(df, df.limit(0), 9).collect() == []
    assert search.top_inner_products(df.limit(0), df.limit(0), 9).collect() == []


def test_bounds_prune_nearly_all_pairs(monkeypatch):
    pair_counts, score_fn = [], search._inner_products
    monkeypatch.setattr(
        search,
        "_inner_products",
        lambda *args: pair_counts.append(len(args[1])) or score_fn(*args),
    )
    table = pa.table(
        {
            "vec_id": range(5000),
            "embedding": generate_skewed_vectors(5000).tolist(),
            "bar": [-math.inf] * 5000,
        }
    )
    hits = search._TileSearch(np.eye(12)[:, :4], 5, True, "double")._search_tile(
        table[:100], table
    )
    assert hits.num_rows == 500 and sum(pair_counts) < 0.02 * 100 * 5000


def test_sample_embeddings_with_invalid_rows_match_sql(spark, samples, tmp_path):
    table = pq.read_table(samples / "sf0.01/embeddings.parquet")
    invalid = [
        None,
        *([value] + [1.0] * 63 for value in (None, math.nan, math.inf, -math.inf)),
    ]
    invalid_table = pa.Table.from_pylist(
        [{"vec_id": -50 * n, "embedding": row} for n, row in enumerate(invalid, 1)],
        table.schema,
    )
    pq.write_table(
        pa.concat_tables([table, invalid_table]), tmp_path / "embeddings.parquet"
    )
    expected = run_sql(queries.NEAREST_EMBEDDINGS_SQL, tmp_path, "embeddings")
    assert_same_table(
        queries.nearest_embeddings(spark, str(tmp_path)).toArrow(), expected
    )
