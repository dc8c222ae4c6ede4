"""Exact maximum inner product search with norm and partial-sum pruning (based on Li et al., 2017).

Candidates are range-partitioned into blocks by descending norm. Every query searches the first block to get
an initial score threshold. By Cauchy-Schwarz, a candidate whose norm is below that threshold divided by the
query norm cannot reach it, so a query is routed only to blocks that may hold a hit, and stops early in each.

All vectors are also projected onto the candidates' singular vectors, which concentrates their energy in the
leading components. The inner product of those components plus the product of the residual norms is an upper
bound on the score. Only pairs whose bound reaches the threshold are scored, using the original vectors.

Queries and candidates are cogrouped into fixed-size tiles. Neither side is broadcast or collected.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillroll.llm.columns import range_index, array_sum
from tillroll.operators.ordering import first_per_group, descending_by, top_n_per_group
from tillroll.workspace import ScratchSpace, stored

TILE_BYTES = 16 << 20
# Fraction of the candidates' total squared norm captured by the leading components.
_HEAD_ENERGY = 0.9
# Tolerance on the bounds, relative to the product of the norms. Far exceeds any floating-point rounding error.
_SLACK = 1e-9
_QUERIES_AT_ONCE = 512
_CANDIDATES_AT_ONCE = 1024
_COMPONENTS_AT_ONCE = 1 << 20


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Scores are exact longs if both hold integers, else doubles.
    Ties go to the smaller id. Vectors with fewer dimensions are zero-padded. A row is excluded if its id,
    its vector or a component is null, a component is not finite, or its squared norm overflows the score
    type. Duplicate ids are resolved by keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    dtype = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    with ScratchSpace() as scratch:
        queries, candidates = (
            scratch.store(_clean_vectors(df, dtype), "vectors")
            for df in (queries, candidates)
        )
        (query_count, query_dim), (candidate_count, dim) = (
            df.agg(F.count("*"), F.max(F.size("embedding"))).first()
            for df in (queries, candidates)
        )
        dim = max(query_dim or 1, dim or 1)
        tile_rows = max(1, tile_bytes // (8 * dim))
        search = _TileSearch(
            _top_singular_vectors(candidates, dim), k, skip_own_id, dtype
        )

        num_blocks = max(
            math.ceil(candidate_count / tile_rows),
            candidates.sparkSession.sparkContext.defaultParallelism,
        )
        by_norm = candidates.repartitionByRange(num_blocks, F.desc("length"), "vec_id")
        blocks = scratch.store(
            by_norm.withColumn("block", F.spark_partition_id()), "blocks"
        )
        num_groups = max(1, math.ceil(query_count / tile_rows))

        seed_queries = queries.withColumns({"block": F.lit(0), "bar": F.lit(-math.inf)})
        seed_hits = scratch.store(
            search.run(seed_queries, blocks.filter(F.col("block") == 0), num_groups),
            "first_hits",
        )
        remaining_hits = search.run(
            _route_to_remaining_blocks(queries, seed_hits, blocks, k),
            blocks.filter(F.col("block") > 0),
            num_groups,
        )
        top_hits = top_n_per_group(
            seed_hits.union(remaining_hits),
            ["query_id"],
            k,
            descending_by("score", "vec_id"),
        )
        return stored(
            top_hits.select(
                "query_id", F.col("position").alias("rank"), "vec_id", "score"
            ),
            "hits",
        )


def _clean_vectors(vectors: DataFrame, kind: str) -> DataFrame:
    squared_norm = array_sum(
        F.transform(F.col("embedding").cast("array<double>"), lambda x: x * x), "double"
    )
    in_range = squared_norm < (2.0**63 * (1 - _SLACK) if kind == "long" else math.inf)
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & in_range).select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(f"array<{kind}>"),
        F.sqrt(squared_norm).alias("length"),
    )
    return first_per_group(valid_vectors, ["vec_id"], ["embedding"])


def _top_singular_vectors(vectors: DataFrame, dim: int) -> np.ndarray:
    """Return the leading right singular vectors as columns, computed as eigenvectors of the Gram matrix."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = _to_matrix(batch["embedding"], dim).astype(float)
            partial_gram += matrix.T @ matrix
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "product": partial_gram.ravel()}
        )

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_outer_products, "cell long, product double"
    )
    cells = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    gram = np.zeros(dim * dim)
    gram[cells["cell"].to_numpy()] = np.nan_to_num(cells["product"].to_numpy())
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram.reshape(dim, dim) / max(gram.max(), 1.0)
    )
    cum_energy = np.cumsum(eigenvalues[::-1])
    return eigenvectors[:, ::-1][
        :, : np.searchsorted(cum_energy, _HEAD_ENERGY * cum_energy[-1]) + 1
    ].copy()


def _route_to_remaining_blocks(
    queries: DataFrame, seed_hits: DataFrame, blocks: DataFrame, k: int
) -> DataFrame:
    """Replicate each query, with its score threshold ``bar``, to every later block not pruned by the norm bound."""
    max_norms = dict(blocks.groupBy("block").agg(F.max("length")).collect())
    suffix_max = np.maximum.accumulate(
        [max_norms.get(block, 0.0) for block in range(max(max_norms, default=0), 0, -1)]
    )
    thresholds = seed_hits.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score").cast("double")).alias("bar")
    )
    min_norm = F.coalesce(
        F.try_divide("bar", F.col("length") * (1 + _SLACK)), F.lit(0.0)
    )
    last_block = range_index(-min_norm, -suffix_max[::-1], "double")
    routed = (
        queries.join(thresholds, "vec_id", "left")
        .withColumn("reach", last_block)
        .filter(F.col("reach") > 0)
    )
    return routed.withColumn("block", F.explode(F.sequence(F.lit(1), "reach"))).fillna(
        -math.inf, "bar"
    )


class _Vectors(NamedTuple):
    """A tile's queries or candidates. ``folded`` holds each vector's leading components, then its residual norm."""

    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    folded: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "_Vectors":
        return self._make(field[rows] for field in self)


class _TileSearch:
    def __init__(self, directions: np.ndarray, k: int, skip_own_id: bool, kind: str):
        self._directions = directions
        self._k = k
        self._skip_own_id = skip_own_id
        self._kind = kind

    def run(self, queries: DataFrame, blocks: DataFrame, groups: int) -> DataFrame:
        """Return each query's top hits within each ``block`` it is routed to."""
        query_group = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
        query_rows = queries.select(
            query_group.alias("group"), "block", "vec_id", "embedding", "bar"
        )
        candidate_rows = blocks.select(
            F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
            "block",
            "vec_id",
            "embedding",
        )
        tiles = query_rows.groupBy("group", "block").cogroup(
            candidate_rows.groupBy("group", "block")
        )
        schema = f"query_id long, vec_id long, score {self._kind}"
        return tiles.applyInArrow(
            lambda left, right: self._search_tile(left, right), schema
        )

    def _search_tile(
        self, query_table: pa.Table, candidate_table: pa.Table
    ) -> pa.Table:
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, self._kind))]
        if query_table.num_rows and candidate_table.num_rows:
            queries = self._vectors(query_table)
            thresholds = query_table["bar"].to_numpy()
            candidates = self._longest_first(self._vectors(candidate_table))
            for start in range(0, len(thresholds), _QUERIES_AT_ONCE):
                batch = slice(start, start + _QUERIES_AT_ONCE)
                hits.append(
                    self._scan(
                        queries.take(batch), thresholds[batch].copy(), candidates
                    )
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*hits)],
            names=["query_id", "vec_id", "score"],
        )

    def _vectors(self, table: pa.Table) -> _Vectors:
        matrix = _to_matrix(table["embedding"].combine_chunks(), len(self._directions))
        projected = matrix @ self._directions
        residual_norms = np.linalg.norm(matrix - projected @ self._directions.T, axis=1)
        return _Vectors(
            table["vec_id"].to_numpy(),
            matrix,
            np.linalg.norm(matrix, axis=1),
            np.column_stack([projected, residual_norms]),
        )

    def _longest_first(self, candidates: _Vectors) -> _Vectors:
        """Sort by descending norm and keep at most k + 1 vectors from each run of duplicates.

        The bounds cannot distinguish identical vectors, but only k can rank, plus one to allow for a self-match.
        """
        ordered = candidates.take(np.lexsort((candidates.ids, -candidates.lengths)))
        keep_mask = np.ones(len(ordered.ids), bool)
        max_copies = self._k + 1
        run_ids = np.cumsum(
            np.append(0, (ordered.exact[1:] != ordered.exact[:-1]).any(axis=1))
        )
        keep_mask[max_copies:] = run_ids[max_copies:] != run_ids[:-max_copies]
        return ordered.take(keep_mask)

    def _scan(
        self, queries: _Vectors, thresholds: np.ndarray, candidates: _Vectors
    ) -> tuple[np.ndarray, ...]:
        """Scan the candidates in growing chunks, raising each query's threshold to its k-th best score so far."""
        rows = np.empty(0, np.int64)
        ids = np.empty(0, np.int64)
        scores = np.empty(0, self._kind)
        start, chunk_size = 0, 2 * self._k
        while start < len(candidates.ids):
            chunk = candidates.take(slice(start, start + chunk_size))
            start = start + chunk_size
            chunk_size = min(2 * chunk_size, _CANDIDATES_AT_ONCE)
            upper_bounds = queries.lengths * chunk.lengths[0]
            cutoffs = thresholds - _SLACK * upper_bounds
            active = np.flatnonzero(upper_bounds >= cutoffs)
            if not len(active):
                break
            active_idx, candidate_idx = np.nonzero(
                queries.folded[active] @ chunk.folded.T >= cutoffs[active, None]
            )
            is_eligible = (
                queries.ids[active[active_idx]] != chunk.ids[candidate_idx]
            ) | (not self._skip_own_id)
            query_idx = active[active_idx[is_eligible]]
            candidate_idx = candidate_idx[is_eligible]

            rows = np.append(rows, query_idx)
            ids = np.append(ids, chunk.ids[candidate_idx])
            scores = np.append(
                scores,
                _inner_products(queries.exact, query_idx, chunk.exact, candidate_idx),
            )
            order = np.lexsort((ids, -scores, rows))
            ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
            kth = order[ranks == self._k - 1]
            top_k = order[ranks < self._k]
            thresholds[rows[kth]] = np.maximum(thresholds[rows[kth]], scores[kth])
            rows = rows[top_k]
            ids = ids[top_k]
            scores = scores[top_k]
        return queries.ids[rows], ids, scores


def _inner_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    num_batches = 1 + len(rows) * left.shape[1] // _COMPONENTS_AT_ONCE
    batches = zip(
        np.array_split(rows, num_batches), np.array_split(columns, num_batches)
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", left[left_idx], right[right_idx])
            for left_idx, right_idx in batches
        ]
    )


def _to_matrix(embeddings: pa.ListArray, dim: int) -> np.ndarray:
    values = embeddings.flatten().to_numpy()
    matrix = np.zeros((len(embeddings), dim), values.dtype)
    matrix[np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]] = values
    return matrix
