"""Iterative graph algorithms on DataFrames. Each iteration is materialised to shared storage."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.workspace import ScratchSpace, cached, checkpointed, stored

# Nodes with a higher out-degree than this are salted to spread their edges across tasks.
EDGES_PER_BUNDLE = 100_000
_EDGES_PER_TASK = 4_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    ``links`` has two columns, both strings or both integers. Uses the alternating large-star/small-star
    algorithm (Kiveris et al., 2014), which converges in few iterations even for long chains. Between
    iterations, edges are also merged within each partition, like a map-side combine.
    """
    with ScratchSpace() as scratch:
        edges = scratch.store(
            _merge_within_partitions(links.toDF("node", "root")), "components"
        )
        while not _is_star_forest(edges):
            with ScratchSpace() as step_scratch:
                relinked = step_scratch.store(
                    _large_star(edges, step_scratch), "raised"
                )
                edges = scratch.replace(
                    edges,
                    _merge_within_partitions(_small_star(relinked, step_scratch)),
                    "components",
                )
        return scratch.keep(edges)


def _min_roots(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Materialise each node's smallest root, as Spark only optimises a skew join if neither side is an aggregate."""
    return scratch.store(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), "lowest"
    )


def _large_star(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Replace each edge's root with that root's own smallest root, if it has one."""
    parent_roots = _min_roots(edges, scratch).withColumnRenamed("node", "root")
    return edges.join(parent_roots, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Link each node and all its other roots to its smallest root."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_roots(edges, scratch), "node")
    return joined.select(node.alias("node"), F.col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself a root."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "end")
    roles = endpoints.groupBy("end").agg(
        F.count("*").alias("edges"), F.min("role").alias("role")
    )
    return roles.filter((F.col("role") == "node") & (F.col("edges") > 1)).isEmpty()


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            endpoints = [
                column.combine_chunks()
                for column in pa.Table.from_batches(buffered).columns
            ]
            node_ids = pc.unique(pa.concat_arrays(endpoints)).sort()
            roots = _local_component_roots(
                *(pc.index_in(ids, node_ids).to_numpy() for ids in endpoints),
                len(node_ids),
            )
            non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
            yield pa.record_batch(
                {
                    "node": node_ids.take(non_roots),
                    "root": node_ids.take(roots[non_roots]),
                }
            )

    node_type = edges.schema["node"].dataType.simpleString()
    # Rebalancing limits each task's input to Spark's advisory partition size.
    return edges.hint("rebalance").mapInArrow(
        merge_partition, f"node {node_type}, root {node_type}"
    )


def _local_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node connected to each node, using only one partition's edges."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[a] != roots[b]).any():
        a, b = np.sort([roots[a[is_unmerged]], roots[b[is_unmerged]]], axis=0)
        np.minimum.at(roots, b, a)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` to within the relative ``tolerance``.

    ``nodes`` has the distinct ``node`` values and ``edges`` has ``source``, ``target`` and ``weight``.
    Dangling nodes distribute their score uniformly. The edges are partitioned once and cached, so each
    iteration shuffles only scores.
    """
    edges = stored(edges, "edges")
    out_edge_stats = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight"),
        F.ceil(F.count("*") / EDGES_PER_BUNDLE).alias("bundles"),
    )
    nodes = stored(nodes.join(out_edge_stats, "node", "left"), "nodes")
    num_nodes, num_dangling = nodes.agg(
        F.count("*"), F.count_if(F.col("bundles").isNull())
    ).first()
    if num_nodes == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))

    transitions = edges.join(nodes, F.col("source") == F.col("node")).select(
        "node",
        F.pmod(F.xxhash64("target"), F.col("bundles")).alias("bundle"),
        "target",
        (F.col("weight") / F.col("out_weight") * damping).alias("share"),
    )
    scores = nodes.select("node", "bundles", F.lit(1 / num_nodes).alias("score"))
    dangling_mass = num_dangling / num_nodes
    # The L1 error shrinks by `damping` per iteration; after this many, even the smallest score is within tolerance.
    max_iterations = math.ceil(
        math.log(tolerance * (1 - damping) / (2 * num_nodes), damping)
    )
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // _EDGES_PER_TASK,
    )
    with cached(
        transitions.repartition(num_partitions, "node", "bundle").sortWithinPartitions(
            "node", "bundle"
        )
    ) as transitions:
        for _ in range(max_iterations):
            teleport_prob = (1 - damping + damping * dangling_mass) / num_nodes
            scores, metrics = _page_rank_step(scores, transitions, teleport_prob)
            dangling_mass = metrics["stuck"]
            # The fixed point is a positive linear function of the teleport probability, and the error is the same
            # function of the score deltas. Their ratio to that probability therefore bounds every relative error.
            if metrics["rise"] - metrics["fall"] <= tolerance * (
                teleport_prob - metrics["rise"]
            ):
                break
    return scores.select("node", "score")


def _page_rank_step(
    scores: DataFrame, transitions: DataFrame, teleport_prob: float
) -> tuple[DataFrame, dict[str, float]]:
    """Run one iteration and return the new scores with metrics: max delta, min delta and dangling mass."""
    contributions = (
        scores.selectExpr(
            "node", "score", "explode(sequence(0, bundles - 1)) AS bundle"
        )
        .join(transitions.hint("merge"), ["node", "bundle"])
        .selectExpr("target AS node", "score * share AS inflow")
    )
    updated_scores = (
        scores.unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("bundles").alias("bundles"),
            F.max("score").alias("before"),
            (F.coalesce(F.sum("inflow"), F.lit(0.0)) + teleport_prob).alias("score"),
        )
    )
    observation = Observation()
    observed = updated_scores.observe(
        observation,
        F.expr("max(score - before) AS rise"),
        F.expr("min(score - before) AS fall"),
        F.expr("sum(if(bundles IS NULL, score, 0)) AS stuck"),
    )
    return checkpointed(observed.drop("before")), observation.get
