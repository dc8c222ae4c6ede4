"""Near-duplicate detection using MinHash LSH buckets and star graphs of candidate edges.

1. Sketch every text and deduplicate identical shingle sets, keeping the smallest id.
2. Use the smallest id in each bucket as its centre and compare each document with its smallest centre. This
   takes fewer comparisons than there are documents, regardless of bucket size, and resolves most buckets.
3. In buckets that still span several groups, use members outside the largest group (counted in ``strays``) as
   new centres, selecting more each round until all have been tried. Buckets are never truncated, so the
   resulting groups match those of an all-pairs comparison within every bucket.

Every match is verified against the full shingle sets.
"""

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillroll.llm.batches import limit_batch_bytes
from tillroll.llm.columns import null_to_empty, unique_column_name, array_sum
from tillroll.llm.minhash import SKETCH_TYPE, SimilarityConfig, Sketcher
from tillroll.operators.graph import connected_components
from tillroll.operators.ordering import first_per_group, top_n_per_group
from tillroll.workspace import ScratchSpace, stored

# Initial number of new centres per unresolved bucket, and the growth factor for each subsequent round.
_BREADTH = 32
# Buckets larger than this are salted to spread them across tasks.
_MEMBERS_PER_SLICE = 256


def near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and the document with that id is kept.
    Texts that are null or have no words never match. Rows with a null id also never match; they are kept with
    a null component. Rows with the same id are all returned and are assumed to be exact duplicates. If their
    texts differ, the id may match through any of them.
    """
    limit_batch_bytes(docs.sparkSession)
    texts = docs.select("doc_id", null_to_empty("text").cast("binary").alias("text"))
    with ScratchSpace() as scratch:
        sketches = scratch.store(_compute_sketches(texts, likeness), "sketches")
        eligible = sketches.where(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        unique_sketches = scratch.store(
            first_per_group(eligible, ["digest"], ["doc_id"]), "originals"
        )
        components = _find_connected_components(
            unique_sketches, texts, likeness, scratch
        )

        digest_groups = scratch.store(
            _with_groups(unique_sketches, components).select("digest", "group"),
            "groups",
        )
        ineligible = sketches.where(
            F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
        )
        grouped = eligible.join(digest_groups, "digest").unionByName(
            ineligible.withColumn("group", F.col("doc_id"))
        )
        is_canonical = F.col("doc_id").eqNullSafe(F.col("group"))
        result = grouped.select(
            "doc_id",
            "n_shingles",
            F.col("group").alias("component_id"),
            is_canonical.alias("kept"),
        )
        return stored(result, "near_duplicates")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents marked as kept by ``near_duplicate_groups``, unchanged.

    Rows with the same id are deduplicated to the first in text order. All rows with a null id are kept. A shuffle
    hash anti-join filters out the ids with rows to drop, so only the texts of duplicate ids are ever sorted.
    """
    id_col_name = unique_column_name(docs, "losing_id")
    status_by_id = (
        near_duplicate_groups(docs, likeness)
        .where(F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias(id_col_name))
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    )
    affected_ids = stored(
        status_by_id.where(~F.col("kept") | (F.col("rows") > 1)), "losing_ids"
    )
    join_condition = F.col("doc_id") == F.col(id_col_name)
    unaffected_docs = docs.join(
        affected_ids.select(id_col_name).hint("shuffle_hash"),
        join_condition,
        "left_anti",
    )

    duplicate_ids = affected_ids.where("kept").select(id_col_name)
    if duplicate_ids.isEmpty():
        return unaffected_docs
    duplicate_rows = docs.join(duplicate_ids, join_condition, "left_semi").select(
        "doc_id", F.struct("*").alias("document")
    )
    return unaffected_docs.union(
        first_per_group(duplicate_rows, ["doc_id"], ["document.text"]).select(
            "document.*"
        )
    )


def _compute_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    arrow_type = to_arrow_type(DataType.fromDDL(SKETCH_TYPE))

    @F.arrow_udf(SKETCH_TYPE)
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sketcher = Sketcher(likeness)
        for batch in batches:
            yield pa.array(
                [sketcher.sketch(text) for text in batch.to_pylist()], arrow_type
            )

    return texts.select("doc_id", sketch("text").alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _find_connected_components(
    sketches: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``node`` and ``root`` for each matched document, excluding the smallest id in each component."""
    bands = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets = bands.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), F.count("*").alias("size")
    )
    candidate_buckets = scratch.store(
        buckets.where(F.col("size") > 1).drop("size"), "buckets"
    )
    members = scratch.store(bands.join(candidate_buckets, "bucket"), "members")
    star_edges = scratch.store(
        members.groupBy("doc_id").agg(F.min("centre").alias("centre")), "spokes"
    )
    # Second and final corpus scan: fetch only the texts that have a candidate match.
    texts = scratch.store(
        texts.join(star_edges.hint("shuffle_hash"), "doc_id", "left_semi"), "texts"
    )
    features = sketches.select("doc_id", "n_shingles", "parity").join(
        star_edges, "doc_id", "left_semi"
    )

    verified_edges = _verify_edges(
        star_edges.where(F.col("centre") != F.col("doc_id")), texts, likeness
    )
    components = connected_components(verified_edges)
    num_centres = _BREADTH
    while not members.isEmpty():
        with ScratchSpace() as round_scratch:
            unresolved = round_scratch.store(
                _find_unresolved_members(members, components, round_scratch).join(
                    features, "doc_id"
                ),
                "unsettled",
            )
            candidate_edges = round_scratch.store(
                _generate_candidate_edges(unresolved, num_centres, likeness), "edges"
            )
            verified_edges = round_scratch.store(
                _verify_edges(candidate_edges, texts, likeness), "links"
            )
            if not verified_edges.isEmpty():
                components = connected_components(components.union(verified_edges))
            if _all_merged(candidate_edges.where("more_wait"), components):
                unresolved = unresolved.where(F.col("strays") > num_centres)
            members = scratch.replace(
                members, unresolved.select("bucket", "doc_id"), "members"
            )
        num_centres *= _BREADTH
    return components


def _with_groups(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, F.col("doc_id") == F.col("node"), "left")
    return joined.withColumn("group", F.coalesce("root", "doc_id")).drop("node", "root")


def _all_merged(edges: DataFrame, components: DataFrame) -> bool:
    """Check whether both ``groups`` of every edge now belong to the same component."""
    endpoints = _with_groups(
        edges.select("groups", F.explode("groups").alias("doc_id")), components
    )
    return (
        endpoints.groupBy("groups")
        .agg((F.min("group") < F.max("group")).alias("apart"))
        .where("apart")
        .isEmpty()
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the members of buckets that span multiple groups.

    Each row includes the bucket's ``size``, largest group (``main``) and member count outside that group (``strays``).
    """
    grouped = scratch.store(
        _with_groups(members.select("bucket", "doc_id"), components), "grouped"
    )
    bucket_stats = (
        grouped.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "group")).group.alias("main"),
            (F.sum("count") - F.max("count")).alias("strays"),
        )
    )
    return grouped.join(
        scratch.store(bucket_stats.where(F.col("strays") > 0), "open_buckets"), "bucket"
    )


def _generate_candidate_edges(
    unresolved: DataFrame, num_centres: int, likeness: SimilarityConfig
) -> DataFrame:
    """Pair each bucket's members with about ``num_centres`` centres from outside its largest group, or all if fewer.

    The join prunes pairs by shingle count and parity bitmap. One verified edge is enough to merge two groups, so
    the edges between them are salted (``lane``) to spread them across tasks, and only the closest per salt are
    returned. ``more_wait`` flags the last edge of a salt whose candidates may have been truncated.
    """
    doc_hash = F.xxhash64("doc_id")
    is_centre = (F.col("group") != F.col("main")) & (
        F.pmod(doc_hash, F.col("strays")) < num_centres
    )
    num_slices = F.ceil(F.col("size") / _MEMBERS_PER_SLICE)
    features = F.struct(
        "doc_id", "group", "n_shingles", "parity", is_centre.alias("is_centre")
    )
    centres = unresolved.where(is_centre).select(
        "bucket",
        F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("slice"),
        features.alias("hub"),
    )
    members = unresolved.select(
        "bucket", F.pmod(doc_hash, num_slices).alias("slice"), features.alias("rim")
    )

    centre, member = F.col("hub"), F.col("rim")
    min_size = F.least(centre.n_shingles, member.n_shingles)
    max_size = F.greatest(centre.n_shingles, member.n_shingles)
    is_new_pair = (centre.group != member.group) & (
        ~member.is_centre | (centre.doc_id < member.doc_id)
    )
    passes_size_filter = 100 * min_size >= likeness.min_percent * max_size
    hamming_distance = _parity_hamming_distance(centre.parity, member.parity, likeness)
    passes_bitmap_filter = (100 + likeness.min_percent) * hamming_distance <= (
        100 - likeness.min_percent
    ) * (min_size + max_size)
    edges = (
        centres.join(members, ["bucket", "slice"])
        .where(F.when(is_new_pair & passes_size_filter, passes_bitmap_filter))
        .select(
            F.least(centre.doc_id, member.doc_id).alias("centre"),
            F.greatest(centre.doc_id, member.doc_id).alias("doc_id"),
            F.sort_array(F.array(centre.group, member.group)).alias("groups"),
            (hamming_distance / (min_size + max_size)).alias("distance"),
        )
    )
    salted_edges = edges.distinct().withColumn(
        "lane", F.pmod(F.xxhash64("centre", "doc_id"), F.lit(_BREADTH))
    )
    edges_per_salt = num_centres // _BREADTH + 1
    top_edges = top_n_per_group(
        salted_edges,
        ["groups", "lane"],
        edges_per_salt,
        ["distance", "centre", "doc_id"],
    )
    return top_edges.withColumn("more_wait", F.col("position") == edges_per_salt)


def _parity_hamming_distance(
    first: Column, second: Column, likeness: SimilarityConfig
) -> Column:
    """Return a lower bound on the symmetric difference size of two shingle sets, which must pass the size filter."""
    width = F.least(F.size(first), F.size(second))
    max_folds = 1 << (-(-100 // likeness.min_percent) - 1).bit_length()

    def count_differing_bits(index: Column) -> Column:
        word = first[index].bitwiseXOR(second[index])
        for fold in range(1, max_folds):
            offset = index + fold * width
            word = word.bitwiseXOR(
                F.coalesce(F.get(first, offset), F.get(second, offset), F.lit(0))
            )
        return F.bit_count(word)

    return array_sum(F.transform(F.sequence(F.lit(0), width - 1), count_differing_bits))


def _verify_edges(
    edges: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id`` and ``centre`` for the edges whose exact Jaccard similarity meets the threshold."""

    @F.arrow_udf("boolean")
    def is_similar(centre_batch: pa.Array, member_batch: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=4)(likeness.shingles)
        pairs = zip(centre_batch.to_pylist(), member_batch.to_pylist())
        return pa.array(
            [
                likeness.links(get_shingles(first), get_shingles(second))
                for first, second in pairs
            ],
            pa.bool_(),
        )

    centre_texts = texts.toDF("centre", "centre_text")
    pairs = (
        edges.select("doc_id", "centre")
        .join(texts, "doc_id")
        .join(centre_texts, "centre")
    )
    return pairs.where(is_similar("centre_text", "text")).select("doc_id", "centre")
