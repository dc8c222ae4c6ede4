"""Exact corpus token statistics, computed from a histogram of document lengths in tokens.

The corpus is tokenized once and only per-length counts are shuffled. Suffix sums over the histogram then give
totals, quantiles and truncation losses for any context limit without rescanning the text.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bpe import Ranks, with_token_ids
from tillroll.operators.ordering import with_running_totals
from tillroll.workspace import ScratchSpace


def length_histogram(
    docs: DataFrame, ranks: Ranks, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count documents (``n_documents``) by ``group_cols`` and length in tokens (``n_tokens``).

    A null or empty text has length 0. Duplicate rows are counted, and null keys form their own group.
    """
    encoded = with_token_ids(docs.select(*group_cols, "text"), ranks)
    length = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.groupBy(*group_cols, length).agg(F.count("*").alias("n_documents"))


def length_profile(histogram: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add suffix sums and derived statistics to a length histogram, or to a union of histograms.

    * ``documents_from`` and ``tokens_from``: document and token counts for documents of at least this length
    * ``total_documents`` and ``total_tokens``: totals for the group
    * ``quantile``: the fraction of documents that fit in a context of this length
    * ``truncated_tokens``: the tokens that remain if every document is truncated to this length
    """
    length = F.col("n_tokens")
    doc_count = F.col("n_documents")
    with ScratchSpace() as scratch:
        merged = scratch.store(
            histogram.groupBy(*group_cols, length).agg(
                F.sum(doc_count).alias("n_documents")
            ),
            "lengths",
        )
        measures = {"documents": doc_count, "tokens": doc_count * length}
        suffix_sums = with_running_totals(merged, [length.desc()], measures, group_cols)
    return suffix_sums.select(
        *group_cols,
        length,
        doc_count,
        F.col("running_documents").alias("documents_from"),
        F.col("running_tokens").alias("tokens_from"),
        F.col("all_documents").alias("total_documents"),
        F.col("all_tokens").alias("total_tokens"),
        F.expr(
            "(all_documents - running_documents + n_documents) / all_documents"
        ).alias("quantile"),
        F.expr("all_tokens - running_tokens + running_documents * n_tokens").alias(
            "truncated_tokens"
        ),
    )


def length_quantiles(
    profile: DataFrame, percentiles: Sequence[float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """For each ``percent``, return the smallest length ``n_tokens`` covering at least that percentage of documents."""
    percentile_array = F.lit([Decimal(str(percent)) for percent in percentiles]).cast(
        "array<decimal(12,9)>"
    )
    cumulative_docs = (
        F.col("total_documents") - F.col("documents_from") + F.col("n_documents")
    )
    return (
        profile.withColumn("percent", F.explode(percentile_array))
        .filter(100 * cumulative_docs >= F.col("percent") * F.col("total_documents"))
        .groupBy(*group_cols, F.col("percent").cast("double").alias("percent"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncation_losses(
    profile: DataFrame, context_limits: Sequence[int], group_cols: Sequence[str] = ()
) -> DataFrame:
    """For each ``context_limit``, count ``cut_documents``, ``lost_tokens`` and the remaining ``truncated_tokens``."""
    limit = F.col("context_limit")
    over_limit = (F.col("n_tokens") > limit).cast("long")
    long_docs = F.max(over_limit * F.col("documents_from"))
    long_doc_tokens = F.max(over_limit * F.col("tokens_from"))
    lost_tokens = long_doc_tokens - long_docs * limit
    return (
        profile.withColumn(
            "context_limit", F.explode(F.lit(list(context_limits)).cast("array<long>"))
        )
        .groupBy(*group_cols, limit)
        .agg(
            long_docs.alias("cut_documents"),
            lost_tokens.alias("lost_tokens"),
            (F.max("total_tokens") - lost_tokens).alias("truncated_tokens"),
        )
    )
