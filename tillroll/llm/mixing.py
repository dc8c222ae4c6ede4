"""Resampling of sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Among all document sampling rates that meet every source's token target, entropy balancing picks those closest
in relative entropy to sampling each document once. The rates have the form

    rate = min(max_copies, exp(multiplier * size ** length_tilt))

with one multiplier per source. The multipliers minimise a convex dual whose gradient is sampled tokens minus
target tokens. Each document has one source, so the Hessian is diagonal and a Newton step is one aggregation.
Everything runs in the JVM, no per-source or per-document data is collected to the driver, and no text is shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import pack_into_struct, unique_column_name, word_count
from tillroll.operators.keys import join_null_safe
from tillroll.operators.ordering import with_positions, with_running_totals
from tillroll.workspace import ScratchSpace, stored

_TOLERANCE = 1e-4
_MAX_STEPS = 100
_MAX_BROADCAST_BYTES = 32 << 20
_PLAN_ROW_BYTES = 64


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    The mix has ``scale`` times the corpus token count and at most ``max_copies`` copies of any document.
    ``length_tilt`` controls how divergence from the corpus is measured. At 1 it is measured in documents, so
    resampling mostly affects long documents and drops or duplicates as few as possible. At 0 it is measured in
    tokens, so all documents in a source share one sampling rate and the length distribution is preserved.
    """

    scale: float = 1.0
    max_copies: int = 3
    length_tilt: float = 0.5

    def __post_init__(self) -> None:
        if self.scale < 0 or self.max_copies < 1 or not 0 <= self.length_tilt <= 1:
            raise ValueError(
                "scale can't be negative, max_copies is 1 or more and length_tilt is from 0 to 1"
            )


def document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialise ``doc_id``, ``source`` and ``size`` for each row. ``size`` defaults to the word count."""
    return stored(docs.select("doc_id", "source", _size(size).alias("size")), "sizes")


def assign_cyclic_weights(
    sizes: DataFrame, weight_cycle: tuple[float, ...]
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources in code point order, nulls last."""
    sources = with_positions(
        sizes.select("source").distinct(), [F.asc_nulls_last("source")], "long"
    )
    weight = F.lit([float(value) for value in weight_cycle])[
        (F.col("position") - 1) % len(weight_cycle)
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return one row per ``source``: ``source_size``, ``target``, and the ``multiplier`` and ``cutoff`` that meet it.

    ``sizes`` comes from ``document_sizes``; ``weights`` has ``source`` and ``weight``. Tokens are allocated by
    weight, with each target capped at ``max_copies`` times the source size and the excess redistributed.
    Null is treated as a regular source. Sources without a positive weight get no tokens; duplicate weights are summed.
    """
    with ScratchSpace() as scratch:
        histogram = scratch.store(
            sizes.groupBy("source", "size").agg(F.sum("size").alias("tokens")), "cells"
        )
        solution = _solve_dual(
            histogram,
            _allocate_targets(histogram, weights, config, scratch),
            config,
            scratch,
        )
        plan = solution.select("source", "source_size", "target", "multiplier")
        return stored(
            join_null_safe(
                plan, _compute_cutoffs(sizes, plan, config), ["source"], "left"
            ),
            "mix",
        )


def with_copies(
    docs: DataFrame,
    plan: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, the tilted sampling ``rate`` and its rounded value, ``copies``.

    ``config`` and ``size`` must match those used to build the plan. Each source then deviates from its target by
    at most half its longest document. Rows with the same id (null or not), source and size get the same number of
    copies and count as one combined document for that bound. Rows of size 0, such as null or empty texts, get no
    copies. The result is deterministic regardless of row order or partitioning.
    """
    plan_col_name = unique_column_name(docs, "plan")
    source_plan = F.col(plan_col_name)
    docs_with_rates = _join_by_source(
        docs.withColumn("size", _size(size)), plan, plan_col_name
    ).withColumns(
        {
            "source_size": source_plan.source_size,
            "target": source_plan.target,
            "rate": _sampling_rate(source_plan.multiplier, config),
        }
    )
    round_up = F.coalesce(_sampling_priority() <= source_plan.cutoff, F.lit(False))
    return docs_with_rates.withColumn(
        "copies", (F.floor("rate") + round_up.cast("int")).cast("int")
    ).drop(plan_col_name)


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Resample the documents, emitting each row unchanged the number of times computed by ``with_copies``."""
    packed_docs = docs.select(
        "doc_id", "source", _size(size).alias("size"), F.struct("*").alias("document")
    )
    docs_with_copies = with_copies(packed_docs, plan, config, F.col("size"))
    return docs_with_copies.select(
        "document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("document.*")


def _size(size: Column | None) -> Column:
    return (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )


def _length_weight(config: MixConfig) -> Column:
    return F.pow("size", F.lit(config.length_tilt))


def _sampling_rate(multiplier: Column, config: MixConfig) -> Column:
    capped_rate = F.least(
        F.exp(multiplier * _length_weight(config)), F.lit(float(config.max_copies))
    )
    return F.when((F.col("size") > 0) & multiplier.isNotNull(), capped_rate).otherwise(
        0.0
    )


def _join_by_source(df: DataFrame, sources: DataFrame, struct_name: str) -> DataFrame:
    """Left-join a materialised per-source table as a struct. If it is too large to broadcast, Spark handles the skew."""
    lookup = pack_into_struct(sources, struct_name)
    num_sources, name_bytes = sources.agg(
        F.count("*"), F.sum(F.octet_length("source"))
    ).first()
    if num_sources * _PLAN_ROW_BYTES + (name_bytes or 0) <= _MAX_BROADCAST_BYTES:
        lookup = F.broadcast(lookup)
    return df.join(
        lookup, F.col("source").eqNullSafe(F.col(struct_name).source), "left"
    )


def _allocate_targets(
    histogram: DataFrame, weights: DataFrame, config: MixConfig, scratch: ScratchSpace
) -> DataFrame:
    """Allocate token targets by water-filling: each source gets its weight times a common level, capped at its limit.

    Sources saturate in order of limit / weight. Assuming any prefix of that order is saturated gives a lower bound
    on the true level. The correct prefix attains it, so the level is the maximum over all prefixes.
    """
    mean_tilt = F.try_divide(
        F.sum(F.col("tokens") * _length_weight(config)), F.sum("tokens")
    )
    sources = histogram.groupBy("source").agg(
        F.sum("tokens").alias("source_size"), F.round(mean_tilt, 3).alias("mean_tilt")
    )
    source_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = scratch.store(
        join_null_safe(sources, source_weights, ["source"], "left").fillna(
            0.0, "weight"
        ),
        "sources",
    )

    limit = F.when(
        F.col("weight") > 0, F.col("source_size") * config.max_copies
    ).otherwise(0)
    reverse_saturation_order = [
        F.try_divide(limit, "weight").desc_nulls_last(),
        "source",
    ]
    measures = {"limit": limit, "weight": F.col("weight"), "size": F.col("source_size")}
    remaining_budget = config.scale * F.col("all_size") - (
        F.col("all_limit") - F.col("running_limit")
    )
    running_totals = with_running_totals(sources, reverse_saturation_order, measures)
    (level,) = running_totals.agg(
        F.max(F.try_divide(remaining_budget, "running_weight"))
    ).first()
    return sources.withColumn(
        "target", F.least(limit.cast("double"), F.col("weight") * (level or 0.0))
    )


def _solve_dual(
    histogram: DataFrame, targets: DataFrame, config: MixConfig, scratch: ScratchSpace
) -> DataFrame:
    """Solve for all source multipliers at once with Newton's method. ``low`` and ``high`` bracket each multiplier."""
    target_ratio = F.try_divide("target", "source_size")
    # The dual has no finite minimum for a source whose target is zero or at its cap.
    boundary_multiplier = F.when(F.col("target") == 0, -math.inf).when(
        target_ratio >= config.max_copies, math.inf
    )
    initial_state = targets.select(
        "source",
        "source_size",
        "target",
        F.coalesce(boundary_multiplier, F.log(target_ratio) / F.col("mean_tilt")).alias(
            "multiplier"
        ),
        F.least(F.log(target_ratio), F.lit(0.0)).alias("low"),
        F.greatest(F.log(target_ratio), F.lit(0.0)).alias("high"),
        boundary_multiplier.isNotNull().alias("solved"),
    )
    state = scratch.store(initial_state, "multipliers")
    for _ in range(_MAX_STEPS):
        if state.filter(~F.col("solved")).isEmpty():
            return state
        state = scratch.replace(
            state, _newton_step(histogram, state, config), "multipliers"
        )
    raise ArithmeticError(f"the mix was not balanced after {_MAX_STEPS} steps")


def _newton_step(
    histogram: DataFrame, state: DataFrame, config: MixConfig
) -> DataFrame:
    """Apply a Newton step to each unconverged multiplier, falling back to bisection if it would leave the bracket."""
    multiplier = F.col("multiplier")
    rate = _sampling_rate(multiplier, config)
    target_share = rate * F.col("tokens") / F.col("target")
    derivatives = (
        join_null_safe(histogram, state.filter(~F.col("solved")), ["source"])
        .groupBy("source")
        .agg(
            (_deterministic_sum(target_share) - 1).alias("gradient"),
            _deterministic_sum(
                F.when(rate < config.max_copies, target_share * _length_weight(config))
            ).alias("curvature"),
        )
    )
    gradient = F.col("gradient")
    converged = F.col("solved") | (F.abs(gradient) <= _TOLERANCE)
    low = F.when(gradient < 0, multiplier).otherwise(F.col("low"))
    high = F.when(gradient > 0, multiplier).otherwise(F.col("high"))
    candidate = multiplier - F.try_divide(gradient, "curvature")
    next_multiplier = (
        F.when(converged, multiplier)
        .when((low < candidate) & (candidate < high), candidate)
        .otherwise((low + high) / 2)
    )
    joined = join_null_safe(state, derivatives, ["source"], "left")
    return joined.withColumns(
        {"multiplier": next_multiplier, "low": low, "high": high, "solved": converged}
    ).select(state.columns)


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so the result is independent of summation order and exactly reproducible across runs."""
    return F.sum(values.cast("decimal(38,16)")).cast("double")


def _sampling_priority() -> Column:
    """Return a row's priority for an extra copy (lowest first), or null if its rate is an integer.

    Uses Pareto sampling (Rosén, 1997): the inclusion probability approximates the fractional part of the rate.
    """
    uniform_draw = (F.pmod(F.xxhash64("doc_id", "size"), F.lit(2**52)) + 0.5) / 2**52
    fraction = F.col("rate") - F.floor("rate")
    return F.try_divide(uniform_draw * (1 - fraction), (1 - uniform_draw) * fraction)


def _compute_cutoffs(sizes: DataFrame, plan: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the per-source priority cutoff for rounding up that brings the token count closest to the target."""
    sizes_with_rates = _join_by_source(sizes, plan, "plan").withColumn(
        "rate", _sampling_rate(F.col("plan.multiplier"), config)
    )
    tokens_by_priority = sizes_with_rates.groupBy(
        "source", "plan.target", _sampling_priority().alias("priority")
    ).agg(
        F.sum("size").alias("extra"),
        F.sum(F.col("size") * F.floor("rate")).alias("sure"),
    )
    measures = {"extra": F.col("extra"), "sure": F.col("sure")}
    running_totals = with_running_totals(
        tokens_by_priority, [F.asc_nulls_last("priority")], measures, by=["source"]
    )
    within_target = F.col("all_sure") + F.col("running_extra") - F.col(
        "extra"
    ) / 2 <= F.col("target")
    return (
        running_totals.filter(within_target)
        .groupBy("source")
        .agg(F.max("priority").alias("cutoff"))
    )
