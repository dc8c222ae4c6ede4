"""Document quality filtering based on distance from per-language reference distributions.

Each document's character-class and common-word histograms are compared with reference histograms using
Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint). The references are learned from a
corpus. Everything runs in the JVM, and no document text is shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import (
    WHITE_SPACE,
    let,
    split_lines,
    null_to_empty,
    pack_into_struct,
    unique_column_name,
    array_sum,
    split_words,
)
from tillroll.operators.ordering import descending_by, top_n_per_group
from tillroll.workspace import ScratchSpace, stored

SYMBOLS = r"#*$%&|<>"
CHAR_CLASSES = (
    "white space",
    "letters but capitals",
    "capitals",
    "symbols",
    "digits and punctuation",
    "others",
)
_MARKED_CLASSES = (r"\p{Lu}\p{Lt}", SYMBOLS, rf"\p{{N}}\p{{P}}&&[^{SYMBOLS}]")
_WINDOW_WORDS = 3
# Function words characterize a language's prose, and they are short.
_LONGEST_COMMON_WORD = 6
_MAX_BROADCAST_WORDS = 100_000


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` in repeated trigrams.
    Histograms of short texts are noisy, so each distance applies only from its ``min_*_to_compare`` length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.19
    min_chars_to_compare: int = 200
    max_word_distance: float = 0.33
    min_words_to_compare: int = 150


def build_language_references(
    docs: DataFrame, num_common_words: int = 16, min_documents: int = 10
) -> DataFrame:
    """Compute ``char_shares`` (over ``CHAR_CLASSES``), ``common_words`` and ``word_shares`` for each ``lang``.

    All documents are weighted equally, regardless of length. Each character-class share is the median of the
    per-document shares rounded to three decimals, so it is robust to a minority of low-quality documents.
    Languages with fewer than ``min_documents`` non-empty texts are omitted. The row with a null ``lang`` holds
    the corpus-wide character shares and no word statistics.
    """
    texts = docs.filter(F.octet_length("text") > 0).select("lang", "text")
    with ScratchSpace() as scratch:
        char_references = _build_char_references(texts, scratch).filter(
            F.col("documents") >= min_documents
        )
        joined = char_references.join(
            _rank_common_words(texts, num_common_words), "lang", "left"
        )
        word_shares = F.transform(
            "ranked.weight", lambda weight: weight.cast("double") / F.col("documents")
        )
        word_columns = [
            F.col("ranked.word").alias("common_words"),
            word_shares.alias("word_shares"),
        ]
        return stored(joined.select("lang", "char_shares", *word_columns), "references")


def with_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document. ``references`` are learned from ``docs`` if omitted.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``)
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line
    * ``n_repeat_words``: words covered by a trigram that occurs more than once
    * ``base_failed``: too few words, or too many repeated words
    * ``char_distance`` and ``word_distance``: null if the text is too short or there is no reference

    A null or empty text has zero counts and fails the base rules. A document whose language is null or has
    no reference is compared only with the corpus-wide character shares. A distance equal to its threshold
    passes. Rows are evaluated independently, so duplicate rows and null ids need no special handling.
    """
    if references is None:
        references = build_language_references(docs)
    fallback = references.filter(F.col("lang").isNull()).select("char_shares").first()
    reference_col = unique_column_name(docs, "reference")
    reference = F.col(reference_col)
    lookup = pack_into_struct(references, reference_col)
    if (
        references.select(F.explode_outer("common_words")).count()
        <= _MAX_BROADCAST_WORDS
    ):
        lookup = F.broadcast(lookup)

    char_shares = F.coalesce(
        reference.char_shares,
        F.lit(fallback and fallback.char_shares).cast("array<double>"),
    )
    metrics_struct = _compute_metrics(
        null_to_empty("text"), char_shares, reference, thresholds
    )
    # The explode blocks predicate pushdown, which would inline the whole expression into every filter on its fields.
    metrics_col = unique_column_name(docs, "measures")
    scored = docs.join(lookup, F.col("lang") == reference.lang, "left")
    scored = scored.withColumn(metrics_col, F.explode(F.array(metrics_struct)))
    metrics = {
        field: F.col(metrics_col)[field]
        for field in scored.schema[metrics_col].dataType.names
    }

    too_repetitive = (
        100 * metrics["n_repeat_words"]
        > thresholds.max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < thresholds.min_words) | too_repetitive
    is_outlier = (metrics["char_distance"] > thresholds.max_char_distance) | (
        metrics["word_distance"] > thresholds.max_word_distance
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~F.coalesce(is_outlier, F.lit(False)),
    }
    return scored.withColumns(metrics | flags).drop(reference_col, metrics_col)


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that pass ``with_quality``, with their original columns unchanged."""
    scored = with_quality(
        docs.select("lang", "text", F.struct("*").alias("document")),
        references,
        thresholds,
    )
    return scored.filter("kept").select("document.*")


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the Jensen-Shannon distance between two probability arrays, each summing to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    divergence = (
        array_sum(
            F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p)),
            "double",
        )
        / 2
    )
    return F.sqrt(F.abs(divergence))


def _compute_metrics(
    text: Column, char_shares: Column, reference: Column, thresholds: QualityThresholds
) -> Column:
    def build_struct(words: Column, char_counts: Column) -> Column:
        char_distance = jensen_shannon_distance(
            _normalize_counts(char_counts), char_shares
        )
        word_distance = jensen_shannon_distance(
            _word_frequencies(words, reference.common_words),
            _append_remainder(reference.word_shares),
        )
        can_compare_words = reference.common_words.isNotNull() & (
            F.size(words) >= max(1, thresholds.min_words_to_compare)
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.length(text) - char_counts[CHAR_CLASSES.index("white space")])
            .cast("long")
            .alias("word_chars"),
            char_counts[CHAR_CLASSES.index("symbols")].cast("long").alias("n_symbols"),
            _count_duplicate_lines(text).alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
            F.when(
                F.length(text) >= max(1, thresholds.min_chars_to_compare), char_distance
            ).alias("char_distance"),
            F.when(can_compare_words, word_distance).alias("word_distance"),
        )

    return let(
        split_words(text),
        lambda words: let(
            _char_counts(text), lambda counts: build_struct(words, counts)
        ),
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split_lines(text), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ).cast("long")


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams: sort by numeric hash to find the few candidates, then verify them by text."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        def match_neighbors(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda x, i: key(x).isin(
                    [key(F.get(ordered, i + offset)) for offset in (-1, 1)]
                ),
            )

        return let(F.sort_array(items), match_neighbors)

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: start - F.get(starts, index - 1)
        )
        return array_sum(
            F.transform(gaps, lambda gap: F.least(gap, F.lit(_WINDOW_WORDS)))
        )

    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    packed_hashes = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start
    )
    candidates = find_duplicates(packed_hashes, lambda packed: F.shiftright(packed, 32))
    starts = F.transform(candidates, lambda packed: packed.bitwiseAND(0xFFFFFFFF))
    ngrams = F.transform(
        starts,
        lambda i: F.struct(F.concat_ws(" ", *get_ngram(i)).alias("key"), i.alias("at")),
    )
    repeated_starts = F.sort_array(find_duplicates(ngrams, lambda ngram: ngram.key).at)
    return F.when(
        F.size(words) > _WINDOW_WORDS, let(repeated_starts, count_covered_words)
    ).otherwise(0)


def _char_counts(text: Column) -> Column:
    """Count characters in each of ``CHAR_CLASSES``. The most common are stripped first to reduce regex scanning."""

    def count_classes(remaining: Column, marked: Column) -> Column:
        space_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
        whitespace = F.array(
            space_count + F.length(F.regexp_replace(remaining, r"\S+", ""))
        )
        counts = F.array(
            *(
                F.length(F.regexp_replace(marked, f"[^[{pattern}]]+", ""))
                for pattern in _MARKED_CLASSES
            )
        )
        return F.concat(
            _append_remainder(whitespace, F.length(text) - F.length(marked)),
            _append_remainder(counts, F.length(marked)),
        )

    def strip_and_count(remaining: Column) -> Column:
        return let(
            F.regexp_replace(remaining, r"[\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+", ""),
            lambda marked: count_classes(remaining, marked),
        )

    return let(F.regexp_replace(text, "[a-z ]+", ""), strip_and_count)


def _word_frequencies(words: Column, vocabulary: Column) -> Column:
    counts = let(
        F.filter(words, lambda word: F.array_contains(vocabulary, word)),
        lambda matches: F.transform(
            vocabulary,
            lambda word: F.size(matches) - F.size(F.array_remove(matches, word)),
        ),
    )
    return _normalize_counts(_append_remainder(counts, F.size(words)))


def _append_remainder(values: Column, total: Column | float = 1.0) -> Column:
    """Append the absolute difference between ``total`` and the sum of ``values``."""
    return let(
        values.cast("array<double>"),
        lambda arr: F.array_append(arr, F.abs(total - array_sum(arr, "double"))),
    )


def _normalize_counts(counts: Column) -> Column:
    return let(
        counts,
        lambda arr: F.transform(
            arr, lambda count: F.try_divide(count, array_sum(arr, "double"))
        ),
    )


def _build_char_references(texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    shares = texts.select(
        "lang",
        F.posexplode(_normalize_counts(_char_counts(F.col("text")))).alias(
            "class", "share"
        ),
    )
    histogram = scratch.store(
        shares.groupBy("lang", "class", F.round("share", 3).alias("share")).count(),
        "classes",
    )
    corpus_histogram = histogram.withColumn("lang", F.lit(None))
    class_ids = range(len(CHAR_CLASSES))
    medians = [
        F.percentile(
            F.when(F.col("class") == class_id, F.col("share")), 0.5, F.col("count")
        )
        for class_id in class_ids
    ]
    return (
        histogram.filter(F.col("lang").isNotNull())
        .unionByName(corpus_histogram)
        .groupBy("lang")
        .agg(
            (F.sum("count") / len(class_ids)).alias("documents"),
            F.array(*medians).alias("char_shares"),
        )
        .withColumn("char_shares", _normalize_counts(F.col("char_shares")))
    )


def _rank_common_words(texts: DataFrame, top_n: int) -> DataFrame:
    """Return each language's top short words in ``ranked``, weighted by summed per-document relative frequency.

    Frequencies are scaled by 1e9 and summed as integers, so the result does not depend on summation order.
    """
    tokenized = texts.filter(F.col("lang").isNotNull()).select(
        "lang", split_words("text").alias("words")
    )
    weights = (
        tokenized.select(
            "lang",
            F.try_divide(F.lit(1e9), F.size("words")).cast("long").alias("weight"),
            "words",
        )
        .select("lang", "weight", F.explode_outer("words").alias("word"))
        .filter(F.length("word") <= _LONGEST_COMMON_WORD)
        .groupBy("lang", "word")
        .agg((F.sum("weight") / 1e9).alias("weight"))
    )
    top_words = top_n_per_group(
        weights, ["lang"], top_n, descending_by("weight", "word")
    )
    ranked = F.sort_array(F.collect_list(F.struct("position", "word", "weight")))
    return top_words.groupBy("lang").agg(ranked.alias("ranked"))
