"""Test quality metrics against plain Python, and filtering against synthetic and labelled documents."""

import math
from collections import Counter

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
from tillroll.llm import quality, queries

CLEAN_DOCS = [
    (n, generate_text(n, 60 + 20 * n, lang), lang)
    for n, lang in enumerate(["en", "de"] * 12)
]
# Synthetic, deliberately corrupted text.
LOW_QUALITY_DOCS = [
    (100, generate_text(100, 300).upper()),
    (101, " | ".join(generate_text(101, 100).split())),
    (102, "### ".join(generate_text(102, 100).split())),
    (103, " ".join(str(n**3) for n in range(200))),
    (104, " ".join(word for word in generate_text(104, 600).split() if len(word) > 5)),
    (105, "buy it now " * 40),
    (106, generate_text(106, 49)),
]
EDGE_CASE_DOCS = [
    (200, None, None, None),
    (201, ""),
    (202, " \n\t\n \n"),
    (203, "a a a"),
    (204, "a a a a"),
    (205, "a b c\x0bd\x0ca\rb\tc x a\xa0b c"),
    (206, "x\n \nx\n \nx \nÉ😀 <b>&"),
    (None, generate_text(207, 200), None),
    (208, generate_text(208, 200), "rare"),
    (208, generate_text(208, 200), "rare"),
    (209, generate_text(209, 150_000)),
]


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        base_failed,
    )


def get_metrics(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
        row.base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    return quality.build_language_references(
        documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS)
    )


def test_metrics_and_flags_for_clean_low_quality_and_edge_case_docs(spark, references):
    docs_df = with_conflicting_columns(
        documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS), "kept"
    )
    rows = quality.with_quality(docs_df, references).collect()
    assert len(rows) == len(CLEAN_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS)
    assert all(
        get_metrics(row) == reference_metrics(row.text) and has_clashing_columns(row)
        for row in rows
    )
    assert Counter(row.doc_id for row in rows if row.kept) == Counter(
        [*range(len(CLEAN_DOCS)), None, 208, 208, 209]
    )
    without_function_words = next(row for row in rows if row.doc_id == 104)
    assert (
        without_function_words.char_distance
        < 0.1
        < 0.33
        < without_function_words.word_distance
    )


def test_references_contain_function_words_for_languages_with_enough_text(references):
    by_lang = {row.lang: row for row in references.collect()}
    assert set(by_lang) == {"en", "de", None}
    assert set(by_lang["de"].common_words[:8]) == set(
        "der die und den von zu das mit".split()
    )
    assert by_lang[None].common_words is None and sum(
        by_lang[None].char_shares
    ) == pytest.approx(1)


def test_filtering_preserves_columns_without_shuffling_text(spark, references):
    docs_df = with_conflicting_columns(
        documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS), "kept", "n_words"
    )
    filtered_df = quality.drop_low_quality(docs_df, references)
    rows = filtered_df.collect()
    assert filtered_df.columns == docs_df.columns and all(
        has_clashing_columns(row, "kept", "n_words") for row in rows
    )
    assert sorted(row.doc_id for row in rows) == list(range(len(CLEAN_DOCS)))
    assert "hashpartitioning" not in physical_plan(
        filtered_df
    ) and "Python" not in physical_plan(filtered_df)


def test_empty_input(spark):
    assert quality.drop_low_quality(documents(spark, [])).collect() == []


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    actual = (
        spark.range(1)
        .select(
            *(quality.jensen_shannon_distance(F.lit(a), F.lit(b)) for a, b in pairs)
        )
        .first()
    )
    assert list(actual) == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_sample_documents_match_reference_metrics_and_labels(spark, samples):
    directory = str(samples / "sf0.01")
    docs_df, labels_df = (
        queries.read_table(spark, directory, name) for name in ("documents", "labels")
    )
    rows = (
        queries.document_quality(spark, directory)
        .join(docs_df, "doc_id")
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert all(get_metrics(row) == reference_metrics(row.text) for row in rows)
    confusion = Counter((row.quality, row.kept) for row in rows if not row.base_failed)
    assert (
        confusion[1, False] <= 0.005 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )
