"""Tests for line-level deduplication against Python and SQL reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from tests.comparing import assert_same_table, physical_plan
from tests.llm.building import (
    documents,
    has_clashing_columns,
    run_sql,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.line_dedup import (
    LineDedupConfig,
    apply_bitmaps,
    drop_shared_lines,
    build_keep_bitmaps,
)

FOOTER = "Subscribe to our letter for more stories"


def reference_dedup(rows, config):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else []:
            ids_by_key[normalize_line(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = []
        seen = set()
        for line in lines:
            key = normalize_line(line)
            is_shared = (
                doc_id is not None
                and len(key) >= config.min_chars
                and len(ids_by_key[key]) >= config.min_documents
            )
            canonical_id = (max if config.largest_id_first else min)(
                ids_by_key[key], default=None
            )
            if not is_shared or (
                doc_id == canonical_id and not (config.only_once and key in seen)
            ):
                kept_lines.append(line)
            seen.add(key)
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def collect_dedup_results(df):
    return Counter(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in df.collect()
    )


@pytest.mark.parametrize(
    "rule",
    [LineDedupConfig(), LineDedupConfig(3, 2, largest_id_first=False, only_once=True)],
)
def test_matches_reference_on_skewed_random_data_and_edge_cases(spread_out, rule):
    rng = random.Random(1)
    pool = [f"{n:03d} a line that is long enough to count, É" for n in range(150)]
    pool += [
        "",
        "short",
        "x" * 39,
        "x" * 40,
        "é" * 39,
        "É" * 40,
        "é" * 40,
        f"\t{FOOTER.upper()} \r",
        *[FOOTER] * 80,
    ]
    rows = [
        (n, "\n".join(rng.choices(pool, k=rng.randrange(1, 9))))
        for n in range(-20, 230)
    ]
    rows += [
        rows[0],
        rows[0],
        (rows[1][0], f"other\n{FOOTER}"),
        (None, FOOTER),
        (300, None),
        (301, ""),
    ]
    rows += [
        (-99, "\n".join([FOOTER, "own"] * 20_000)),
        (302, f"{FOOTER}\nown\n{FOOTER}\n"),
    ]
    assert collect_dedup_results(
        drop_shared_lines(documents(spread_out, rows), rule)
    ) == Counter(reference_dedup(rows, rule))


def test_threshold_counts_distinct_documents_not_occurrences(spark):
    rare_line = FOOTER[::-1]
    rows = [
        (n, f"a\n{FOOTER}\n{FOOTER}\n{rare_line}\n{rare_line}") for n in range(4)
    ] + [(4, FOOTER)]
    docs = with_conflicting_columns(documents(spark, rows + rows[:1]), "n_lines")
    bitmaps = build_keep_bitmaps(docs)
    assert {row.doc_id: row.flips for row in bitmaps.collect()} == dict.fromkeys(
        range(4), [1, 3]
    )
    assert "rangepartitioning" in physical_plan(
        bitmaps
    ) and "Python" not in physical_plan(bitmaps)
    result = apply_bitmaps(docs, bitmaps).collect()
    assert {row.text for row in result} == {f"a\n{rare_line}\n{rare_line}", FOOTER}
    assert all(has_clashing_columns(row) and row.n_lines in (1, 5) for row in result)
    assert (
        apply_bitmaps(documents(spark, [(0, "x\ny\nz\nchanged")]), bitmaps)
        .first()
        .n_dropped
        == 0
    )


def test_handles_empty_input(spark):
    assert drop_shared_lines(documents(spark, [])).collect() == []


def test_sample_documents_match_sql(spark, samples):
    expected = run_sql(queries.SHARED_LINE_REMOVAL_SQL, samples / "sf0.01", "documents")
    assert_same_table(
        queries.shared_line_removal(spark, str(samples / "sf0.01")).toArrow(), expected
    )
