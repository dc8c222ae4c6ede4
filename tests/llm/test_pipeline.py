"""Tests for each pipeline stage on edge-case rows, and for the full pipeline on synthetic data."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.building import (
    documents,
    has_clashing_columns,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.test_recovery import lose_executor_data
from tillroll import workspace
from tillroll.llm import bpe

FOOTER = "Subscribe to our letter and never miss a story."
OUTPUT_NAMES = ("kept", "n_lines", "size", "copies", "decoded")


def test_applies_all_stages_despite_executor_data_loss_after_each_write(
    spark, tmp_path, monkeypatch
):
    def write_then_lose_executor_data(df, path, original_write=workspace._written):
        written_df = original_write(df, path)
        lose_executor_data(spark)
        return written_df

    monkeypatch.setattr(workspace, "_written", write_then_lose_executor_data)
    clean_texts = {n: generate_text(n, 200) for n in range(60)}
    rows = [
        (n, f"{text}\n{FOOTER}", "en", "abc"[n % 3]) for n, text in clean_texts.items()
    ]
    # Add synthetic low-quality documents, an exact duplicate and a near duplicate.
    rows += [
        (-1, generate_text(99, 200).upper(), "en", "c"),
        (-2, "short", "en", "c"),
        (-3, None, None, None),
    ]
    rows += [
        (100, clean_texts[2], "en", "c"),
        (101, f"{clean_texts[5]} And more.", "en", "c"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokens_by_id = {rank: token for token, rank in bpe.load_ranks().items()}
    words_per_source = Counter()
    for row in result:
        text = bpe.decode_ids(row.token_ids, tokens_by_id).decode()
        assert text == clean_texts[row.doc_id] + (
            f"\n{FOOTER}" if row.doc_id == 59 else ""
        )
        assert (row.n_chars, row.n_tokens, row.round_trip) == (
            len(text),
            len(row.token_ids),
            True,
        )
        words_per_source[row.source] += len(split_words(text))
    assert words_per_source == pytest.approx({"a": 2000, "b": 4000, "c": 6000}, abs=110)
    assert {2, 5, 59} <= {row.doc_id for row in result}


def test_interrupted_build_resumes_at_first_incomplete_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def make_stage(condition):
        return lambda spark, docs, sf_dir: docs.filter(condition)

    for name in ("tables", "others"):
        documents(spark, [(n, "text") for n in range(5)]).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    args = [f"{tmp_path}/tables", f"{tmp_path}/mix"]
    failing_stage = make_stage("doc_id / (doc_id - doc_id) > 0")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_stage("doc_id > 0")), ("second", failing_stage)],
    )
    assert corpus_pipeline.main(args) == 1
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", make_stage("doc_id < 3"))],
    )
    assert corpus_pipeline.main(args) == 0
    assert capsys.readouterr().out.splitlines() == ["first: 4 rows", "second: 2 rows"]
    with pytest.raises(FileExistsError):
        corpus_pipeline.build(spark, f"{tmp_path}/others", f"{tmp_path}/mix")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, name, stage):
    dup_row = (3, generate_text(1, 80))
    rows = [
        (1, None, None, None),
        (2, ""),
        dup_row,
        dup_row,
        (None, generate_text(2, 80)),
        (4, generate_text(3, 50_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), *OUTPUT_NAMES)
    result_df = stage(spark, docs, "")
    result_rows = result_df.collect()
    dropped_ids = {
        "quality_rules": [1, 2],
        "near_dedup": [3],
        "source_mixing": [1, 2],
    }.get(name, [])
    assert Counter([row.doc_id for row in result_rows] + dropped_ids) == Counter(
        row[0] for row in rows
    )
    assert all(has_clashing_columns(row, *OUTPUT_NAMES) for row in result_rows)
    assert (
        result_df.dtypes == docs.dtypes or (name, stage) == corpus_pipeline.STAGES[-1]
    )
    assert stage(spark, docs.limit(0), "").collect() == []
