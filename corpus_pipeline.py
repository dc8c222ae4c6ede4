"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its result is
materialized as Parquet and read back, so losing an executor only requires recomputing part of one stage.

All stages accept an empty DataFrame. Columns outside the document schema are passed through unchanged.

Run as a script, ``corpus_pipeline.py TABLES OUTPUT`` retains every stage's output and resumes interrupted runs.
"""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cli.common import run_command
from tillroll.filesystem import Folder
from tillroll.llm import bpe, line_dedup, mixing, near_dedup, quality
from tillroll.llm.columns import null_to_empty
from tillroll.llm.queries import SOURCE_WEIGHTS, read_table
from tillroll.workspace import ScratchSpace

_ORIGIN_FILE = "_origin.txt"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive or atypical for their language."""
    return quality.drop_low_quality(docs)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents from all but the last of those documents.

    All rows are preserved, and ``n_chars`` is recomputed.
    """
    # Blank the text in the passthrough struct to avoid shuffling it twice.
    passthrough = F.struct("*").withField("text", F.lit(""))
    deduped_df = line_dedup.drop_shared_lines(
        docs.select("doc_id", "text", passthrough.alias("document"))
    )
    document = F.col("document")
    updated_doc = document.withField("text", F.col("text")).withField(
        "n_chars", F.length("text").cast("long")
    )
    return deduped_df.select(updated_doc.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one row (the smallest id) per group.

    Rows with a null id or no words are never grouped and are always kept.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match source weights that cycle through 1, 2 and 3.

    Null counts as a source. Copies keep their id. Documents with no words are dropped.
    """
    sizes_df = mixing.document_sizes(docs)
    return mixing.apply_mix(
        docs,
        mixing.plan_mix(
            sizes_df, mixing.assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS)
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``.

    ``round_trip`` indicates whether the tokens decode to the original text. Null text produces no tokens.
    """
    input_df = docs.select("text", F.struct("*").dropFields("text").alias("document"))
    tokenized = (
        F.col("document")
        .withField("token_ids", F.col("token_ids"))
        .withField("n_tokens", F.size("token_ids").cast("long"))
        .withField(
            "round_trip", F.col("decoded") == null_to_empty("text").cast("binary")
        )
    )
    return (
        bpe.with_round_trip(input_df, bpe.load_ranks())
        .select(tokenized.alias("document"))
        .select("document.*")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", cut_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, deleting each intermediate table once the next one is written."""
    (first_name, first_stage), *remaining_stages = STAGES
    with ScratchSpace() as scratch:
        docs = scratch.store(
            first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir),
            first_name,
        )
        for name, stage in remaining_stages:
            docs = scratch.replace(docs, stage(spark, docs, sf_dir), name)
        return scratch.keep(docs)


def build(spark: SparkSession, sf_dir: str, output: str) -> dict[str, DataFrame]:
    """Like ``run``, but save each stage's table in ``output`` under the stage name and return all tables by name.

    Each table is written to a staging directory and renamed once complete. Completed stages are skipped, so an
    interrupted build resumes at the first incomplete stage. Raises ``FileExistsError`` if ``output`` holds a build
    from a different input directory.
    """
    output_folder = Folder(spark, output)
    input_uri = Folder(spark, sf_dir).address()
    docs = read_table(spark, sf_dir, "documents")
    tables = {}
    if not output_folder.exists(_ORIGIN_FILE):
        output_folder.publish_text(_ORIGIN_FILE, input_uri)
    if (recorded_uri := output_folder.read_text(_ORIGIN_FILE)) != input_uri:
        raise FileExistsError(f"{output} holds a build from {recorded_uri}")
    for name, stage in STAGES:
        if not output_folder.exists(name):
            staging_dir = f"_draft-{uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{staging_dir}")
            output_folder.move(staging_dir, name)
        docs = tables[name] = spark.read.parquet(f"{output}/{name}")
    return tables


def main(argv: Sequence[str] | None = None) -> int:
    """Build a training mix, print each stage's output row count, and return the exit status."""

    def build_and_report(spark: SparkSession, args: Namespace) -> None:
        for name, df in build(spark, args.tables, args.output).items():
            print(f"{name}: {df.count()} rows")

    parser = ArgumentParser(
        description="Turn raw documents into the tokens of a training mix."
    )
    parser.add_argument("tables", help="the directory that holds documents.parquet")
    parser.add_argument(
        "output", help="the folder for the stages' tables; name it again to resume"
    )
    parser.set_defaults(command="corpus pipeline", run=build_and_report)
    return run_command(parser.parse_args(argv))


if __name__ == "__main__":
    sys.exit(main())
