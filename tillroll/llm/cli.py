"""Prepare training corpora. Tables are Parquet, and outputs go to new directories: nothing is overwritten."""

from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillroll.cli.common import (
    add_command,
    add_output_argument,
    run_command,
    show_or_write_all,
)
from tillroll.llm import (
    bpe,
    html_text,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    search,
    token_counts,
    warc,
)
from tillroll.llm.minhash import SimilarityConfig
from tillroll.llm.sharding import ShardedCorpus

_DOCUMENTS_HELP = "a table with doc_id, text, lang and source"
_PAGES_HELP = "a table with page_id, url and html"
_VECTORS_HELP = "a table with vec_id and embedding"
_OUTPUT_HELP = "the folder to write"


def extract_text(spark: SparkSession, arguments: Namespace) -> None:
    """Replace each web page's HTML with its extracted article text."""
    html_text.with_main_text(spark.read.parquet(arguments.pages)).drop(
        "html"
    ).write.parquet(arguments.output)


def filter_quality(spark: SparkSession, arguments: Namespace) -> None:
    """Drop documents that are too short, too repetitive or atypical for their language."""
    docs = spark.read.parquet(arguments.documents)
    references = quality.build_language_references(
        spark.read.parquet(arguments.like) if arguments.like else docs
    )
    filtered_docs = quality.drop_low_quality(
        docs, references, _settings(quality.QualityThresholds, arguments)
    )
    filtered_docs.write.parquet(arguments.output)


def cut_shared_lines(spark: SparkSession, arguments: Namespace) -> None:
    """Deduplicate long lines shared by many documents, keeping each in only one document."""
    config = _settings(line_dedup.LineDedupConfig, arguments)
    line_dedup.drop_shared_lines(
        spark.read.parquet(arguments.documents), config
    ).write.parquet(arguments.output)


def drop_near_duplicates(spark: SparkSession, arguments: Namespace) -> None:
    """Keep the first document in each group of near-duplicates."""
    operator = (
        near_dedup.near_duplicate_groups
        if arguments.groups
        else near_dedup.drop_near_duplicates
    )
    operator(
        spark.read.parquet(arguments.documents), _settings(SimilarityConfig, arguments)
    ).write.parquet(arguments.output)


def mix(spark: SparkSession, arguments: Namespace) -> None:
    """Upsample or downsample documents so that each source's share of words matches its weight."""
    docs = spark.read.parquet(arguments.documents)
    config = _settings(mixing.MixConfig, arguments)
    weights = spark.createDataFrame(arguments.weights, "source string, weight double")
    plan = mixing.plan_mix(mixing.document_sizes(docs), weights, config)
    mixing.apply_mix(docs, plan, config).write.parquet(arguments.output)


def encode(spark: SparkSession, arguments: Namespace) -> None:
    """Replace each document's text with its token ids."""
    encoded = bpe.with_token_ids(
        spark.read.parquet(arguments.documents), bpe.load_ranks(arguments.vocabulary)
    )
    encoded.drop("text").write.parquet(arguments.output)


def decode(spark: SparkSession, arguments: Namespace) -> None:
    """Replace the token ids of complete documents with the decoded text."""
    decoded = bpe.with_decoded(
        spark.read.parquet(arguments.tokens), bpe.load_ranks(arguments.vocabulary)
    )
    texts = decoded.withColumn("text", F.decode("decoded", "UTF-8"))
    texts.drop("token_ids", "decoded").write.parquet(arguments.output)


def count_tokens(spark: SparkSession, arguments: Namespace) -> None:
    """Report exact token count quantiles and the truncation loss at each context limit."""
    docs = spark.read.parquet(arguments.documents)
    group_cols = arguments.by
    histogram = token_counts.length_histogram(
        docs, bpe.load_ranks(arguments.vocabulary), group_cols
    )
    profile = token_counts.length_profile(histogram, group_cols)
    reports = {
        "quantiles": token_counts.length_quantiles(
            profile, arguments.percents, group_cols
        ).orderBy(*group_cols, "percent"),
        "truncation": token_counts.truncation_losses(
            profile, arguments.limits, group_cols
        ).orderBy(*group_cols, "context_limit"),
    }
    show_or_write_all(reports, arguments.output)


def nearest(spark: SparkSession, arguments: Namespace) -> None:
    """Find the exact top-k candidates by inner product for each query."""
    queries = spark.read.parquet(arguments.queries)
    candidates = spark.read.parquet(arguments.candidates)
    search.top_inner_products(
        queries, candidates, arguments.top, arguments.skip_own_id
    ).write.parquet(arguments.output)


def shard(spark: SparkSession, arguments: Namespace) -> None:
    """Store documents as a sharded corpus."""
    ShardedCorpus(spark, arguments.corpus).create(
        spark.read.parquet(arguments.documents), arguments.shards
    )


def reshard(spark: SparkSession, arguments: Namespace) -> None:
    """Rebalance a sharded corpus to new shard weights, moving as few bytes as possible."""
    print(
        f"moved {ShardedCorpus(spark, arguments.corpus).reshard(arguments.weights)} bytes"
    )


def archive(spark: SparkSession, arguments: Namespace) -> None:
    """Write web pages to WARC files, deduplicating identical payloads."""
    warc.write_archive(
        spark.read.parquet(arguments.pages),
        arguments.archive,
        _settings(warc.ArchiveLayout, arguments),
    )


def restore(spark: SparkSession, arguments: Namespace) -> None:
    """Restore a table of pages from an archive, verifying each record against its digests."""
    warc.restore_pages(spark, arguments.archive).write.parquet(arguments.output)


def source_weight(text: str) -> tuple[str, float]:
    """Parse a ``SOURCE=WEIGHT`` argument."""
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="python -m tillroll.llm", description=__doc__)
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    _add_text_commands(commands)
    _add_token_commands(commands)
    _add_storage_commands(commands)

    command = add_command(
        commands,
        "nearest",
        nearest,
        queries=_VECTORS_HELP,
        candidates=_VECTORS_HELP,
        output=_OUTPUT_HELP,
    )
    command.add_argument(
        "--top", type=int, default=5, help="candidates per query (default: %(default)s)"
    )
    command.add_argument(
        "--skip-own-id", action="store_true", help="never return a query's own id"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    return run_command(build_parser().parse_args(argv))


def _add_text_commands(commands) -> None:
    table_args = {"documents": _DOCUMENTS_HELP, "output": _OUTPUT_HELP}
    add_command(
        commands, "extract-text", extract_text, pages=_PAGES_HELP, output=_OUTPUT_HELP
    )

    command = add_command(commands, "filter-quality", filter_quality, **table_args)
    command.add_argument(
        "--like", help="learn the languages from this table of trusted documents"
    )
    _add_config_arguments(command, quality.QualityThresholds)

    _add_config_arguments(
        add_command(commands, "cut-shared-lines", cut_shared_lines, **table_args),
        line_dedup.LineDedupConfig,
    )

    command = add_command(
        commands, "drop-near-duplicates", drop_near_duplicates, **table_args
    )
    command.add_argument(
        "--groups", action="store_true", help="write every document's group instead"
    )
    _add_config_arguments(command, SimilarityConfig)

    command = add_command(commands, "mix", mix, **table_args)
    command.add_argument(
        "weights",
        type=source_weight,
        nargs="+",
        metavar="SOURCE=WEIGHT",
        help="others are left out",
    )
    _add_config_arguments(command, mixing.MixConfig)


def _add_token_commands(commands) -> None:
    encode_command = add_command(
        commands, "encode", encode, documents=_DOCUMENTS_HELP, output=_OUTPUT_HELP
    )
    decode_command = add_command(
        commands, "decode", decode, tokens="a table with token_ids", output=_OUTPUT_HELP
    )
    count_command = add_command(
        commands, "count-tokens", count_tokens, documents=_DOCUMENTS_HELP
    )
    count_command.add_argument(
        "--by",
        nargs="+",
        default=[],
        help="report each group of these columns by itself",
    )
    count_command.add_argument(
        "--percents",
        type=float,
        nargs="+",
        default=[50, 90, 99, 100],
        help="default: %(default)s",
    )
    count_command.add_argument(
        "--limits",
        type=int,
        nargs="+",
        default=[512, 2048, 8192],
        help="default: %(default)s",
    )
    add_output_argument(count_command)
    for command in (encode_command, decode_command, count_command):
        command.add_argument(
            "--vocabulary",
            help=f"a ranks file (default: $TOKENIZER_DIR/{bpe.DEFAULT_VOCABULARY})",
        )


def _add_storage_commands(commands) -> None:
    command = add_command(
        commands, "shard", shard, documents=_DOCUMENTS_HELP, corpus=_OUTPUT_HELP
    )
    command.add_argument("shards", type=int, help="the number of shards")

    command = add_command(
        commands, "reshard", reshard, corpus="a folder that the command shard wrote"
    )
    command.add_argument(
        "weights", type=float, nargs="+", help="the relative size of each new shard"
    )

    _add_config_arguments(
        add_command(
            commands, "archive", archive, pages=_PAGES_HELP, archive=_OUTPUT_HELP
        ),
        warc.ArchiveLayout,
    )
    add_command(
        commands,
        "restore",
        restore,
        archive="a folder that the command archive wrote",
        output=_OUTPUT_HELP,
    )


def _add_config_arguments(command: ArgumentParser, config_cls: type) -> None:
    """Add a command-line option for each field of an operator's config dataclass."""
    group = command.add_argument_group("settings", config_cls.__doc__.replace("``", ""))
    for field in fields(config_cls):
        option_kwargs = (
            {"action": BooleanOptionalAction}
            if field.type is bool
            else {"type": field.type}
        )
        option = f"--{field.name.replace('_', '-')}"
        group.add_argument(
            option, default=field.default, help="default: %(default)s", **option_kwargs
        )


def _settings[Settings](config_cls: type[Settings], arguments: Namespace) -> Settings:
    return config_cls(
        **{field.name: getattr(arguments, field.name) for field in fields(config_cls)}
    )
