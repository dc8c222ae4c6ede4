"""End-to-end tests for every corpus CLI command, using options that affect the output."""

import pytest

from tests.llm.building import PAGES_SCHEMA, documents, make_df, generate_text
from tillroll.llm import cli
from tillroll.llm.sharding import ShardedCorpus

TEXTS = {number: generate_text(number, 60) for number in range(12)}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command on a DataFrame and reads back its output."""

    def run_command(command, df, *options):
        input_path = str(tmp_path / f"{command}-input")
        output_path = str(tmp_path / command)
        df.write.parquet(input_path)
        assert cli.main([command, input_path, output_path, *options]) == 0
        return spark.read.parquet(output_path)

    return run_command


def collect_texts_by_id(docs) -> dict[int, str]:
    return dict(docs.select("doc_id", "text").collect())


def test_extract_text(spark, run):
    pages = make_df(spark, [(1, "u", "<nav>Home</nav><p>Two words.")], PAGES_SCHEMA)
    assert run("extract-text", pages).collect() == [(1, "u", "Two words.", 10)]


def test_filter_quality(spark, run):
    docs = documents(
        spark, [*TEXTS.items(), (20, generate_text(20, 12)), (21, "too short")]
    )
    assert set(
        collect_texts_by_id(run("filter-quality", docs, "--min-words", "10"))
    ) == {*TEXTS, 20}


def test_cut_shared_lines(spark, run):
    docs = documents(spark, [(1, "a\nshared"), (2, "shared\nb")])
    deduped_df = run(
        "cut-shared-lines",
        docs,
        "--min-chars",
        "5",
        "--min-documents",
        "2",
        "--no-largest-id-first",
    )
    assert collect_texts_by_id(deduped_df) == {1: "a\nshared", 2: "b"}


def test_drop_near_duplicates(spark, run):
    docs = documents(
        spark, [(1, TEXTS[1]), (2, f"{TEXTS[1]} {generate_text(9, 20)}"), (3, TEXTS[3])]
    )
    assert set(
        collect_texts_by_id(run("drop-near-duplicates", docs, "--min-percent", "70"))
    ) == {1, 3}


def test_mix(spark, run):
    docs = documents(
        spark,
        [(doc_id, text, "en", "abc"[doc_id % 3]) for doc_id, text in TEXTS.items()],
    )
    assert dict(run("mix", docs, "a=1", "b=2").groupBy("source").count().collect()) == {
        "a": 4,
        "b": 8,
    }


def test_encode_decode_round_trip(spark, run):
    encoded = run("encode", documents(spark, [(1, "é😀 text"), (2, None)]))
    assert "text" not in encoded.columns and collect_texts_by_id(
        run("decode", encoded)
    ) == {1: "é😀 text", 2: ""}


def test_count_tokens(spark, tmp_path):
    documents(spark, [(1, "a"), (2, "a b c d e")]).write.parquet(f"{tmp_path}/docs")
    options = [
        "--percents",
        "100",
        "--limits",
        "2",
        "--by",
        "lang",
        "--output",
        str(tmp_path),
    ]
    assert cli.main(["count-tokens", f"{tmp_path}/docs", *options]) == 0
    assert spark.read.parquet(f"{tmp_path}/quantiles").collect() == [("en", 100.0, 5)]
    assert spark.read.parquet(f"{tmp_path}/truncation").collect() == [
        ("en", 2, 1, 3, 3)
    ]


def test_nearest(spark, tmp_path):
    path = f"{tmp_path}/vectors"
    rows = [(1, [3, 0]), (2, [1, 1]), (3, [0, 2])]
    make_df(spark, rows, "vec_id long, embedding array<int>").write.parquet(path)
    assert (
        cli.main(
            ["nearest", path, path, f"{tmp_path}/hits", "--top", "1", "--skip-own-id"]
        )
        == 0
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/hits").collect()) == [
        (1, 1, 2, 3),
        (2, 1, 1, 3),
        (3, 1, 2, 2),
    ]


def test_shard_and_reshard(spark, tmp_path):
    documents(spark, list(TEXTS.items())).write.parquet(f"{tmp_path}/docs")
    assert cli.main(["shard", f"{tmp_path}/docs", f"{tmp_path}/corpus", "1"]) == 0
    assert cli.main(["reshard", f"{tmp_path}/corpus", "1", "1"]) == 0
    sharded_df = ShardedCorpus(spark, f"{tmp_path}/corpus").read()
    assert collect_texts_by_id(sharded_df) == TEXTS and {
        row.shard for row in sharded_df.collect()
    } == {0, 1}


def test_archive_and_restore_round_trip_and_refuse_to_overwrite(spark, tmp_path):
    rows = [(1, "u", TEXTS[1]), (2, "v", TEXTS[1])]
    make_df(spark, rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages")
    for command in ("archive", "pages", "warc"), ("restore", "warc", "restored"):
        args = [command[0], *(f"{tmp_path}/{name}" for name in command[1:])]
        assert [cli.main(args), cli.main(args)] == [0, 1]
    assert sorted(spark.read.parquet(f"{tmp_path}/restored").collect()) == rows


def test_mix_rejects_source_without_weight():
    with pytest.raises(SystemExit, match="2"):
        cli.main(["mix", "documents", "output", "web"])
