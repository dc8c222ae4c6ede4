"""End-to-end CLI tests covering arguments, written files, console output and exit status."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    HEADER,
    make_arrow_table,
    at,
    line,
    order,
    make_revision,
    collect_sorted_rows,
)
from tests.odd_tables import write_tables
from tillroll.cli import main
from tillroll.jobs.handover import LayeredOrderStore
from tillroll.jobs.order_load import get_orders_table
from tillroll.jobs.publishing import batch_views, cube_table
from tillroll.schema import FEED_LINES
from tillroll.streaming.views import REVISED_TOTALS


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def sales(tmp_path):
    lines = [
        HEADER,
        line(quantity=2),
        line(product_id="P0", category="Toys"),
        line(quantity="two"),
    ]
    (tmp_path / "sales.csv").write_text("\n".join(lines))
    return tmp_path / "sales.csv"


@pytest.fixture
def tables(tmp_path):
    return write_tables(
        tmp_path,
        {
            "shop_orders": [order()],
            "order_revisions": [make_revision(1, 0, quantity=6)],
        },
    )


def read_part_files(directory: Path) -> str:
    return "".join(part.read_text() for part in sorted(directory.glob("part-*")))


def run_cli_subprocess(*args) -> subprocess.CompletedProcess:
    command = [sys.executable, "-m", "tillroll", *args]
    env = os.environ | {
        "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"
    }
    repo_root = Path(__file__).parents[1]
    return subprocess.run(
        command, capture_output=True, text=True, cwd=repo_root, env=env, timeout=300
    )


@pytest.mark.parametrize("paths", [[], ["in"], ["in", "out", "more"]])
def test_invalid_arguments_print_usage_and_exit_with_2(paths):
    result = run_cli_subprocess("product-quantity", *paths)
    assert result.returncode == 2 and result.stderr.startswith("usage:")


def test_shuffle_partitions_match_local_core_count(sales):
    result = run_cli_subprocess("sql", sales, "SET spark.sql.shuffle.partitions")
    assert (
        result.returncode == 0
        and "|spark.sql.shuffle.partitions|2|" in result.stdout.replace(" ", "")
    )


def test_totals_jobs_write_their_view_and_report_malformed_lines(run, sales, tmp_path):
    assert "malformedlines:1" in run("product-quantity", sales, tmp_path / "units")
    assert "malformedlines:0" in run("category-revenue", sales, tmp_path / "revenue")
    assert read_part_files(tmp_path / "units") == "P0\t1\nP1\t2\n"
    assert read_part_files(tmp_path / "revenue") == "Home\t20.00\nToys\t10.00\n"


def test_existing_output_or_missing_input_exits_with_1(run, sales, tmp_path):
    run("product-quantity", sales, tmp_path, status=1)
    run("product-quantity", tmp_path / "missing.csv", tmp_path / "units", status=1)
    assert list(tmp_path.iterdir()) == [sales]


def test_reports_on_sales_files(run, sales):
    assert "|1|P1|2|2|" in run("best-sellers", sales)
    report = run("trend-report", sales)
    assert all(
        part in report
        for part in (
            "price:decimal(12,2)",
            "|3|",
            "|P0|1|",
            "|Home|20.00|",
            "|2024-01|3|30.00|",
        )
    )
    assert "|3|2|2|" in run("overview", sales)
    assert "|two|" in run("sql", sales, "SELECT max(quantity) FROM sales", "--infer")


def test_reports_are_written_without_truncation(spark, run, tmp_path):
    (tmp_path / "sales.csv").write_text(
        "\n".join([HEADER, *(line(category=f"{n:080}") for n in range(150))])
    )
    for command, subdir in (
        ("overview", "category_revenue"),
        ("trend-report", "category_revenue"),
        ("sql-report", ""),
    ):
        run(command, tmp_path / "sales.csv", "--output", tmp_path / command)
        assert (
            spark.read.parquet(str(tmp_path / command / subdir))
            .filter("revenue = 10")
            .count()
            == 150
        )
    run(
        "sql",
        tmp_path / "sales.csv",
        "SELECT category FROM sales",
        "--by-name",
        "--output",
        tmp_path / "sql",
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/sql")) == [
        (f"{n:080}",) for n in range(150)
    ]


def test_load_prefers_last_file_by_name_regardless_of_directory(spark, run, tmp_path):
    for quantity, name in enumerate(
        ["west/2024-01.csv", "east/2024-02.csv", "central/2024-02.csv"]
    ):
        (tmp_path / "in" / name).parent.mkdir(parents=True)
        (tmp_path / "in" / name).write_text(line(quantity=quantity))
    run("load", tmp_path / "in" / "*", tmp_path / "load")
    assert collect_sorted_rows(
        get_orders_table(spark, f"{tmp_path}/load").read().select("quantity")
    ) == [(1,)]


def test_interrupted_close_day_does_not_lose_or_duplicate_rows(
    spark, run, tmp_path, monkeypatch
):
    messages = [
        (-2, line(order_id="O1", quantity=9)),
        (-1, line(order_id="O2")),
        (0, line(order_id="O3")),
        (1, "cut,"),
    ]
    feed = [
        {"message_id": second, "received_at": at(second), "line": text}
        for second, text in messages
    ]
    write_tables(tmp_path, {"shop_orders": [order()], "feed_lines": feed})
    command = [
        "close-day",
        tmp_path / "feed_lines.parquet",
        tmp_path / "layers",
        "2026-01-01T00:00",
    ]
    run(*command[:3], "2025-01-01", "--orders", tmp_path / "shop_orders.parquet")
    store = LayeredOrderStore(spark, f"{tmp_path}/layers")
    monkeypatch.setattr(store.live, "replace", lambda *_: None)
    store.close(at(0))
    expected = [("O1", "history", 1), ("O2", "absorbed", 1), ("O3", "live", 1)]
    assert (
        collect_sorted_rows(store.read().select("order_id", "status", "quantity"))
        == expected
    )
    run(*command)
    assert (
        collect_sorted_rows(store.read().select("order_id", "status", "quantity"))
        == expected
    )
    assert [
        collect_sorted_rows(table.read().select("message_id"))
        for table in (store.live, store.quarantine)
    ] == [[(0,)], [(1,)]]


def test_generated_files_load_without_loss(run, tmp_path):
    run("generate", tmp_path / "files", "--rows", 300, "--seed", 1)
    assert read_part_files(tmp_path / "files").startswith(f"{HEADER}\nO100000,")
    report = run("load", tmp_path / "files", tmp_path / "load")
    assert "quarantinedlines:0\nsupersededlines:0\nloadedlines:300" in report


def test_history_commands(spark, run, tables):
    history_path = tables / "shop_orders.parquet"
    run("publish-views", history_path, tables / "views")
    run("publish-cube", history_path, tables / "cube")
    assert batch_views(spark, f"{tables}/views").read().count() == 4
    assert cube_table(spark, f"{tables}/cube").read().count() == 16
    run("create-history", history_path, tables / "history")
    assert "|2024-01|1|1|" in run(
        "merge", tables / "order_revisions.parquet", tables / "history"
    )


def test_query_result_is_printed_or_written(spark, run, tables):
    assert "|1|P1|1|" in run("query", "top_products", tables)
    run("query", "product_totals", tables, "--output", tables / "result")
    assert collect_sorted_rows(spark.read.parquet(f"{tables}/result")) == [("P1", 1)]


def test_live_board_prints_rankings_and_empty_windows(run, tmp_path):
    (tmp_path / "feed").mkdir()
    messages = [
        {"received_at": at(second), "line": line(quantity=4)} for second in (0, 40)
    ]
    pq.write_table(
        make_arrow_table(messages, FEED_LINES), tmp_path / "feed" / "0.parquet"
    )
    output = run(
        "live-board",
        tmp_path / "feed",
        "--recorded",
        "--end",
        "--folder",
        tmp_path / "job",
    )
    assert (
        "00:00:30\n1.P1:4\nBestsellersuntil2026-01-0100:00:40\nnothingsold\n" in output
    )


def test_stream_bootstraps_from_history(spark, run, tables):
    command = [
        "stream",
        "revised-totals",
        tables / "order_revisions.parquet",
        "--drain",
        "--folder",
        tables / "job",
    ]
    run(*command, status=1)
    run(*command, "--history", tables / "shop_orders.parquet")
    assert collect_sorted_rows(REVISED_TOTALS.read(spark, f"{tables}/job")) == [
        ("P1", 1, 6)
    ]


def test_backfill_requires_new_directory_and_result_can_be_printed(run, tables):
    command = [
        "backfill",
        "revised-totals",
        tables / "order_revisions.parquet",
        tables / "job",
    ]
    run(*command, "--history", tables / "shop_orders.parquet")
    run(*command, "--history", tables / "shop_orders.parquet", status=1)
    assert "|P1|1|6|" in run("result", "revised-totals", tables / "job")
    run("result", "revised-totals", tables / "mistyped", status=1)
