"""Run every built-in query on sample, edge-case and empty tables, comparing with reference SQL where available."""

import re
import sys
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.building import line, collect_sorted_rows
from tests.comparing import assert_same_table, physical_plan, run_sql
from tests.odd_tables import write_edge_case_tables, write_tables
from tillroll.plans.catalogue import QUERIES
from tillroll.session import changed_settings

UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")


def get_query_sql(name: str) -> str | None:
    return getattr(sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None)


@pytest.fixture(scope="module")
def directories(samples, tmp_path_factory):
    return {
        "sample": samples / "sf0.01",
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def checked_steps(spark):
    """Fail any query that writes or checkpoints a DataFrame whose plan contains an unscalable operator."""

    def with_plan_check(save, get_df):
        def check_and_save(instance, *args, **kwargs):
            assert not UNSCALABLE_OPERATORS.search(physical_plan(get_df(instance)))
            return save(instance, *args, **kwargs)

        return check_and_save

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_check(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        patch.setattr(
            df_class, "checkpoint", with_plan_check(df_class.checkpoint, lambda df: df)
        )
        yield


@pytest.fixture(scope="module")
def results(request, spark, directories, checked_steps):
    """Submit the selected cases up front to run concurrently, since queries on small tables are mostly idle."""

    def run_query(name: str, tables: str):
        session = spark.newSession()
        # Results must not depend on the session time zone, so use one with a large, fractional-hour UTC offset.
        session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        session.conf.set("spark.sql.shuffle.partitions", "3")
        result_df = QUERIES[name](session, str(directories[tables]))
        return result_df.toArrow(), physical_plan(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    # The wall-clock leaderboard blocks for 40 seconds, so submit its cases first to give them their own threads.
    cases.sort(key=lambda case: case["name"] != "live_board_wall_clock")
    pool = ThreadPoolExecutor(max_workers=9)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(results, directories, name, tables):
    result, plan = results[name, tables].result()
    assert not UNSCALABLE_OPERATORS.search(plan)
    if sql := get_query_sql(name):
        assert_same_table(result, run_sql(sql, directories[tables]))
    assert result.num_rows or tables == "empty"
    if name == "live_board_wall_clock" and tables != "empty":
        assert_three_full_leaderboards_then_empty(result, directories[tables])


def assert_three_full_leaderboards_then_empty(result: pa.Table, directory) -> None:
    sql = f"""SELECT product_id, total_quantity FROM ({get_query_sql("stream_running_product_totals")})
        WHERE total_quantity > 0 ORDER BY total_quantity DESC, product_id LIMIT 5"""
    leaderboard = [
        {"position": rank, **row}
        for rank, row in enumerate(run_sql(sql, directory).to_pylist(), start=1)
    ]
    rows = result.sort_by(
        [("window_end", "ascending"), ("position", "ascending")]
    ).to_pylist()
    window_ends = sorted({row.pop("window_end").timestamp() for row in rows})
    empty_window_row = {"position": 0, "product_id": None, "total_quantity": None}
    assert len(window_ends) >= 4 and window_ends == [
        window_ends[0] + 10 * step for step in range(len(window_ends))
    ]
    assert rows == leaderboard * 3 + [empty_window_row] * (len(window_ends) - 3)


@pytest.mark.parametrize(
    "name", ["live_top_products", "stream_spike_episodes", "stream_customer_sessions"]
)
def test_results_match_sql_after_repeated_restarts_with_default_state_store(
    spark, directories, monkeypatch, name
):
    monkeypatch.setattr("tillroll.streaming.replay._ROWS_PER_PARTITION", 700)
    session = spark.newSession()
    with changed_settings(session, {"spark.sql.shuffle.partitions": 2}):
        result = QUERIES[name](session, str(directories["sample"])).toArrow()
    assert_same_table(result, run_sql(get_query_sql(name), directories["sample"]))


@pytest.mark.parametrize(
    "name",
    [
        "frequent_product_sets",
        "monthly_revenue_restatement",
        "stream_learned_spike_alerts",
    ],
)
def test_results_match_sql_when_inputs_exceed_broadcast_limit(
    spread_out, directories, monkeypatch, name
):
    monkeypatch.setattr("tillroll.operators.keys.MAX_BROADCAST_ROWS", 0)
    result = QUERIES[name](spread_out, str(directories["odd"])).toArrow()
    assert_same_table(result, run_sql(get_query_sql(name), directories["odd"]))


def test_busiest_months_break_ties_by_label_not_revenue(spark, tmp_path):
    lines = [
        line(order_date="2024-02-01", total_amount=99),
        line(order_date="2024-01-01", total_amount=1),
    ]
    tables_dir = write_tables(
        tmp_path, {"export_lines": [{"line": text} for text in lines]}
    )
    report_df = QUERIES["sales_trend_report"](spark, str(tables_dir))
    months_df = report_df.filter("section = 'busiest_months'").select(
        "position", "label"
    )
    assert collect_sorted_rows(months_df) == [(1, "2024-01"), (2, "2024-02")]
    assert_same_table(
        report_df.toArrow(), run_sql(get_query_sql("sales_trend_report"), tables_dir)
    )


def test_assert_same_table_detects_differences():
    table = pa.table({"key": ["a", "b"], "value": [1.0, None]})
    assert_same_table(table, table.take([1, 0]))
    for other in (
        table.take([0, 0]),
        table.take([0]),
        table.set_column(1, "value", [[1.00001, None]]),
    ):
        with pytest.raises(AssertionError):
            assert_same_table(table, other)
