"""Tests for the SQL report on files whose columns are resolved by header name. All test data is synthetic."""

import logging
import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.building import HEADER, line, collect_sorted_rows
from tests.comparing import physical_plan
from tillroll.jobs.sql_report import build_sql_report
from tillroll.operators import keys
from tillroll.sources.files import read_sales_by_header


def rotate_columns(offset: int, *lines: str) -> str:
    records = (text.split(",") for text in lines)
    return "\n".join(",".join(fields[offset:] + fields[:offset]) for fields in records)


def test_records_are_scanned_once_each_for_headers_types_and_totals(
    spark, tmp_path, monkeypatch
):
    plans = []

    def capture_plans(target_class, method_name, get_df):
        action = getattr(target_class, method_name)

        def wrapper(self, *args):
            plans.append(physical_plan(get_df(self)))
            return action(self, *args)

        monkeypatch.setattr(target_class, method_name, wrapper)

    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    for method_name in ("collect", "count"):
        capture_plans(type(spark.range(0)), method_name, lambda df: df)
    (tmp_path / "sales.csv").write_text(rotate_columns(0, HEADER, line()))
    assert len(build_sql_report(spark, str(tmp_path)).collect()) == 2
    assert "".join(plans).count("FileScan csv") == 1
    assert len(re.findall(r"FileScan parquet \[[^]]*\bnumber#", "".join(plans))) == 3


@pytest.mark.parametrize("broadcast_rows", [keys.MAX_BROADCAST_ROWS, 0])
def test_counts_edge_case_rows_when_files_share_a_partition(
    spread_out, tmp_path, caplog, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", broadcast_rows)
    spread_out.conf.set("spark.sql.files.minPartitionNum", "1")
    file_contents = [
        [line(quantity=2)] * 2,
        [],
        [line(product_id="", category="", quantity=4, total_amount="-1.005"), "," * 16],
        [line(product_id="Home", category="P1", quantity="", total_amount="")],
        [line(product_id="order_id", quantity=-1)],
    ]
    for offset, lines in enumerate(file_contents):
        (tmp_path / f"{offset}.csv").write_text(rotate_columns(offset, HEADER, *lines))
    (tmp_path / "empty.csv").touch()
    with caplog.at_level(logging.INFO, "tillroll"):
        report_df = build_sql_report(spread_out, str(tmp_path))
    assert "6 transactions" in caplog.text and "quantity: integer" in caplog.text
    assert collect_sorted_rows(report_df) == [
        ("category_revenue", 1, "Home", None, 30),
        ("category_revenue", 2, None, None, -1.01),
        ("category_revenue", 3, "P1", None, None),
        ("top_products", 1, "P1", 4, None),
        ("top_products", 2, None, 4, None),
        ("top_products", 3, "order_id", -1, None),
        ("top_products", 4, "Home", None, None),
    ]


def test_empty_file_produces_empty_report(spark, tmp_path, caplog):
    (tmp_path / "empty.csv").touch()
    with caplog.at_level(logging.INFO, "tillroll"):
        assert build_sql_report(spark, str(tmp_path)).isEmpty()
    assert " 0 transactions" in caplog.text


@pytest.mark.parametrize(
    ("first", "lacking"),
    [(line(), "order_id"), (HEADER.replace("region", "area"), "region")],
)
def test_only_first_record_is_treated_as_header(spark, tmp_path, first, lacking):
    (tmp_path / "late.csv").write_text(rotate_columns(3, first, HEADER, line()))
    with pytest.raises(ValueError, match=f"late.csv lacks {lacking}"):
        build_sql_report(spark, str(tmp_path))


def test_filters_resolve_columns_from_each_files_own_header(spread_out, tmp_path):
    spread_out.conf.set("spark.sql.files.minPartitionNum", "1")
    for offset in (0, 3):
        (tmp_path / f"{offset}.csv").write_text(
            rotate_columns(offset, HEADER, line(quantity=2, delivery_time_days=0))
        )
    sales_df = read_sales_by_header(spread_out, str(tmp_path))
    assert sales_df.filter("10 / quantity = 5").filter("region = 'North'").count() == 2
