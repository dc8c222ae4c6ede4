"""Tests for reading, writing and generating sales files."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.building import HEADER, line, orders, collect_sorted_rows, table
from tests.comparing import physical_plan
from tillroll.operators.quality import audit_amounts, profile_columns
from tillroll.schema import ALLOWED_VALUES, PRICE_RANGE_BY_CATEGORY
from tillroll.sources import files
from tillroll.sources.synthetic import generate_sales
from tillroll.workspace import stored

# Synthetic strings that CSV writers and readers often mishandle.
EDGE_CASE_TEXTS = [
    *(
        "a,b",
        '"',
        '""',
        'say "hi"',
        '",',
        "\\",
        'x\\"y',
        "\\N",
        "null",
        "#first",
        "\x00",
        "a\x00b",
        "\ufeffmark",
    ),
    *(
        " ",
        " padded ",
        "\ttab\t",
        "\n",
        "one\ntwo",
        "\r",
        "one\rtwo",
        "one\r\ntwo",
        "end\r",
        "é",
        "家" * 50_000,
    ),
]


def test_csv_export_round_trips(spark, tmp_path):
    overrides = [
        {column: text}
        for text in EDGE_CASE_TEXTS
        for column in ("order_id", "category", "customer_gender")
    ]
    overrides += [
        {"order_id": "order_id", "price": Decimal("-0.01"), "order_date": date(1, 1, 1)}
    ] * 2
    overrides += [
        {
            "order_date": date(1582, 10, 10),
            "total_amount": Decimal("9999999999999999.99"),
            "quantity": None,
        }
    ]
    orders_df = orders(spark, overrides)
    files.write_sales_csv(orders_df, f"{tmp_path}/export")
    assert collect_sorted_rows(
        files.read_sales_export(spark, f"{tmp_path}/export")
    ) == collect_sorted_rows(orders_df)


def test_nulls_and_empty_strings_are_exported_as_empty_fields(spark, tmp_path):
    files.write_sales_csv(
        orders(spark, [{"category": "", "region": None}]).coalesce(1),
        f"{tmp_path}/export",
    )
    (csv_file,) = (tmp_path / "export").glob("*.csv")
    assert (
        csv_file.read_text()
        == f"{HEADER}\n{line(order_id='O000000', category='', region='')}\n"
    )


def test_totals_are_written_in_key_order_and_never_overwritten(spread_out, tmp_path):
    rows = sorted(
        (key, i - 3)
        for i, key in enumerate(['"b', "a\tz", "Z", "é", *map(str, range(40))])
    )
    totals_df = table(spread_out, "key string, total bigint", reversed(rows))
    path = f"{tmp_path}/view"
    files.write_totals(totals_df, path)

    part_files = sorted((tmp_path / "view").glob("part-*"))
    assert len(part_files) > 1
    assert "".join(part.read_text() for part in part_files) == "".join(
        f"{key}\t{total}\n" for key, total in rows
    )
    assert (
        collect_sorted_rows(
            files.read_totals(spread_out, path, "key", "total", "bigint")
        )
        == rows
    )
    with pytest.raises(Exception, match="already exists"):
        files.write_totals(totals_df, path)


def test_line_numbers_continue_across_file_splits(spread_out, tmp_path):
    spread_out.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spread_out.conf.set("spark.sql.files.openCostInBytes", "1")
    for file_name in ("a.csv", "b +100%.csv"):
        (tmp_path / file_name).write_text(
            "".join(f"{file_name}:{line_no}\r\n" for line_no in range(1, 201))
        )
    numbered_lines = files.read_numbered_lines(spread_out, str(tmp_path)).collect()
    assert len({row.line_id for row in numbered_lines}) == 400
    assert all(f"{row.file_name}:{row.line_no}" == row.line for row in numbered_lines)


def test_sales_files_can_be_queried_with_declared_or_inferred_schema(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        "\n".join([HEADER, line(quantity=2), line(quantity=3, customer_age="n/a")])
    )
    declared_df, inferred_df = (
        files.read_sales_csv(spark, str(tmp_path), infer) for infer in (False, True)
    )
    assert declared_df.select("price", "customer_age").dtypes == [
        ("price", "decimal(12,2)"),
        ("customer_age", "int"),
    ]
    assert inferred_df.select("price", "customer_age").dtypes == [
        ("price", "double"),
        ("customer_age", "string"),
    ]
    files.register_sales(inferred_df)
    assert spark.sql("SELECT sum(quantity) FROM sales").first()[0] == 5


def test_generated_sales_depend_only_on_the_seed(spark):
    baseline = collect_sorted_rows(generate_sales(spark, 50))
    assert [row[0] for row in baseline] == [f"O{100_000 + i}" for i in range(50)]
    # A larger row count partitions the same leading rows differently.
    assert collect_sorted_rows(generate_sales(spark, 333))[:50] == baseline
    assert collect_sorted_rows(generate_sales(spark, 50, seed=43)) != baseline


def test_generated_sales_pass_data_quality_checks(spark):
    sales_df = generate_sales(spark, 20_000)
    assert audit_amounts(sales_df).isEmpty()
    assert profile_columns(sales_df).where("null_count + invalid_count > 0").isEmpty()
    assert sales_df.where(
        "profit_margin NOT BETWEEN -0.1 * total_amount - 0.005 AND 0.4 * total_amount + 0.005"
    ).isEmpty()


def test_generated_sales_follow_the_documented_distributions(spark):
    num_rows = 100_000
    sales = (
        generate_sales(spark, num_rows)
        .withColumn("day", F.unix_date("order_date"))
        .toArrow()
        .to_pandas()
    )

    distributions = {
        column: dict.fromkeys(values, 1 / len(values))
        for column, values in ALLOWED_VALUES.items()
    } | {
        "returned": {"Yes": 0.05, "No": 0.95},
        "quantity": {1: 0.55, 2: 0.25, 3: 0.10, 4: 0.06, 5: 0.04},
        "discount": {Decimal(step) / 20: 1 / 7 for step in range(7)},
        "delivery_time_days": dict.fromkeys(range(1, 11), 0.1),
    }
    for column, distribution in distributions.items():
        for value, prob in distribution.items():
            assert abs((sales[column] == value).mean() - prob) < 5 * math.sqrt(
                prob * (1 - prob) / num_rows
            )

    min_price, max_price = (
        sales["category"].map(PRICE_RANGE_BY_CATEGORY).str[i] for i in (0, 1)
    )
    uniform_samples = [
        (sales["price"].astype(float) - min_price) / (max_price - min_price),
        (sales["shipping_cost"].astype(float) - 2) / 10,
        (sales["customer_id"].str[1:].astype(int) - 10_000) / 20_000,
        (sales["product_id"].str[1:].astype(int) - 200_000) / 5_000,
        (sales["customer_age"] - 18) / 52,
        (sales["day"] - sales["day"].min()) / 1095,
    ]
    for sample, next_sample in zip(
        uniform_samples, uniform_samples[1:] + uniform_samples[:1]
    ):
        assert 0 <= sample.min() < 0.001 and 0.999 < sample.max() <= 1
        assert abs(sample.mean() - 0.5) < 5 * sample.std() / math.sqrt(num_rows)
        assert abs(sample.corr(next_sample)) < 5 / math.sqrt(num_rows)


def test_header_detection_does_not_sort_records(spread_out, tmp_path, monkeypatch):
    plans = []

    def capture_plan(df, label):
        plans.append(physical_plan(df))
        return stored(df, label)

    monkeypatch.setattr(files, "stored", capture_plan)
    (tmp_path / "plain.csv").write_text(
        "\n".join([HEADER, line(quantity=2), line(quantity=3)])
    )
    (tmp_path / "reversed.csv").write_text(
        "\n".join(",".join(text.split(",")[::-1]) for text in (HEADER, line()))
    )
    (tmp_path / "bare.csv").write_text(HEADER)
    assert collect_sorted_rows(
        files.read_sales_by_header(spread_out, str(tmp_path)).select("quantity")
    ) == [(1,), (2,), (3,)]
    assert plans and not any("Sort" in plan for plan in plans)


def test_columns_are_resolved_by_header_name_in_any_order(spark, tmp_path):
    lines = [
        HEADER,
        line(product_id="007", quantity=2),
        line(product_id="7", quantity=3),
    ]
    (tmp_path / "plain.csv").write_text("\n".join(lines))
    (tmp_path / "reversed.csv").write_text(
        "\r\n".join(",".join(text.split(",")[::-1]) for text in lines)
    )
    positional_df = files.read_sales_csv(spark, f"{tmp_path}/plain.csv").drop("damaged")
    assert collect_sorted_rows(
        files.read_sales_by_header(spark, str(tmp_path))
    ) == collect_sorted_rows(positional_df.union(positional_df))
    inferred_df = files.read_sales_by_header(spark, str(tmp_path), infer=True).select(
        "product_id", "price", "quantity"
    )
    assert inferred_df.dtypes == [
        ("product_id", "string"),
        ("price", "double"),
        ("quantity", "int"),
    ]

    (tmp_path / "headless.csv").write_text(line())
    with pytest.raises(ValueError, match="headless.csv lacks order_id"):
        files.read_sales_by_header(spark, str(tmp_path))
