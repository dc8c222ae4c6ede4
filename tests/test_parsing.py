"""Tests for parsing fields, lines and records. The corrupt lines are synthetic."""

import csv
import io
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType

from tests.building import HEADER, line, make_lines_df, collect_sorted_rows
from tillroll.functions.fields import split_quoted
from tillroll.functions.parsing import parse, trim_padding
from tillroll.operators.lines import category_amounts, product_quantities, reject_counts
from tillroll.operators.records import column_types, parse_records, validate_records
from tillroll.operators.totals import category_revenue, product_totals

PADDING = "".join(map(chr, range(33)))

# Synthetic lines covering each rejection reason.
DIRTY_LINES = [
    HEADER,
    "O1,C1,P1,Home,10.0,0.0,2,UPI,2024-01-05,3,North,No,20.00",
    "O2,C2, P1 ,Home,10.0,0.0, 3 ,UPI,2024-01-06,3,North,Yes,30.00",
    "O3,C3,P2,Toys,5.0,0.0,two,COD,2024-02-01,3,East,No,10.00",
    "O4,C4,,Toys,5.0,0.0,4,COD,2024-02-02,3,East,No,20.00",
    "O5,C5,P2,,5.0,0.0,1,COD,2024-02-03,3,East,No,5.00",
    "O6,C6,P3,Home,7.0,0.0,1,COD,2024-02-04,3,West,No,n/a",
    "O7,C7,P3,Home,7.0,0.0,2",
    "O8,C8,P4",
    "O9,C9,P4,Home,7.0,0.0,,,",
    " \t",
]


def apply_parser(spark, parser, texts):
    return dict(
        make_lines_df(spark, texts).select("line", parser(F.col("line"))).collect()
    )


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            IntegerType(),
            {
                "7": 7,
                "+7": 7,
                "-007": -7,
                "2147483647": 2**31 - 1,
                "-2147483648": -(2**31),
            },
            [
                "",
                "-",
                "two",
                "2.0",
                "1e2",
                "1_000",
                "2147483648",
                "\u0664",
                "4\x7f",
                "4 ",
                "4\u2028",
            ],
        ),
        (
            DecimalType(18, 2),
            {
                ".5": Decimal("0.50"),
                "5.": Decimal("5.00"),
                "1.25e2": Decimal("125.00"),
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0." + "3" * 60: Decimal("0.33"),
                "9999999999999999.994": Decimal("9999999999999999.99"),
                "0e99": Decimal(0),
                "1e-999999999": Decimal(0),
            },
            [
                "",
                ".",
                "1e",
                "NaN",
                "Infinity",
                "$5",
                "1 000",
                "3d",
                "9999999999999999.995",
                "1e2147483647",
            ],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29), "1970-01-01": date(1970, 1, 1)},
            [
                "",
                "2023-02-29",
                "2024-1-5",
                "2024",
                "2024-01-05T00",
                "05/01/2024",
                "0000-01-01",
            ],
        ),
    ],
)
def test_only_well_formed_values_parse(spark, data_type, good, bad):
    assert apply_parser(
        spark, lambda column: parse(column, data_type), [*good, *bad]
    ) == good | dict.fromkeys(bad)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.text("\x00\t a\x7f\u00a0é家\U0001f600", max_size=6), min_size=30))
def test_trimming_removes_spaces_and_control_characters_only(spark, texts):
    assert apply_parser(spark, trim_padding, texts) == {
        text: text.strip(PADDING) for text in texts
    }


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a,"\\ é', max_size=5), min_size=2, max_size=5), min_size=20
    )
)
def test_split_quoted_parses_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    expected = {
        text: [field.strip() for field in record]
        for text, record in zip(buffer.getvalue().splitlines(), records)
    }
    assert apply_parser(spark, split_quoted, expected) == expected


def test_text_after_closing_quote_is_preserved(spark):
    assert apply_parser(spark, split_quoted, ['"a,b"c,d"e']) == {
        '"a,b"c,d"e': ["a,bc", 'd"e']
    }


def test_long_quoted_field_is_not_truncated(spark):
    record = parse_records(
        make_lines_df(spark, [line(category='"' + 'a,""' * 100_000 + '"')])
    ).first()
    assert (record.category, record.damaged) == ('a,"' * 100_000, False)


def test_lines_are_validated_per_job(spark):
    dirty_df = make_lines_df(spark, DIRTY_LINES)
    assert collect_sorted_rows(product_totals(product_quantities(dirty_df))) == [
        ("P1", 5),
        ("P2", 1),
        ("P3", 3),
    ]
    assert collect_sorted_rows(category_revenue(category_amounts(dirty_df))) == [
        ("Home", 50),
        ("Toys", 30),
    ]


def test_reject_counts_account_for_every_line(spark):
    multi_error_line = line(product_id="", quantity="x", category="", total_amount="x")
    counts = {
        (job, reason): n
        for job, reason, n in reject_counts(
            make_lines_df(spark, [*DIRTY_LINES, multi_error_line])
        ).collect()
    }
    reasons = ("blank", "header", "short", "malformed", "empty_key", "kept")
    assert [counts["product_quantity", reason] for reason in reasons] == [
        1,
        1,
        2,
        2,
        1,
        5,
    ]
    assert [counts["category_revenue", reason] for reason in reasons] == [
        1,
        1,
        3,
        2,
        1,
        4,
    ]


def test_corrupt_records_are_flagged_and_keep_valid_fields(spark):
    lines = [
        HEADER,
        '"order_id",x',
        "",
        line(order_id="O1", category='"Home, ""Garden"""'),
        line(order_id="O2", quantity=""),
        line(order_id="O3", quantity="two"),
        line(order_id="O4") + ",",
        line(order_id="O5", category='"Hom')[:19],
    ]
    assert collect_sorted_rows(
        parse_records(make_lines_df(spark, lines)).select(
            "order_id", "category", "quantity", "damaged"
        )
    ) == [
        ("O1", 'Home, "Garden"', 1, False),
        ("O2", "Home", None, False),
        ("O3", "Home", None, True),
        ("O4", "Home", 1, True),
        ("O5", "Hom,10.00", None, True),
    ]


def test_validation_reports_first_blocking_error(spark):
    expected = {
        HEADER: "skipped",
        line(price="free"): "valid",
        line() + ",": "wrong_width",
        line(category=" ", quantity="x"): "bad_category",
        line(order_date="2024-13-01"): "bad_order_date",
    }
    assert (
        dict(
            validate_records(make_lines_df(spark, expected))
            .select("line", "outcome")
            .collect()
        )
        == expected
    )


def test_single_nonconforming_value_widens_inferred_type(spark):
    lines = [
        HEADER,
        line(region=""),
        line(
            region="",
            quantity=2**31,
            customer_age="3e1",
            delivery_time_days="2024-01-01",
            price="NaN",
        ),
        "O3,C3",
    ]
    result = {
        name: (dtype, count)
        for _, name, dtype, count in column_types(make_lines_df(spark, lines)).collect()
    }
    assert (
        result.items()
        >= {
            "order_id": ("string", 3),
            "price": ("string", 2),
            "quantity": ("bigint", 2),
            "order_date": ("date", 2),
            "delivery_time_days": ("string", 2),
            "region": ("string", 0),
            "customer_age": ("double", 2),
        }.items()
    )
