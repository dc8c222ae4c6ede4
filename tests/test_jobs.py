"""Tests for jobs that write tables: reruns, failures and output files. The malformed lines are synthetic."""

from datetime import date
from decimal import Decimal
from itertools import permutations

import pytest

from tests.building import (
    HEADER,
    make_df,
    line,
    orders,
    make_revision,
    collect_sorted_rows,
)
from tillroll.filesystem import Folder
from tillroll.jobs import publishing
from tillroll.jobs.history import OrderHistory
from tillroll.jobs.order_load import (
    LoadReport,
    load_orders,
    get_orders_table,
    quarantine,
)
from tillroll.operators.summaries import summary_views
from tillroll.schema import EXPORT_LINES, ORDER_REVISIONS

FEBRUARY = date(2024, 2, 5)
MARCH = date(2024, 3, 5)


def test_load_accounts_for_every_line_and_is_idempotent(spark, tmp_path):
    files = {
        "b.csv": [
            HEADER,
            line(quantity=2),
            line(quantity=3, order_date=MARCH),
            line(quantity="x"),
        ],
        "a.csv": [
            "",
            line(order_id="O2"),
            "cut,short",
            line(quantity=4),
            line(quantity=5),
        ],
    }
    numbered_lines = [
        {
            "line_id": hash((file_name, line_no)),
            "file_name": file_name,
            "line_no": line_no,
            "line": text,
        }
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    for _ in range(2):
        report = load_orders(
            make_df(spark, numbered_lines, EXPORT_LINES), str(tmp_path)
        )
        assert report == LoadReport(skipped=2, quarantined=2, superseded=3, loaded=2)
        orders_table = get_orders_table(spark, str(tmp_path))
        assert sorted(orders_table.version().parts) == ["2024-01", "2024-03"]
        assert collect_sorted_rows(
            orders_table.read().select("order_id", "quantity")
        ) == [("O1", 3), ("O2", 1)]
        assert collect_sorted_rows(
            quarantine(spark, str(tmp_path)).read().drop("line_id")
        ) == [
            ("a.csv", 3, "cut,short", "wrong_width"),
            ("b.csv", 4, line(quantity="x"), "bad_quantity"),
        ]


def test_views_are_replaced_atomically_and_only_if_consistent(
    spark, tmp_path, monkeypatch
):
    views = publishing.batch_views(spark, str(tmp_path))
    publishing.publish_views(orders(spark, [{"product_id": "old"}]), str(tmp_path))
    publishing.publish_views(orders(spark, [{}, {"returned": "Yes"}]), str(tmp_path))
    published_rows = collect_sorted_rows(views.read())
    assert published_rows == [
        (view_name, label, 2, 1, 2, 20)
        for view_name, label in (
            ("all", None),
            ("category", "Home"),
            ("month", "2024-01"),
            ("product", "P1"),
        )
    ]

    monkeypatch.setattr(
        publishing,
        "summary_views",
        lambda df: summary_views(df).filter("view_name != 'month'"),
    )
    with pytest.raises(publishing.InconsistentViewsError):
        publishing.publish_views(orders(spark, [{}]), str(tmp_path))
    assert collect_sorted_rows(views.read()) == published_rows


@pytest.fixture
def history(spark, tmp_path):
    order_history = OrderHistory(spark, str(tmp_path))
    rows = [
        {"order_id": "A"},
        {"order_id": "A"},
        {"order_id": "B", "order_date": FEBRUARY},
    ]
    order_history.create(orders(spark, [*rows, {"order_id": "C", "order_date": MARCH}]))
    return order_history


REVISION_BATCHES = [
    [
        make_revision(9, 1, order_id="A", quantity=2),
        make_revision(2, 1, order_id="B", cancelled=True),
    ],
    [
        make_revision(3, 2, order_id="A", cancelled=True),
        make_revision(4, 1, order_id="B", quantity=7),
    ],
    [
        make_revision(5, 0, order_id="A", quantity=3),
        make_revision(6, 0, order_id="D", quantity=None),
    ],
]


@pytest.mark.parametrize("sequence", list(permutations(range(3))), ids=str)
def test_merge_result_is_independent_of_batch_order(spark, history, sequence):
    for batch_index in sequence:
        history.merge(make_df(spark, REVISION_BATCHES[batch_index], ORDER_REVISIONS))
    result_df = history.read().select("order_id", "quantity", "revision_id")
    assert collect_sorted_rows(result_df) == [
        ("B", 7, 4),
        ("C", 1, None),
        ("D", None, 6),
    ]


def test_merge_rewrites_only_affected_month_partitions(spark, history):
    revisions_df = make_df(
        spark,
        [make_revision(1, 0, order_id="B", order_date=None, total_amount=Decimal(4))],
        ORDER_REVISIONS,
    )
    before = history.table.version()
    assert collect_sorted_rows(history.merge(revisions_df)) == [
        (None, 0, 1, 0, 4),
        ("2024-02", 1, 0, 10, 0),
    ]

    after = history.table.version()
    assert sorted(after.parts) == ["2024-01", "2024-03", "undated"]
    assert all(
        after.parts[month] == before.parts[month] for month in ("2024-01", "2024-03")
    )
    assert history.merge(revisions_df).isEmpty()
    assert history.table.version() == after


def test_interrupted_merge_can_be_retried(spark, history, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    revisions_df = make_df(spark, REVISION_BATCHES[0], ORDER_REVISIONS)
    before = collect_sorted_rows(history.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", interrupt)
        history.merge(revisions_df)
    assert collect_sorted_rows(history.read()) == before
    history.merge(revisions_df)
    assert collect_sorted_rows(history.read().select("order_id", "quantity")) == [
        ("A", 2),
        ("C", 1),
    ]


def test_create_rejects_existing_history_and_merge_requires_one(
    spark, history, tmp_path
):
    with pytest.raises(FileExistsError):
        history.create(orders(spark, [{}]))
    with pytest.raises(FileNotFoundError):
        OrderHistory(spark, f"{tmp_path}/mistyped").merge(
            make_df(spark, REVISION_BATCHES[0], ORDER_REVISIONS)
        )
