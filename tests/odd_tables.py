"""Synthetic shop tables full of edge cases: nulls, duplicates, ties, extreme values and malformed lines.

Values are drawn from small pools, so that keys collide and thresholds are met with few rows.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import HEADER, make_arrow_table, at
from tillroll import schema

TABLE_SCHEMAS = {
    "shop_orders": schema.ORDERS,
    "export_lines": schema.EXPORT_LINES,
    "feed_lines": schema.FEED_LINES,
    "checkout_events": schema.CHECKOUT_EVENTS,
    "order_revisions": schema.ORDER_REVISIONS,
}

_EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "\t",
        "a,b",
        'say "hi"',
        "back\\",
        "in\tner",
        "#",
        "null",
        "é",
        "e\u0301",
    ),
    # These two sort one way by code point and the other way in UTF-16.
    *("\uff21", "\U0001f600"),
]
# Synthetic values used to corrupt a CSV field.
_EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        "two",
        "2.0",
        "+3",
        "-0",
        "007",
        " 4\t",
        "4\u00a0",
        "4\x7f",
        "\u0664",
        "1_000",
        "0x1F",
        "3d",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "99999999999999999999",
        "9999999999999999.995",
    ),
    *(
        ".5",
        "5.",
        ".",
        "-.005",
        "1.005",
        "1.25e2",
        "1E-3",
        "1e",
        "1e400",
        "NaN",
        "Infinity",
        "$5",
    ),
    *(
        "2024-02-29",
        "2023-02-29",
        "2024-1-5",
        "2024-01-05T00",
        "2024",
        "order_id",
        '""',
        '"1"',
        '"open',
    ),
]


def _parse_amounts(text: str) -> list[Decimal]:
    return [Decimal(amount) for amount in text.split()]


class _EdgeCaseGenerator:
    def __init__(self, seed: int, midnight: datetime):
        self.random = random.Random(seed)
        self.midnight = midnight

    def pick(self, typical: list, edge_cases: list):
        """Return a typical value, biased toward the first ones, or occasionally an edge case or null."""
        if self.random.random() < 0.12:
            return self.random.choice([None, None, *edge_cases])
        return typical[
            min(
                self.random.randrange(len(typical)), self.random.randrange(len(typical))
            )
        ]

    def text(self, *typical: str):
        return self.pick(
            list(typical),
            [
                *_EDGE_CASE_TEXTS,
                typical[0].lower(),
                f" {typical[0]}",
                f"{typical[0]}\u00a0",
            ],
        )

    def order(self, order_id: str) -> dict:
        dates = [
            date(2024, 12, 27) + timedelta(offset)
            for offset in (0, 1, 2, 3, 5, 6, 7, 28, 29, 36, 200, 290, 365)
        ]
        return {
            "order_id": order_id,
            "customer_id": self.text(*(f"C{i}" for i in range(12))),
            "product_id": self.text(*(f"P{i}" for i in range(9))),
            "category": self.text("Home", "Toys", "HOME"),
            "price": self.pick(
                _parse_amounts("9.00 9.99 27.00 3.00"),
                _parse_amounts("0 -1 0.01 27.01 2.99 9999999999.99"),
            ),
            "discount": self.pick(
                _parse_amounts("0 0.05 0.30"), _parse_amounts("-0.05 0.31 1 99.99")
            ),
            "quantity": self.pick(
                [1, 2, 5, 3, 20], [0, -1, -20, 51, 2**31 - 1, -(2**31)]
            ),
            "payment_method": self.text("UPI", "COD"),
            "order_date": self.pick(
                dates, [date(1969, 12, 31), date(2024, 2, 29), date(2099, 12, 31)]
            ),
            "delivery_time_days": self.pick([1, 2, 10], [0, -1, 400]),
            "region": self.text("North", "East"),
            "returned": self.text("No", "Yes"),
            "total_amount": self.pick(
                _parse_amounts("9.00 9.49 18.00 8.55"),
                _parse_amounts("0 -9 0.01 9999999999999999.99"),
            ),
            "shipping_cost": self.pick(
                _parse_amounts("2 12"), _parse_amounts("1.99 12.01")
            ),
            "profit_margin": self.pick(
                _parse_amounts("1 -1"), _parse_amounts("0 -9999999999999999.99")
            ),
            "customer_age": self.pick([18, 29, 30, 70], [17, 71, -1]),
            "customer_gender": self.text("Female", "Male"),
        }

    def line(self, order_id: str) -> str:
        def format_csv_field(value) -> str:
            text = "" if value is None else str(value)
            return (
                '"' + text.replace('"', '""') + '"'
                if "," in text or '"' in text
                else text
            )

        fields = [format_csv_field(value) for value in self.order(order_id).values()]
        if self.random.random() < 0.3:
            fields[self.random.choice([0, 2, 4, 6, 6, 8, 12, 12])] = self.random.choice(
                _EDGE_CASE_FIELDS
            )
        full_line = ",".join(fields)
        truncated = ",".join(fields[: self.random.choice([1, 6, 7, 12, 13, 16])])
        malformed = [
            "",
            " \t",
            ",,,",
            HEADER,
            f" {HEADER}",
            truncated,
            f"{truncated},,,,,,,",
            f"{truncated}, ",
            f"{full_line},",
            full_line * 2,
        ]
        return (
            self.random.choice(malformed) if self.random.random() < 0.2 else full_line
        )

    def order_id(self) -> str:
        return self.pick([f"O{self.random.randrange(3000)}"], ["", " O1", "o1"]) or "O1"

    def arrival(self) -> datetime:
        """Return an arrival time on or near a window boundary, from spaced bursts on both sides of midnight."""
        burst_offset = self.random.choice(
            [-40, -30, -20, 0, 10, 20, 60, 300, 310, 600, 900, 4000]
        )
        return self.midnight + timedelta(
            seconds=burst_offset
            + self.random.choice([0, 0, 0.000001, -0.000001, 5, 9.5])
        )

    def event(self, event_id: int) -> dict:
        arrival = self.arrival()
        valid_times = [
            arrival - timedelta(seconds=delay) for delay in (0, 10, 120, 0.5)
        ]
        outlier_times = [
            arrival - timedelta(seconds=120.000001),
            arrival + timedelta(days=365),
            datetime.fromtimestamp(0, UTC),
        ]
        timestamps = {
            "received_at": arrival,
            "event_time": self.pick(valid_times, outlier_times),
        }
        return self.order(self.order_id()) | timestamps | {"event_id": event_id}

    def tables(self) -> dict[str, list[dict]]:
        orders = [self.order(f"O{i}") for i in range(1200)] + [
            self.order(""),
            self.order(" O2999 "),
        ]
        events = [self.event(i) for i in range(600)]
        redelivered = [
            event
            | {
                "event_id": -i,
                "received_at": event["received_at"] + timedelta(seconds=i % 3 * 50),
            }
            for i, event in enumerate(events[:90], start=1)
        ]
        spike_events = [
            self.event(i) | {"product_id": "P99", "received_at": self.midnight}
            for i in range(600, 610)
        ]
        revisions = [
            self.order(f"O{self.random.randrange(1160, 1230)}")
            | {
                "revision_id": i,
                "revised_at": at(self.random.randrange(4)),
                "cancelled": i % 4 == 0,
            }
            for i in range(150)
        ]
        file_names = ["b.csv", "a.csv", "B.csv", "c, d.csv"]
        exports = [
            (self.random.choice(file_names), self.line(self.order_id()))
            for _ in range(900)
        ]
        exports += [
            ("header.csv", HEADER),
            *(("resent.csv", text) for name, text in exports if name == "a.csv"),
        ]
        return {
            "shop_orders": orders + orders[:30] + orders[:1] * 200,
            "export_lines": [
                {"line_id": -i, "file_name": name, "line_no": i + 1, "line": text}
                for i, (name, text) in enumerate(exports)
            ],
            "feed_lines": [
                {
                    "message_id": i,
                    "received_at": self.arrival(),
                    "line": self.line(self.order_id()),
                }
                for i in range(900)
            ],
            "checkout_events": events + redelivered + spike_events,
            "order_revisions": revisions + revisions[:10],
        }


def write_tables(directory: Path, tables: dict[str, list[dict]]) -> Path:
    """Write all five tables, each as a directory of three Parquet files. Omitted tables are written empty."""
    for name, table_schema in TABLE_SCHEMAS.items():
        (directory / f"{name}.parquet").mkdir()
        for part in range(3):
            part_table = make_arrow_table(tables.get(name, [])[part::3], table_schema)
            pq.write_table(
                part_table, directory / f"{name}.parquet" / f"{part}.parquet"
            )
    return directory


def write_edge_case_tables(directory: Path, seed: int = 7) -> Path:
    """Write the synthetic edge case tables. Messages and events arrive before and after the Unix epoch."""
    return write_tables(
        directory, _EdgeCaseGenerator(seed, datetime.fromtimestamp(0, UTC)).tables()
    )
