"""Generator for a small synthetic test dataset made up mostly of edge cases.

Columns have low cardinality, producing ties, duplicates and boundary values. The data is skewed, with a third of
the rows sharing one sender. Some timestamps fall in a DST gap, and the CSV lines are deliberately corrupted.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import NOW, write_dataset
from tillbook import schemas

_BASE_TIMESTAMPS = (
    NOW,
    NOW - timedelta(days=7),
    NOW - timedelta(days=11),
    datetime(2025, 1, 3),
    datetime(2025, 1, 3, 9),
    datetime(2025, 1, 4),
    datetime(2024, 12, 5),
    datetime(2024, 11, 3, 1, 58),
    datetime(2025, 3, 9, 2, 0),
    datetime(1969, 12, 31, 23, 58),
)
_OFFSETS = (
    *(
        timedelta(minutes=minutes)
        for minutes in (0, 0, 1, 2, 5, 10, 14, 60, 65, 24 * 60)
    ),
    timedelta(microseconds=-1),
    timedelta(minutes=5, microseconds=-1),
)
_AMOUNTS = "0 0.01 -0.01 -250 50 100 100.01 500 2000 5000 10000 10000.01 25000 50000.01 9999999999999.99"
_COLUMN_VALUES = {
    "sender_phone": ["HOT"] * 6
    + [f"P{i}" for i in range(8)]
    + ["", "+P1", "￮", "\U0001f4de"],
    "receiver_phone": ["HOT", "", *(f"P{i}" for i in range(14))],
    "transaction_type": ["P2P_TRANSFER"] * 4
    + ["MERCHANT_PAYMENT", "BILL_PAYMENT", "DEPOSIT", "p2p_transfer", ""],
    "amount": [Decimal(text) for text in _AMOUNTS.split()],
    "fee": [Decimal(text) for text in ("0", "1.00", "1.99", "-0.01", "99999999.99")],
    "location": [
        "Nairobi",
        "Kisii",
        "nairobi",
        " Thika ",
        "",
        "N/A",
        'a "b", c',
        "x\\",
        "a\r\nb\rc\n",
        "é" * 101,
    ],
    "currency": ["KES", "KES ", "\U0001f4de" * 3],
    "status": ["COMPLETED"] * 5 + ["FAILED", "PENDING", "completed"],
    "fraud_risk_score": [
        -(2**31),
        -1,
        0,
        1,
        30,
        31,
        70,
        71,
        71,
        90,
        100,
        101,
        2**31 - 1,
    ],
    "merchant_id": [f"M{i}" for i in range(14)] + [""],
    "reference_number": ["R1", "R2", "#", '"', '"\0', "'; --", "null"],
    "channel": ["APP", "WEB", ""],
    "category": ["Person-to-Person", "Cash In", "Other", ""],
}
_CSV_CELLS = {
    "amount": ["1", "-5.5", "007.50", "1.5000", "9999999999999.99", "NA", "", "20"] * 4
    + ["1.005", "10000000000000", "+1", "1e3", "1.", ".5", " 1", "١", "1,000"],
    "fee": ["0", "1.99", "NULL", "99999999.99"] * 6 + ["100000000", "x"],
    "fraud_risk_score": [
        "15.0",
        "71",
        "-3",
        "NaN",
        "2147483647",
        "-2147483648",
        "-0.00",
    ]
    * 4
    + ["15.5", "2147483648"],
    "transaction_date": [
        "2025-01-03",
        "2025-01-03 00:04:00",
        "2025-01-02T08:00:00.5",
        "2025-03-09 02:30:00",
        "",
    ]
    * 7
    + [
        "2025-02-30",
        "2025-01-03 24:00:00",
        "2025-01-03 10:00",
        "2025-1-3",
        "2025-01-03 10:00:00.1234567",
    ],
    "location": [
        "Nairobi",
        "a, b",
        'say "hi"',
        " N/A",
        "N/A",
        "null",
        "None",
        "x\\",
        '"' * 3000,
    ],
}


def write(output_dir: Path, seed: int = 7) -> str:
    gen = _DataGenerator(seed)
    arrival_times = sorted(
        NOW - gen.choice(_OFFSETS) - timedelta(days=gen.choice([0, 0, 1, 4, 7]))
        for _ in range(500)
    )
    tables = {
        "txn_feed": [
            gen.transaction() | {"feed_seq": 3 * index - 100, "arrived_at": arrived_at}
            for index, arrived_at in enumerate(arrival_times)
        ],
        "stored_transactions": [
            gen.loaded() | {"transaction_key": 7 * index - 50} for index in range(400)
        ],
        "raw_transactions": [
            gen.loaded() | {"transaction_id": f"T{index}"} for index in range(0, 700, 3)
        ],
        "fraud_alerts": [gen.alert() | {"alert_id": 2 * index} for index in range(90)],
        "alert_reviews": [
            review
            for index in range(150)
            for review in [gen.review(index)] * gen.choice([1, 1, 2])
        ],
        "fraud_labels": [
            {"transaction_id": gen.some_id(), "is_fraud": gen.maybe([0, 0, 1, 2])}
            for _ in range(500)
        ],
        "prior_daily_summary": [
            gen.summary(date(2024, 12, 1) + timedelta(days=day))
            for day in range(0, 36, 2)
        ],
        "txn_csv_lines": [
            line for file_id in range(12) for line in gen.csv_file(file_id)
        ],
    }
    for rows in tables.values():
        gen.shuffle(rows)
    return write_dataset(output_dir, **tables)


class _DataGenerator(random.Random):
    def maybe(self, choices):
        return None if self.random() < 0.08 else self.choice(choices)

    def moment(self) -> datetime | None:
        return self.maybe([self.choice(_BASE_TIMESTAMPS) + self.choice(_OFFSETS)])

    def some_id(self) -> str | None:
        return self.maybe([f"T{self.randrange(700)}"] * 12 + ["T1", "t1", "T1 ", ""])

    def transaction(self) -> dict:
        record = {
            column: self.maybe(choices) for column, choices in _COLUMN_VALUES.items()
        }
        return record | {
            "transaction_id": self.some_id(),
            "transaction_date": self.moment(),
        }

    def loaded(self) -> dict:
        return self.transaction() | {
            "load_timestamp": self.choice([self.moment(), NOW - timedelta(hours=2)])
        }

    def analyst_fields(self) -> dict:
        return {
            "status": self.choice(
                [
                    "OPEN",
                    "OPEN",
                    "IN_REVIEW",
                    "CONFIRMED",
                    "DISMISSED",
                    "open",
                    "",
                    None,
                ]
            ),
            "analyst_assigned": self.choice(["one", "two", "", None]),
            "resolution_notes": self.choice(["first line\nsecond line", "", None]),
        }

    def alert(self) -> dict:
        return self.analyst_fields() | {
            "transaction_id": self.some_id(),
            "alert_timestamp": self.moment(),
            "risk_score": self.maybe(_COLUMN_VALUES["fraud_risk_score"]),
            "alert_type": self.maybe(["High Risk", "Manual"]),
            "resolved_timestamp": self.choice([self.moment(), None]),
        }

    def review(self, review_id: int) -> dict:
        keys = {
            "review_id": review_id,
            "alert_id": self.maybe(range(60)),
            "reviewed_at": self.maybe(_BASE_TIMESTAMPS[:3]),
        }
        return self.analyst_fields() | keys

    def summary(self, summary_date: date) -> dict:
        metrics = {
            column: self.maybe([0, 3, 12]) for column in schemas.DAILY_SUMMARY.names
        }
        return metrics | {"summary_date": summary_date}

    def csv_file(self, file_id: int) -> list[dict]:
        columns = [
            *schemas.REQUIRED_COLUMNS,
            *self.sample(schemas.OPTIONAL_COLUMNS, self.choice([3, 9, 9])),
        ]
        columns += self.choice([[], ["amount"], ["note", "Fee", ""]])
        self.shuffle(columns)
        quote_all = file_id % 3 == 0
        header = _format_csv_line(columns, quote_all)
        malformed_headers = {
            1: header.replace("amount", "amount "),
            2: f'{header},"open',
            4: "",
        }
        lines = ["", malformed_headers.get(file_id, header)]
        for _ in range(0 if file_id in (4, 5) else 50):
            cells = [
                self.choice(_CSV_CELLS.get(column, ["A", "COMPLETED", ""]))
                for column in columns
            ]
            cells[columns.index("transaction_id")] = self.some_id() or ""
            line = _format_csv_line(cells, quote_all)
            bad_lines = [
                "",
                header,
                _format_csv_line(cells[:4], quote_all),
                f"{line},",
                f'"{line}',
                f'x"y{line}',
                " ",
            ]
            lines.append(self.choice(bad_lines) if self.random() < 0.15 else line)
        return [
            {"file_id": file_id, "line_no": 2 * index, "line_text": text}
            for index, text in enumerate(lines)
        ]


def _format_csv_line(cells: list[str], quote_all: bool) -> str:
    def format_cell(cell: str) -> str:
        return (
            '"' + cell.replace('"', '""') + '"'
            if quote_all or set(cell) & set('",')
            else cell
        )

    return ",".join(map(format_cell, cells))
