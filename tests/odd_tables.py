"""Generate small, low-cardinality random tables so that nulls, ties, duplicates and boundary values occur together.

All names, addresses and malformed lines are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import build_raw_table
from tillhouse.sources.feeds import (
    ALL_FEEDS,
    BOOLEAN,
    DATE,
    INTEGER,
    TIMESTAMP,
    ColumnType,
    Feed,
)

ROW_COUNTS = {
    "department": 900,
    "store_master": 14,
    "store_metrics": 160,
    "orders": 200,
    "order_items": 240,
}
ID_CARDINALITIES = {
    "order_id": 60,
    "order_item_id": 150,
    "customer_id": 25,
    "product_id": 12,
    "supplier_id": 40,
}

TEXTS = [
    "a",
    "A",
    " a",
    "",
    "b||c",
    "NULL",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
    'say "x", \\',
]
DATES = [
    *(
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2020, 1, 31),
        date(2020, 2, 1),
        date(2020, 2, 29),
    ),
    *(
        date(2021, 6, 25) + timedelta(weeks=weeks)
        for weeks in (0, 1, 2, 5, 27, 28, 52, 53, 54, 60)
    ),
    *(date(2022, 7, 3), date(2022, 9, 30), date(2022, 11, 25)),
]
LATE_DATES = [date(2030, 12, 30), date(2030, 12, 31)]
RUN_TIME = datetime(2022, 7, 1, 6)
TIMES = [
    *(
        datetime(2019, 11, 2, 5),
        datetime(2020, 1, 1),
        datetime(2021, 3, 14, 2, 30),
        datetime(2021, 4, 1, 6),
    ),
    *(
        datetime(2022, 1, 1, 6),
        RUN_TIME - timedelta(microseconds=1),
        RUN_TIME,
        datetime(2022, 10, 1, 0, 0, 0, 1),
    ),
    *(datetime(2022, 12, 31, 5), datetime(2023, 3, 1)),
]
NUMBERS = {
    "store": [1, 1, 1, 2, 3, 4, 5, -6],
    "dept": [1, 1, 2, 3, 4, 5, 0],
    "size": [0, -1, 39_999, 40_000, 130_000, 180_000],
    "quantity": [0, 1, 2, -3],
    "temperature": [-10, -0.5, 0, 9.99, 10, 71.3],
    "fuel_price": [-0.1, 2.499, 2.5, 3.1],
    "cpi": [0, 211.000001, 211.5, 140.25],
    "unemployment": [7.1],
    "weekly_sales": [
        0,
        0.1,
        0.2,
        -0.3,
        100,
        100,
        101.5,
        103,
        97.25,
        99,
        98,
        104,
        1000,
        -50,
    ],
}
MALFORMED_FIELDS = [
    '"open',
    '"closed"late',
    "1e3",
    "2023-02-30",
    "maybe",
    "x" * 2001,
    "a\\,b",
    "  ",
    "null",
    "9" * 20,
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write all raw tables and both stage tables."""
    rng = random.Random(seed)
    for feed in ALL_FEEDS:
        records = [_record(rng, feed) for _ in range(ROW_COUNTS.get(feed.name, 110))]
        duplicates = rng.sample(records, len(records) // 8)
        pq.write_table(
            build_raw_table(feed, records + duplicates),
            output_dir / f"{feed.table}.parquet",
        )
    lines = [
        line
        for feed in ALL_FEEDS
        for file_index in range(3)
        for line in _generate_csv_lines(rng, feed, file_index)
    ]
    unmatched_lines = [
        {**lines[1], "path": path} for path in ("orders_archive/old.csv", "readme")
    ]
    pq.write_table(
        pa.Table.from_pylist(lines + unmatched_lines), output_dir / "stage_csv.parquet"
    )
    contents = [
        '[{"product_id": "\u00e9", "cost": 1.005}, 7]',
        '{"product_id": "p"}',
        "[]",
        "",
        '[{"cost": 01}]',
    ]
    documents = [
        {
            "path": f"products_json/{file_index}.json",
            "content": content,
            "modified_at": RUN_TIME,
        }
        for file_index, content in enumerate(contents)
    ]
    pq.write_table(pa.Table.from_pylist(documents), output_dir / "stage_json.parquet")


def _record(rng: random.Random, feed: Feed) -> dict[str, object]:
    record = {
        name: _value(rng, name, column_type)
        for name, column_type in feed.columns.items()
    }
    record_date = record.get("date")
    loaded_at = rng.choice(TIMES)
    # Load weekly rows on or after their date; otherwise incremental runs would find no new rows.
    if record_date and record_date > loaded_at.date():
        loaded_at = min(
            timestamp for timestamp in TIMES if timestamp.date() >= record_date
        )
    if record_date and loaded_at > RUN_TIME and rng.random() < 0.1:
        record["date"] = rng.choice(LATE_DATES)
    return {**record, "loaded_at": loaded_at}


def _value(rng: random.Random, name: str, column_type: ColumnType) -> object:
    if rng.random() < 0.1:
        return None
    if name.endswith("_id"):
        return rng.choice(
            [
                "X0",
                "X0",
                "x0",
                "",
                *[f"X{rng.randrange(ID_CARDINALITIES.get(name, 8))}"] * 6,
            ]
        )
    if column_type.sql == "string":
        return rng.choice(TEXTS) if rng.random() < 0.2 else "a"
    values_by_type = {
        DATE: DATES,
        TIMESTAMP: TIMES,
        BOOLEAN: [True, False],
        INTEGER: [1, 2],
    }
    return rng.choice(
        NUMBERS.get(name) or values_by_type.get(column_type, [0, 0.5, 0.5, 0.5, -3, 20])
    )


def _generate_csv_lines(
    rng: random.Random, feed: Feed, file_index: int
) -> list[dict[str, object]]:
    def generate_field(name: str, column_type: ColumnType) -> str:
        if rng.random() < 0.04:
            return rng.choice(MALFORMED_FIELDS)
        value = _value(rng, name, column_type)
        text = "" if value is None else str(value)
        return rng.choice([text, f" {text}\t", '"' + text.replace('"', '""') + '"'])

    def generate_line() -> str:
        fields = [
            generate_field(name, column_type)
            for name, column_type in feed.columns.items()
        ]
        return ",".join(
            rng.choice([fields, fields, fields, fields[:2], [*fields, "extra"], []])
        )

    lines = [
        ",".join(feed.columns),
        *(generate_line() + rng.choice(["", "\r"]) for _ in range(25 * file_index)),
    ]
    path = (
        f"{feed.name}/2023-01/part {file_index}.csv"
        if file_index == 1
        else f"{feed.name}/part{file_index}.csv.gz"
    )
    return [
        {
            "path": path,
            "line_no": line_no,
            "line": line,
            "modified_at": datetime(2023, 1, 14 + file_index),
        }
        for line_no, line in enumerate(lines, start=1)
    ]
