"""Tests for parsing JSON source files. All malformed files are synthetic."""

import random
import re
from datetime import date, datetime

from tests.building import frame
from tests.comparison import assert_rows, connect_duckdb, sample_data_dir
from tests.json_by_hand import parse_products
from tillhouse.ingest.queries import load_products_json
from tillhouse.sources.checked import (
    count_records_per_file,
    get_valid_rows,
    get_rejected_rows,
)
from tillhouse.sources.feeds import PRODUCTS, STORES
from tillhouse.sources.json_elements import split_elements
from tillhouse.sources.json_format import JsonFormat

VALID_RECORD = '{"product_id": "p"}'
EDGE_CASE_VALUES = {
    "product_id": [
        '""',
        '" \\u00e9\\n\\ud83d\\ude00"',
        "7",
        "true",
        "[]",
        "{}",
        f'"{"x" * 50}"',
        f'"{"x" * 51}"',
    ],
    "cost": [
        "1.005",
        "-1.005",
        '"2.675"',
        '"1e2"',
        "1e2",
        "1.005E0",
        "1e400",
        "1e-400",
        "-0",
        "true",
        '""',
        '" 1"',
    ],
    "unit_price": [
        "9999999999999999.99",
        "9999999999999999.995",
        "12345678901234567890",
        "0.004" + "9" * 20,
        "null",
    ],
    "is_active": ["false", '"true"', "1"],
    "created_at": [
        '"2023-01-06T12:06:58"',
        '"2023-01-06 12:06:58"',
        '"2023-02-30T00:00:00"',
        "1673006818",
    ],
    "Product_ID": ['"other case"'],
    "unknown": ['{"nested": [1, {"a": 1}]}', '{"a": 1, "a": 2}'],
}
EDGE_CASE_FILES = [
    *(
        "",
        " ",
        "[]",
        "null",
        "7",
        VALID_RECORD,
        f" [\n{VALID_RECORD},\n{VALID_RECORD}, null, 1, [{VALID_RECORD}], {{}}] ",
    ),
    *(
        f"[{VALID_RECORD}",
        f"[{VALID_RECORD},]",
        f"{VALID_RECORD} {VALID_RECORD}",
        f"{VALID_RECORD},{VALID_RECORD}",
        f"[{VALID_RECORD}] x",
        f"[{VALID_RECORD}]]",
        "{'product_id': 'p'}",
    ),
    *(
        f'[{VALID_RECORD}, {{"cost": {number}}}]'
        for number in ("01", "NaN", "+1", ".5", "1.")
    ),
    f'[{VALID_RECORD}, {{"cost": 1, "cost": 1}}]',
    '{"product_id": "raw\ttab"}',
    *(
        f"[,{VALID_RECORD}]",
        f"[{VALID_RECORD}}}",
        f"[{VALID_RECORD}][{VALID_RECORD}]",
        f'"x" [{VALID_RECORD}]',
        f"[{VALID_RECORD} {VALID_RECORD}]",
        f'[{VALID_RECORD}]"',
        f"]{VALID_RECORD}",
    ),
]


def check(spark, contents, feed=PRODUCTS):
    rows = [
        (str(index), datetime(2023, 1, 1), content.encode())
        for index, content in enumerate(contents)
    ]
    return JsonFormat().check(
        frame(spark, "path string, modified_at timestamp_ntz, piece binary", *rows),
        feed,
    )


def assert_matches_reference_parser(spark, contents):
    valid_df = (
        check(spark, contents)
        .where("_is_record AND _reason IS NULL")
        .select("_path", *PRODUCTS.columns)
    )
    expected = [
        (str(index), *row)
        for index, content in enumerate(contents)
        for row in parse_products(content)
    ]
    assert_rows(valid_df, expected)


def test_edge_case_values_match_reference_parser(spark):
    assert_matches_reference_parser(
        spark,
        [
            f'[{VALID_RECORD}, {{"{key}": {v}}}]'
            for key, values in EDGE_CASE_VALUES.items()
            for v in values
        ],
    )


def test_edge_case_files_match_reference_parser(spark):
    assert_matches_reference_parser(spark, EDGE_CASE_FILES)


def test_randomly_corrupted_files_match_reference_parser(spark):
    original = r'[{"product_id": "a\\", "x": [1, {"y": "]\",{"}]}, 7 ,{"brand":"}"}]'
    rng = random.Random(0)
    offsets = (rng.randrange(len(original)) for _ in range(1500))
    corrupted = [
        original[:i]
        + rng.choice(["", *'[]{},"\\ 1'])
        + original[i + rng.randrange(2) :]
        for i in offsets
    ]
    assert_matches_reference_parser(spark, corrupted)
    for content in map(str.encode, corrupted):
        assert list(split_elements(re.split(b"(?={)", content))) == list(
            split_elements([content])
        )


def test_loads_sample_files(spark):
    data_dir = sample_data_dir("sf0.1")
    contents = connect_duckdb(data_dir).sql("SELECT content FROM stage_json").fetchall()
    expected = [
        (*row, datetime(2023, 2, 1, 5))
        for (content,) in contents
        for row in parse_products(content)
    ]
    assert_rows(load_products_json(spark, data_dir), expected)


def test_reports_counts_and_reasons_for_rejected_files_and_elements(spark):
    checked_df = check(
        spark,
        [
            "[]",
            "[{",
            f'[{VALID_RECORD}, 7, {{"cost": true}}, {{"brand": "{"x" * 101}"}}]',
        ],
    )
    assert_rows(
        count_records_per_file(checked_df).drop("modified_at"),
        [("0", 0, 0, 0), ("1", 1, 0, 1), ("2", 4, 1, 3)],
    )
    reasons = [
        ("1", None, "bad_json"),
        ("2", None, "not_an_object"),
        ("2", "cost", "bad_value"),
    ]
    assert_rows(
        get_rejected_rows(checked_df).drop("line"),
        [*reasons, ("2", "brand", "too_long")],
    )


def test_parses_integers_and_dates(spark):
    content = '[{"open_date": "2020-02-29", "square_footage": 7}, {"square_footage": 7.5}, {"open_date": "02/29/2020"}]'
    valid_df = get_valid_rows(check(spark, [content], STORES), STORES)
    assert_rows(
        valid_df.select("open_date", "square_footage"), [(date(2020, 2, 29), 7)]
    )
