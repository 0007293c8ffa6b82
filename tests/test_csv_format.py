"""Tests for CSV field splitting and type conversion. All malformed lines are synthetic."""

import random
import re
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.building import frame
from tests.comparison import assert_rows, connect_duckdb, sample_data_dir
from tests.dates_by_hand import parse_timestamp
from tillhouse.sources.csv_format import NULL_TOKENS, WHITE_SPACE, CsvFormat
from tillhouse.sources.feeds import (
    BOOLEAN,
    DATE,
    INTEGER,
    TIMESTAMP,
    Feed,
    SchemaError,
    decimal,
    text,
)

THREE_COLUMN_FEED = Feed("texts", {"a": text(), "b": text(), "c": text()})
NOON = datetime(2023, 1, 6, 12, 6, 58)
BAD_VALUE_REASON = "bad_value"
DATE_DETECTION_FORMAT = CsvFormat(detect_dates=True)


def check(spark, feed, lines, file_format=CsvFormat()):
    rows = [(str(index), NOON, line) for index, line in enumerate(lines)]
    return file_format.check(
        frame(spark, "path string, modified_at timestamp_ntz, line string", *rows), feed
    )


def assert_parsed_values(spark, column_type, expected, file_format=CsvFormat()):
    raw_values = list(expected)
    rows = check(
        spark,
        Feed("one", {"v": column_type}),
        [f'"{value}"' for value in raw_values],
        file_format,
    ).collect()
    assert {
        raw_values[int(row["_path"])]: row["_reason"] or row.v for row in rows
    } == expected


def reference_split_line(line: str) -> list[str | None] | None:
    """Split a line into fields character by character, returning None if its quoting is malformed."""
    remaining, fields = line.rstrip("\r"), []
    while True:
        remaining = remaining.lstrip(WHITE_SPACE)
        value = ""
        padding = ""
        if remaining.startswith('"'):
            while remaining.startswith('"'):
                quoted_text, closing_quote, remaining = remaining[1:].partition('"')
                if not closing_quote:
                    return None
                value += quoted_text + ('"' if remaining.startswith('"') else "")
            remaining = remaining.lstrip(WHITE_SPACE)
        else:
            while remaining and remaining[0] != ",":
                step = 2 if remaining[0] == "\\" and len(remaining) > 1 else 1
                if remaining[0] in WHITE_SPACE:
                    padding += remaining[0]
                else:
                    value = value + padding + remaining[step - 1]
                    padding = ""
                remaining = remaining[step:]
        fields.append(None if value in NULL_TOKENS else value)
        if not remaining.startswith(","):
            return None if remaining else fields
        remaining = remaining[1:]


def test_splits_lines_into_fields(spark):
    examples = {
        " a ,\tb c\t,d\r": ("a", "b c", "d"),
        '" a, ""b"" " , c"d ,"\\n"': (' a, "b" ', 'c"d', "\\n"),
        r"a\,b,c\\,d" + "\\": ("a,b", "c\\", "d\\"),
        'NULL,"null",Null': (None, None, "Null"),
        "short": ("short", None, None),
        "a,b,c,extra": ("a", "b", "c"),
        "a;b;c": ("a;b;c", None, None),
    }
    assert_rows(
        check(spark, THREE_COLUMN_FEED, examples).select("a", "b", "c"),
        examples.values(),
    )


def test_random_lines_match_reference_parser(spark):
    rng = random.Random(6)
    tokens = [
        ",",
        ",",
        ",",
        '"',
        '"',
        '""',
        "\\",
        " ",
        "\t",
        "\r",
        "a",
        "NULL",
        "\u00e9",
        "\u2028",
        "\U0001f600",
    ]
    lines = ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(5000)]
    for row in check(spark, THREE_COLUMN_FEED, lines).collect():
        line = lines[int(row["_path"])]
        fields = reference_split_line(line)
        assert row["_is_record"] == bool(line.strip(WHITE_SPACE)), repr(line)
        assert row["_reason"] == (None if fields else "bad_quoting"), repr(line)
        assert [row.a, row.b, row.c] == [*(fields or []), None, None, None][:3], repr(
            line
        )


def test_very_long_lines_are_not_truncated(spark):
    quoted = 'x""' * 200_000
    escaped = r"y\, " * 200_000
    row = check(
        spark, THREE_COLUMN_FEED, [f'"{quoted}",{escaped}z' + ",more" * 100_000]
    ).first()
    assert (row.a, row.b, row.c) == ('x"' * 200_000, "y, " * 200_000 + "z", "more")


def test_custom_delimiter_and_null_tokens(spark):
    tsv_format = CsvFormat(delimiter="\t", null_tokens=("-",))
    parsed_df = check(
        spark, THREE_COLUMN_FEED, ["a,b\t-\tNULL", ' "a\tb" \t\tc'], tsv_format
    )
    assert_rows(
        parsed_df.select("a", "b", "c"), [("a,b", None, "NULL"), ("a\tb", "", "c")]
    )


def test_reads_reordered_column_subset(spark):
    feed = Feed("mixed", {"id": text(2), "day": DATE, "n": INTEGER})
    assert_rows(
        check(spark, feed, ["7,ab"], CsvFormat(columns=("n", "id"))).select(
            *feed.columns
        ),
        [("ab", None, 7)],
    )
    with pytest.raises(SchemaError, match="typo"):
        check(spark, feed, [], CsvFormat(columns=("typo",)))


def test_reports_first_invalid_column_unless_quoting_is_malformed(spark):
    feed = Feed("mixed", {"id": text(2), "n": INTEGER})
    lines = ["\U0001f600\U0001f600,1", "abc,x", "ab,x", 'abc,x,"extra', ",1", " \r"]
    results_df = (
        check(spark, feed, lines, CsvFormat(required=("id",)))
        .orderBy("_path")
        .select("_reason", "_column")
    )
    expected_errors = [
        ("too_long", "id"),
        (BAD_VALUE_REASON, "n"),
        ("bad_quoting", None),
        ("missing_key", "id"),
    ]
    assert list(map(tuple, results_df.collect())) == [
        (None, None),
        *expected_errors,
        (None, None),
    ]


def test_parses_integers(spark):
    invalid = dict.fromkeys(
        ["1.0", "1e3", " 1", "9223372036854775808", "\u0661", "-", "1_000"],
        BAD_VALUE_REASON,
    )
    assert_parsed_values(
        spark,
        INTEGER,
        {"+007": 7, "-9223372036854775808": -(2**63), "0" * 40 + "1": 1, **invalid},
    )


def test_decimals_round_half_away_from_zero_and_reject_overflow(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "+999.994": "999.99",
        "0." + "4" * 60: "0.44",
        "0" * 50 + "5": "5",
    }
    invalid = dict.fromkeys(
        ["999.995", "1.", ".5", "1e2", "1,5", "NaN", "9" * 50], BAD_VALUE_REASON
    )
    assert_parsed_values(
        spark,
        decimal(5, 2),
        {**{key: Decimal(value) for key, value in valid.items()}, **invalid},
    )


def test_parses_booleans(spark):
    truthy = ["TRUE", "t", "Yes", "y", "oN", "1"]
    falsy = ["False", "F", "no", "N", "OFF", "0"]
    assert_parsed_values(
        spark,
        BOOLEAN,
        {
            **dict.fromkeys(truthy, True),
            **dict.fromkeys(falsy, False),
            "2": BAD_VALUE_REASON,
            "ja": BAD_VALUE_REASON,
        },
    )


def test_parses_dates(spark):
    valid = dict.fromkeys(
        ["2024-02-29", "02/29/2024", "29-fEB-2024"], date(2024, 2, 29)
    )
    invalid = [
        "2023-02-29",
        "13/01/2023",
        "2023-1-6",
        "06-Foo-2023",
        "2023",
        "2023-01-06 12:06:58",
        "0000-01-01",
    ]
    assert_parsed_values(
        spark, DATE, {**valid, **dict.fromkeys(invalid, BAD_VALUE_REASON)}
    )


def test_parses_timestamps(spark):
    valid = dict.fromkeys(
        ["2023-01-06 12:06:58", "2023-01-06T12:06:58.0", "01/06/2023 12:06:58"], NOON
    )
    invalid = [
        "2023-01-06",
        "2023-01-06 24:00:00",
        "2023-01-06 12:06:60",
        "2023-01-06 12:06:58Z",
    ]
    invalid += ["2023-01-06 12:06:58.1234567", "01/06/2023 12:06:58.1", "now"]
    fractional = {"2023-01-06 12:06:58.12": NOON.replace(microsecond=120_000)}
    assert_parsed_values(
        spark,
        TIMESTAMP,
        {**valid, **fractional, **dict.fromkeys(invalid, BAD_VALUE_REASON)},
    )


def test_date_detection_parses_offsets_epochs_and_lenient_formats(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    noon_inputs = [
        *(
            "1673006818",
            "1673006818000",
            "1673006818000000",
            "1673006818000000999",
            "0" * 20 + "1673006818",
        ),
        *(
            "2023-01-06t12:06:58z",
            "2023-01-06 12:06:58.000000999 +02:00",
            "2023-1-6 12:06:58-0530",
        ),
        "1/6/2023 12:06:58",
        *(
            "Mon, 6 JAN 2023 12:06:58 pm +01",
            "Fri, 06 Jan 2023 12:06:58",
            "Fri Jan 6 12:06:58 Z 2023",
        ),
    ]
    other_valid = {
        "6-jan-2023": datetime(2023, 1, 6),
        "2023-1-6T7": datetime(2023, 1, 6, 7),
        "2023-1-6 7:05 -14": datetime(2023, 1, 6, 7, 5),
        "Fri, 6 Jan 2023 12:30:00.5 AM": datetime(2023, 1, 6, 0, 30, 0, 500_000),
        "0": datetime(1970, 1, 1),
        "20230115": datetime(1970, 8, 23, 3, 28, 35),
        "31536000000": datetime(1971, 1, 1),
        "-31536000000": datetime(970, 8, 31),
    }
    invalid = [
        *(
            "2023-02-30T12:00Z",
            "2023-1-6 24",
            "2023-1-6 7Z",
            "2023-1-6 7:05+15",
            "2023-01-06 12:06:58 UTC",
            "23-01-06",
        ),
        *(
            "1/6/2023 12:06",
            "1/6/2023 1:06:58 PM",
            "6-Jan-2023 12:06:58",
            "6 Jan 2023",
            "Fri, 6 Jan 2023 13:00:00 PM",
        ),
        *(
            "Fri Jan  6 12:06:58 Z 2023",
            "Fri Jan 6 12:06:58 2023",
            "yesterday",
            "+5",
            "9" * 19,
            "-62135596801",
        ),
    ]
    expected = {
        **dict.fromkeys(noon_inputs, NOON),
        **other_valid,
        **dict.fromkeys(invalid, BAD_VALUE_REASON),
    }
    assert_parsed_values(spark, TIMESTAMP, expected, DATE_DETECTION_FORMAT)
    assert {
        value: parse_timestamp(value) or BAD_VALUE_REASON for value in expected
    } == expected


def test_date_detection_matches_reference_parser_on_sample_data(spark):
    query = """SELECT DISTINCT trim(unnest(regexp_extract_all(line, '"[^"]*"|[^,"]+')), '" ') FROM stage_csv_mixed"""
    raw_values = [
        value
        for (value,) in connect_duckdb(sample_data_dir("sf0.01")).sql(query).fetchall()
    ]
    with_digits = filter(
        re.compile(r"[\w ,.:/+-]*\d[\w ,.:/+-]*").fullmatch, raw_values
    )
    assert_parsed_values(
        spark,
        TIMESTAMP,
        {value: parse_timestamp(value) or BAD_VALUE_REASON for value in with_digits},
        DATE_DETECTION_FORMAT,
    )


def test_utc_conversion_applies_to_timestamps_but_not_dates(spark):
    utc_format = replace(DATE_DETECTION_FORMAT, zones_to_utc=True)
    timestamps = dict.fromkeys(
        ["2023-1-6 6:36:58-0530", "2023-01-07T00:06:58+12"], NOON
    )
    assert_parsed_values(spark, TIMESTAMP, timestamps, utc_format)
    assert_parsed_values(
        spark,
        DATE,
        dict.fromkeys(["2023-01-06T23:30:00-08:00", "1673006818"], NOON.date()),
        utc_format,
    )


@pytest.mark.parametrize("delimiter", ["", "||", '"', "\\"])
def test_rejects_invalid_delimiter(delimiter):
    with pytest.raises(ValueError):
        CsvFormat(delimiter)
