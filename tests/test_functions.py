"""Tests for key hashing, safe division, calendar functions and audit columns."""

from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

import pytest

from tests.building import frame
from tests.comparison import assert_matches_sql, assert_rows, sample_data_dir
from tillhouse.functions.dates import (
    COMPANY_CALENDAR,
    Calendar,
    quarter_starts,
    week_number,
    week_start,
)
from tillhouse.functions.keys import KEY_NULL_TEXT, change_hash, surrogate_key
from tillhouse.functions.numbers import percentage, safe_divide
from tillhouse.models.dim_date import build_date_spine, dim_date
from tillhouse.models.queries import audit_columns
from tillhouse.run import Run
from tillhouse.sql_files import read_sql


def digest(text: str) -> str:
    return md5(text.encode()).hexdigest()


def test_surrogate_key_hashes_columns_as_strings(spark):
    df = frame(
        spark,
        "store bigint, dept bigint, day date",
        (7, 12, date(2021, 3, 5)),
        (None, -1, None),
    )
    expected = [
        (digest("7-12-2021-03-05"),),
        (digest(f"{KEY_NULL_TEXT}--1-{KEY_NULL_TEXT}"),),
    ]
    assert_rows(df.select(surrogate_key("store", "dept", "day")), expected)


def test_only_surrogate_key_distinguishes_null_from_empty_string(spark):
    df = frame(
        spark,
        "name string, price decimal(18,2)",
        (None, Decimal("0.50")),
        ("", Decimal("0.50")),
    )
    assert df.select(surrogate_key("name", "price")).distinct().count() == 2
    assert_rows(
        df.select(change_hash("name", "price")).distinct(), [(digest("||0.50"),)]
    )


@pytest.mark.parametrize(
    ("numerator", "denominator", "quotient", "percent"),
    [
        (1, 4, 0.25, 25.0),
        (-3, 2, -1.5, -150.0),
        (1, 0, 7.0, 0.0),
        (None, None, 7.0, 0.0),
        (None, 2, None, None),
    ],
)
def test_safe_divide_and_percentage(spark, numerator, denominator, quotient, percent):
    df = frame(spark, "a bigint, b bigint", (numerator, denominator))
    assert_rows(
        df.select(safe_divide("a", "b", default=7.0), percentage("a", "b")),
        [(quotient, percent)],
    )


def test_date_dimension_matches_reference_sql(spark):
    dates_df = dim_date(spark, Run(datetime(2023, 1, 1, 6)))
    assert_matches_sql(
        dates_df.drop("created_at"),
        read_sql("models/dim_date"),
        sample_data_dir("sf0.001"),
    )
    assert_rows(
        dates_df.groupBy("created_at").count(), [(datetime(2023, 1, 1, 6), 4017)]
    )


@pytest.mark.parametrize(("inclusive", "last_day"), [(False, 29), (True, 1)])
def test_date_spine_excludes_end_date_unless_inclusive(spark, inclusive, last_day):
    days = build_date_spine(
        spark, Calendar(date(2024, 2, 28), date(2024, 3, 1), inclusive)
    ).collect()
    assert (days[0].date_day.day, days[-1].date_day.day) == (28, last_day)


@pytest.mark.parametrize(
    ("start_month", "day", "fiscal"),
    [
        (2, date(2021, 1, 31), (2020, 12)),
        (2, date(2021, 2, 1), (2021, 1)),
        (10, date(2021, 3, 31), (2020, 6)),
    ],
)
def test_fiscal_year_is_labelled_by_start_year(spark, start_month, day, fiscal):
    calendar = Calendar(fiscal_start_month=start_month)
    assert_rows(
        frame(spark, "d date", (day,)).select(
            calendar.fiscal_year("d"), calendar.fiscal_month("d")
        ),
        [fiscal],
    )


def test_date_key_is_null_outside_the_calendar(spark):
    days = [
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2030, 12, 30),
        date(2030, 12, 31),
        None,
    ]
    keys_df = frame(spark, "d date", *zip(days)).select(COMPANY_CALENDAR.date_key("d"))
    assert_rows(keys_df, zip([None, days[1], days[2], None, None]))


def test_weeks_start_on_monday_including_before_epoch(spark):
    dates_df = frame(
        spark, "d date", (date(2021, 1, 3),), (date(2021, 1, 4),), (date(1969, 12, 31),)
    )
    week_starts_df = dates_df.select(week_number("d").alias("week")).select(
        week_start("week")
    )
    assert_rows(
        week_starts_df,
        [(date(2020, 12, 28),), (date(2021, 1, 4),), (date(1969, 12, 29),)],
    )


def test_quarter_starts_stay_within_the_range():
    assert quarter_starts(date(2021, 1, 2), date(2021, 7, 1)) == [
        date(2021, 4, 1),
        date(2021, 7, 1),
    ]


@pytest.mark.parametrize(
    "settings", [{"end": date(2020, 1, 1)}, {"fiscal_start_month": 13}]
)
def test_rejects_invalid_calendar_settings(settings):
    with pytest.raises(ValueError):
        Calendar(**settings)


def test_audit_columns_identify_the_run(spark, odd_data):
    first_df = audit_columns(spark, odd_data)
    second_df = audit_columns(spark, odd_data)
    audit_column_names = ["created_at", "updated_at", "run_id"]
    assert_matches_sql(
        first_df.drop(*audit_column_names), read_sql("plans/stage_stores"), odd_data
    )
    [audit_row] = first_df.select(*audit_column_names).distinct().collect()
    assert audit_row.created_at == audit_row.updated_at == datetime(2023, 1, 1, 6)
    assert audit_row.run_id and audit_row.run_id != second_df.first().run_id
