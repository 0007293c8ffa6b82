"""Tests for SCD2 versions, snapshots and as-of joins against a row-by-row replay of the change log."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from tests.building import frame
from tests.comparison import assert_rows
from tillhouse.operators.history import as_of_join, build_snapshots, build_scd2_from_log
from tillhouse.operators.scd2 import END_OF_TIME

CHANGE_LOG_SCHEMA = "id string, price int, updated_at timestamp_ntz"
IDS = ["hot"] * 12 + ["warm"] * 4 + ["a", "b", "c", "", None]
TIMES = [
    None,
    *(
        datetime(2022, 1, 1) + timedelta(hours=hours, microseconds=hours % 2)
        for hours in range(60)
    ),
]


@pytest.fixture
def log():
    rng = random.Random(1)
    return [
        (rng.choice(IDS), rng.choice([1, 1, 2, None]), rng.choice(TIMES))
        for _ in range(200)
    ]


def get_price_history(log, key):
    """Return the key's (timestamp, price) pairs in chronological order, breaking timestamp ties by highest price."""
    changes = [
        (ts, price)
        for record_id, price, ts in log
        if record_id == key and key is not None and ts
    ]
    return dict(sorted(changes, key=lambda change: (change[0], change[1] or 0))).items()


def get_change_as_of(log, key, as_of):
    prior_changes = [
        change for change in get_price_history(log, key) if as_of and change[0] <= as_of
    ]
    return prior_changes[-1] if prior_changes else None


def test_scd2_versions_match_reference(spark, any_key_size, log):
    expected = []
    for key in set(IDS):
        version_starts = [
            next(group)
            for _, group in groupby(
                get_price_history(log, key), lambda change: change[1]
            )
        ]
        end_times = [*(ts for ts, _ in version_starts[1:]), END_OF_TIME]
        for version, ((valid_from, price), valid_to) in enumerate(
            zip(version_starts, end_times), start=1
        ):
            expected.append(
                (key, version, price, valid_from, valid_to, valid_to == END_OF_TIME)
            )
    assert_rows(
        build_scd2_from_log(frame(spark, CHANGE_LOG_SCHEMA, *log), "id", ["price"]),
        expected,
    )


def test_as_of_join_matches_reference(spark, any_key_size, log):
    rng = random.Random(2)
    events = [
        (rng.choice([*IDS, None, None, "unknown", "unknown"]), rng.choice(TIMES))
        for _ in range(400)
    ]
    sales_df = frame(spark, "id string, sold_at timestamp_ntz", *events)
    joined_df = as_of_join(
        sales_df, frame(spark, CHANGE_LOG_SCHEMA, *log), "id", "sold_at", ["price"]
    )
    assert_rows(
        joined_df, [(key, ts, get_change_as_of(log, key, ts)) for key, ts in events]
    )


def test_snapshots_match_reference(spark, log):
    snapshot_times = [
        datetime(2021, 1, 1),
        TIMES[3],
        TIMES[4],
        TIMES[30],
        datetime(2023, 1, 1),
    ]
    expected = [
        (ts, key, change[1])
        for ts in snapshot_times
        for key in set(IDS)
        if (change := get_change_as_of(log, key, ts))
    ]
    assert_rows(
        build_snapshots(
            frame(spark, CHANGE_LOG_SCHEMA, *log), "id", ["price"], snapshot_times
        ),
        expected,
    )
