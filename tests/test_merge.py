"""Tests for selecting the latest record per key and merging into warehouse tables."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.building import frame
from tests.comparison import assert_rows
from tillhouse.operators.latest import (
    get_latest_records,
    get_latest_keeping_null_keys,
    count_duplicate_key_versions,
)
from tillhouse.operators.merge import (
    DuplicateKeyError,
    find_ambiguous_matches,
    get_high_water_mark,
    merge_groups,
    merge_into,
    merge_latest,
    upsert,
)
from tillhouse.operators.skew import ROWS_PER_TASK_SETTING
from tillhouse.warehouse import by_months

RECORD_SCHEMA = "id string, a string, b int"
DATED_RECORD_SCHEMA = "id string, d date, v int"
JANUARY = date(2022, 1, 7)
FEBRUARY = date(2022, 2, 4)
JULY = date(2022, 7, 1)
EARLY = datetime(2022, 1, 1)
LATE = datetime(2022, 1, 2)


def test_latest_records_take_all_columns_from_one_row_and_rank_nulls_lowest(spark):
    df = frame(
        spark,
        "id string, a string, b int, updated_at timestamp_ntz",
        ("newer wins", "z", 9, EARLY),
        ("newer wins", None, None, LATE),
        ("newer wins", "z", 9, None),
        ("tie", "\uff5e", 9, LATE),
        ("tie", "\U0001f600", 1, LATE),
        (None, "a", 1, LATE),
    )
    expected = [("newer wins", None, None, LATE), ("tie", "\U0001f600", 1, LATE)]
    assert_rows(get_latest_records(df, "id"), expected)
    assert_rows(
        get_latest_records(df, "id", ["b"], count_as="copies"),
        [("newer wins", None, 3), ("tie", 1, 2)],
    )
    assert_rows(
        get_latest_keeping_null_keys(df.union(df), "id"),
        [*expected, *[(None, "a", 1, LATE)] * 2],
    )


def test_duplicate_key_versions_distinguish_null_from_empty_string(spark):
    df = frame(
        spark,
        RECORD_SCHEMA,
        ("k", None, 1),
        ("k", None, 1),
        ("k", "", 1),
        ("once", "", 1),
        *[(None, "", 1)] * 2
    )
    assert_rows(count_duplicate_key_versions(df, "id"), [("k", 3, 2)])


@pytest.mark.parametrize(
    ("update", "insert", "matched", "inserted"),
    [
        (None, None, ("k", None, 2), ("new", "n", 3)),
        (["a"], None, ("k", None, 1), ("new", "n", 3)),
        ([], ["id", "b"], ("k", "old", 1), ("new", None, 3)),
    ],
)
def test_upsert_updates_and_inserts_selected_columns(
    spark, update, insert, matched, inserted
):
    target_df = frame(
        spark, RECORD_SCHEMA, ("k", "old", 1), ("absent", "old", 1), (None, None, 0)
    )
    source_df = frame(
        spark, RECORD_SCHEMA, ("k", None, 2), ("new", "n", 3), (None, None, 0)
    )
    expected = [
        matched,
        inserted,
        ("absent", "old", 1),
        (None, None, 0),
        (None, None, 0),
    ]
    assert_rows(upsert(target_df, source_df, "id", update, insert), expected)


def test_upsert_skips_broadcast_when_matched_keys_exceed_task_row_limit(
    spark, configure, capsys
):
    configure({ROWS_PER_TASK_SETTING: "10"})
    merged_df = upsert(
        spark.range(30).selectExpr("id", "0 AS v"),
        spark.range(10, 40).selectExpr("id", "1 AS v"),
        "id",
    )
    assert_rows(merged_df, [(key, int(key >= 10)) for key in range(40)])
    merged_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_null_in_any_key_column_never_matches(spark):
    target_df = frame(spark, RECORD_SCHEMA, ("k", "x", 1), ("k", None, 1))
    source_df = frame(spark, RECORD_SCHEMA, ("k", "x", 2), ("k", None, 2))
    assert_rows(
        upsert(target_df, source_df, ["id", "a"]),
        [("k", "x", 2), ("k", None, 1), ("k", None, 2)],
    )


def test_duplicate_source_key_is_rejected_and_reported(spark, warehouse):
    table = warehouse.table("dim.t")
    merge_into(table, frame(spark, RECORD_SCHEMA, ("k", "old", 1)), "id")
    source_df = frame(
        spark,
        RECORD_SCHEMA,
        ("k", "a", 1),
        ("k", "a", 1),
        ("new", "a", 1),
        ("new", "b", 1),
    )
    with pytest.raises(DuplicateKeyError):
        merge_into(table, source_df, "id")
    assert_rows(warehouse.read("dim.t"), [("k", "old", 1)])
    assert_rows(
        find_ambiguous_matches(table.read(), source_df, "id"), [("k", 2, 1, True)]
    )


def test_merge_retry_does_not_duplicate_null_key_rows(spark, warehouse):
    for batch in ("first", "second", "second"):
        merge_into(
            warehouse.table("dim.t"),
            frame(spark, RECORD_SCHEMA, (None, batch, 1)),
            "id",
            batch=batch,
        )
    assert_rows(warehouse.read("dim.t"), [(None, "first", 1), (None, "second", 1)])


def test_merge_moves_row_between_partitions_without_rewriting_other_files(
    spark, warehouse
):
    table = warehouse.table("fact.t", by_months("d", 1))
    merge_into(
        table,
        frame(
            spark,
            DATED_RECORD_SCHEMA,
            ("moves", JANUARY, 1),
            ("stays", FEBRUARY, 1),
            ("host", JULY, 1),
        ),
        "id",
    )
    unaffected_files = set(table.read({202202, 202207}).inputFiles())
    merge_into(table, frame(spark, DATED_RECORD_SCHEMA, ("moves", JULY, 2)), "id")
    assert_rows(
        table.read(), [("moves", JULY, 2), ("stays", FEBRUARY, 1), ("host", JULY, 1)]
    )
    assert unaffected_files < set(table.read().inputFiles())


def test_merge_groups_replaces_all_rows_for_a_key_and_is_idempotent(spark, warehouse):
    table = warehouse.table("fact.t", by_months("d"))
    merge_groups(
        table,
        frame(
            spark,
            DATED_RECORD_SCHEMA,
            ("k", JULY, 1),
            ("k", JULY, 1),
            ("other", JULY, 1),
        ),
        ["id", "d"],
    )
    source_rows = [("k", JULY, 2), ("k", JULY, 3), (None, JULY, 4)]
    for _ in range(2):
        merge_groups(
            table, frame(spark, DATED_RECORD_SCHEMA, *source_rows), ["id", "d"]
        )
    assert_rows(table.read(), [*source_rows, ("other", JULY, 1)])


def test_merge_above_high_water_mark_rewrites_no_files(spark, warehouse):
    table = warehouse.table("fact.t", by_months("d"))
    table.overwrite(frame(spark, DATED_RECORD_SCHEMA, ("k", JANUARY, 1)))
    existing_files = set(table.read().inputFiles())
    is_new = col("d") > get_high_water_mark(table, "d")
    merge_groups(
        table,
        frame(spark, DATED_RECORD_SCHEMA, ("k", FEBRUARY, 2)),
        ["id", "d"],
        within=is_new,
    )
    assert existing_files < set(table.read().inputFiles())


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_merge_latest_does_not_depend_on_arrival_order(spark, warehouse, order):
    batches = [("k", JULY, EARLY), ("k", JANUARY, LATE)]
    table = warehouse.table("fact.t", by_months("d"))
    for index in order:
        merge_latest(
            table,
            frame(spark, "id string, d date, updated_at timestamp_ntz", batches[index]),
            "id",
        )
    assert_rows(table.read(), [batches[1]])


@pytest.mark.parametrize(
    ("days", "mark"),
    [([], date(1900, 1, 1)), ([None], date(1900, 1, 1)), ([JULY, None], JULY)],
)
def test_high_water_mark(spark, warehouse, days, mark):
    table = warehouse.table("fact.t", by_months("d"))
    table.overwrite(frame(spark, "d date", *zip(days)))
    assert_rows(spark.range(1).select(get_high_water_mark(table, "d")), [(mark,)])


def test_merges_different_sources_with_the_same_batch_id(spark, warehouse):
    for key in "one", "two", "one":
        merge_into(
            warehouse.table("dim.t"),
            frame(spark, RECORD_SCHEMA, (key, key, 1), (None, key, 1)),
            "id",
            batch="run",
        )
    assert_rows(
        warehouse.read("dim.t"),
        [("one", "one", 1), (None, "one", 1), ("two", "two", 1), (None, "two", 1)],
    )
