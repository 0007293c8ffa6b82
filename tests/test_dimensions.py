"""Tests for Type 1 and Type 2 slowly changing dimensions (SCD)."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from tests.building import Stopped, frame, build_raw_df, fail_before_publish
from tests.comparison import assert_rows
from tillhouse.models.entities import backfill_store_history, merge_customer_changes
from tillhouse.operators.merge import DuplicateKeyError
from tillhouse.operators.scd1 import refresh_scd1_dimension, scd1_merge
from tillhouse.operators.scd2 import IS_CURRENT_PARTITIONING, END_OF_TIME, Scd2Spec
from tillhouse.run import Run
from tillhouse.sources.feeds import CUSTOMERS
from tillhouse.sources.raw import RawTables

T1, T2, T3, T4 = (datetime(2022, month, 1, 6) for month in (1, 4, 7, 10))
PERSON_SCHEMA = "id string, city string, name string"
CITY_SCD2 = Scd2Spec("id", ["city"], key_column="person_key")
VERSION_COLUMNS = ("id", "city", "valid_from", "valid_to", "is_current")


def build_people_df(spark, **cities):
    return frame(
        spark,
        PERSON_SCHEMA,
        *((person_id, city, "untracked") for person_id, city in cities.items())
    )


def test_scd1_overwrites_selected_columns_and_preserves_created_at(spark, warehouse):
    table = warehouse.table("dim.t")
    runs = {
        T1: [("a", "Oslo", "first"), ("b", "Rome", "first")],
        T2: [("a", None, "second"), ("c", "Bern", "second")],
    }
    for run_time, rows in runs.items():
        scd1_merge(
            table,
            frame(spark, PERSON_SCHEMA, *rows),
            "id",
            ["city"],
            ["city", "name"],
            Run(run_time),
        )
    expected = [
        ("a", None, "first", T1, T2),
        ("b", "Rome", "first", T1, T1),
        ("c", "Bern", "second", T2, T2),
    ]
    assert_rows(table.read(), expected)


def test_scd1_refresh_reads_only_rows_after_watermark(spark, warehouse):
    table = warehouse.table("dim.t")
    change_log = [("a", "Oslo", T2)]
    for new_rows in (
        [],
        [
            ("a", "Rome", T3),
            ("older", "Bern", T1),
            ("equal", "Bern", T2),
            ("untimed", "", None),
        ],
        [],
    ):
        change_log += new_rows
        refresh_scd1_dimension(
            table,
            frame(
                spark, "id string, city string, updated_at timestamp_ntz", *change_log
            ),
            "id",
            ["city"],
        )
    assert_rows(table.read(), [("a", "Rome", T3)])


@pytest.mark.parametrize("layout", [IS_CURRENT_PARTITIONING, None])
def test_scd2_records_changed_and_reverted_values(spark, warehouse, layout):
    table = warehouse.table("dim.t", layout)
    CITY_SCD2.merge(
        table,
        build_people_df(spark, moves="Oslo", stays=None, missing="Rome", blanked=None),
        Run(T1),
    )
    CITY_SCD2.merge(
        table,
        build_people_df(spark, moves="Bern", stays=None, new="Rome", blanked=""),
        Run(T2),
    )
    CITY_SCD2.merge(table, build_people_df(spark, moves="Oslo"), Run(T3))
    expected = [
        ("moves", "Oslo", T1, T2, False),
        ("moves", "Bern", T2, T3, False),
        ("moves", "Oslo", T3, END_OF_TIME, True),
        ("stays", None, T1, END_OF_TIME, True),
        ("missing", "Rome", T1, END_OF_TIME, True),
        ("new", "Rome", T2, END_OF_TIME, True),
        ("blanked", None, T1, T2, False),
        ("blanked", "", T2, END_OF_TIME, True),
    ]
    assert_rows(table.read().select(*VERSION_COLUMNS), expected)
    assert table.read().select("person_key").distinct().count() == len(expected)


def test_scd2_is_idempotent_and_does_not_rewrite_closed_versions(spark, warehouse):
    table = warehouse.table("dim.t", IS_CURRENT_PARTITIONING)
    CITY_SCD2.merge(table, build_people_df(spark, a="Oslo"), Run(T1))
    CITY_SCD2.merge(table, build_people_df(spark, a="Bern"), Run(T2))
    versions = table.read().collect()
    closed_version_files = set(table.read({0}).inputFiles())
    for run_time in (T2, T3):
        CITY_SCD2.merge(table, build_people_df(spark, a="Bern"), Run(run_time))
    assert_rows(table.read(), versions)
    assert set(table.read({0}).inputFiles()) == closed_version_files


def test_one_run_can_merge_two_sources(spark, warehouse):
    scd1_table = warehouse.table("dim.current")
    scd2_table = warehouse.table("dim.history", IS_CURRENT_PARTITIONING)
    for run_time, cities in (
        (T1, {"a": "Oslo"}),
        (T2, {"a": "Bern"}),
        (T2, {"a": "Rome", "b": "Riga"}),
    ):
        scd1_merge(
            scd1_table,
            build_people_df(spark, **cities),
            "id",
            ["city"],
            ["city"],
            Run(run_time),
        )
        CITY_SCD2.merge(scd2_table, build_people_df(spark, **cities), Run(run_time))
    assert_rows(scd1_table.read(), [("a", "Rome", T1, T2), ("b", "Riga", T2, T2)])
    current_versions = [
        ("a", "Rome", T2, END_OF_TIME, True),
        ("b", "Riga", T2, END_OF_TIME, True),
    ]
    assert_rows(
        scd2_table.read().select(*VERSION_COLUMNS),
        [("a", "Oslo", T1, T2, False), *current_versions],
    )


def test_scd2_rejects_duplicate_keys_null_keys_and_out_of_order_runs(spark, warehouse):
    table = warehouse.table("dim.t", IS_CURRENT_PARTITIONING)
    CITY_SCD2.merge(table, build_people_df(spark, a="Oslo"), Run(T2))
    with pytest.raises(DuplicateKeyError):
        CITY_SCD2.merge(
            table,
            build_people_df(spark, a="Bern").union(build_people_df(spark, a="Rome")),
            Run(T3),
        )
    with pytest.raises(PySparkException, match="null in"):
        CITY_SCD2.merge(table, frame(spark, PERSON_SCHEMA, (None, "Bern", "")), Run(T3))
    with pytest.raises(ValueError, match="later than"):
        CITY_SCD2.merge(table, build_people_df(spark, a="Bern"), Run(T1))
    assert_rows(
        warehouse.read("dim.t").select(*VERSION_COLUMNS),
        [("a", "Oslo", T2, END_OF_TIME, True)],
    )


def test_preview_lists_changed_columns(spark):
    current_df = frame(
        spark,
        PERSON_SCHEMA,
        ("same", None, "n"),
        ("both", "Oslo", None),
        ("gone", "Oslo", "n"),
    )
    source_df = frame(
        spark,
        PERSON_SCHEMA,
        ("same", None, "n"),
        ("both", "oslo", ""),
        ("fresh", None, None),
    )
    expected = [("same", "unchanged", None), ("both", "changed", "city,name")]
    expected += [("gone", "missing", None), ("fresh", "new", None)]
    assert_rows(
        Scd2Spec("id", ["city", "name"]).preview(current_df, source_df), expected
    )


def test_customers_without_id_are_quarantined_once(spark, warehouse):
    for city in "Nowhere", "Nowhere", "Elsewhere":
        changes_df = build_raw_df(
            spark, CUSTOMERS, [{"customer_id": "c", "city": "Oslo"}, {"city": city}]
        )
        table = merge_customer_changes(warehouse, changes_df, Run(T1))
    assert_rows(table.read().select("customer_id", "city"), [("c", "Oslo")])
    assert_rows(
        warehouse.read("quarantine.dim_customer_history").select("city"),
        [("Nowhere",), ("Elsewhere",)],
    )


def test_store_history_backfill_resumes_after_failure(spark, warehouse, odd_data):
    reader = RawTables(spark, odd_data)
    run_times = [T1, T2, T3, T4]
    backfill_store_history(warehouse, reader, run_times[:2])
    with pytest.raises(Stopped):
        backfill_store_history(
            fail_before_publish(warehouse, "dim.dim_store_history"), reader, run_times
        )
    resumed = backfill_store_history(warehouse, reader, run_times)
    assert resumed.version == len(run_times)
    assert_rows(
        resumed.read(),
        backfill_store_history(warehouse.scratch(spark), reader, run_times)
        .read()
        .collect(),
    )
