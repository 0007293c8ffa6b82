"""Tests for the daily job across successive runs."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.building import (
    Stopped,
    append_rows,
    write_stage_file,
    build_raw_df,
    build_raw_table,
    fail_before_publish,
)
from tests.comparison import assert_rows
from tillhouse.ingest.loader import load_feed
from tillhouse.models.fact_sales import merge_sales_corrections
from tillhouse.plans.daily import (
    DIM_STORE,
    FACT_SALES,
    TEST_RESULTS_TABLE,
    DailyJob,
    select_models,
)
from tillhouse.plans.morning import load_weekly_feeds, run_morning_pipeline
from tillhouse.quality.checks import NotNull
from tillhouse.run import Run
from tillhouse.sources.feeds import DEPARTMENT, STORE_MASTER, STORE_METRICS, SchemaError
from tillhouse.sources.raw import RawTables
from tillhouse.sources.stage import FolderStage

WEEK1 = date(2022, 3, 25)
WEEK2 = date(2022, 4, 1)
WEEK3 = date(2022, 4, 8)
FIRST = datetime(2022, 4, 2, 6)
SECOND = datetime(2022, 4, 9, 6)


def make_sale(day, amount, dept=1):
    return {"store": 1, "dept": dept, "date": day, "weekly_sales": amount}


@pytest.fixture
def job(spark, warehouse, tmp_path):
    """Return the job for an initial run over valid sources with two weeks of sales for one department."""
    append_rows(
        tmp_path,
        DEPARTMENT.table,
        build_raw_table(DEPARTMENT, [make_sale(WEEK1, 10), make_sale(WEEK2, 20)]),
    )
    append_rows(
        tmp_path,
        STORE_MASTER.table,
        build_raw_table(STORE_MASTER, [{"store": 1, "type": "A", "size": 100}]),
    )
    append_rows(
        tmp_path,
        STORE_METRICS.table,
        build_raw_table(STORE_METRICS, [{"store": 1, "date": WEEK1, "cpi": 200}]),
    )
    return DailyJob(warehouse, RawTables(spark, str(tmp_path)), Run(FIRST))


@pytest.fixture
def next_job(job, tmp_path):
    """Return the job for a second run, with a new week, late-arriving rows for both loaded weeks and a store update."""
    job.build(["marts"])
    new_rows = [
        make_sale(WEEK3, 30),
        make_sale(WEEK2, 2, dept=2),
        make_sale(WEEK1, 1, dept=2),
    ]
    append_rows(tmp_path, DEPARTMENT.table, build_raw_table(DEPARTMENT, new_rows))
    append_rows(
        tmp_path,
        STORE_MASTER.table,
        build_raw_table(STORE_MASTER, [{"store": 1, "type": "B", "loaded_at": SECOND}]),
    )
    return replace(job, run=Run(SECOND))


def read_stored_sales(job):
    return sorted(
        row.weekly_sales for row in job.warehouse.view(FACT_SALES.table).collect()
    )


def test_valid_sources_pass_checks_and_star_schema_is_queryable(spark, job):
    report = job.execute()
    assert (
        report.passed
        and job.warehouse.read(TEST_RESULTS_TABLE).count() == len(report.failures) == 23
    )
    prefix = job.warehouse.schema_prefix
    result_df = spark.sql(f"""
        SELECT d.year_quarter, s.store_type, f.weekly_sales, f.cpi
        FROM {prefix}fact.fact_sales f
        JOIN {prefix}dim.dim_date d USING (date_key)
        JOIN {prefix}dim.dim_store s ON s.store_id = f.store AND s.dept_id = f.dept
    """)
    assert_rows(result_df, [("2022-Q1", "A", 10, 200), ("2022-Q2", "A", 20, None)])
    assert job.warehouse.view("staging.stg_stores").columns == [
        "STORE",
        "STORE_TYPE",
        "STORE_SIZE",
    ]


@pytest.mark.parametrize(
    ("settings", "sales"),
    [
        ({}, [10, 20, 30]),
        ({"lookback_days": 7}, [2, 10, 20, 30]),
        ({"full_refresh": True}, [1, 2, 10, 20, 30]),
    ],
)
def test_late_arriving_facts_require_lookback_or_full_refresh(
    next_job, settings, sales
):
    for _ in range(2):
        replace(next_job, **settings).build([FACT_SALES.name])
        assert read_stored_sales(next_job) == sales


def test_dimension_updates_attributes_and_preserves_created_at(next_job):
    for _ in range(2):
        next_job.build(["dim"])
    stores_df = next_job.warehouse.read(DIM_STORE.table).drop("store_key")
    assert_rows(
        stores_df, [(1, 1, "B", None, FIRST, SECOND), (1, 2, "B", None, SECOND, SECOND)]
    )
    assert read_stored_sales(next_job) == [10, 20]


@pytest.mark.parametrize("full_refresh", [False, True])
def test_failed_run_leaves_previous_fact_version_readable(next_job, full_refresh):
    with pytest.raises(Stopped):
        failing_warehouse = fail_before_publish(next_job.warehouse, FACT_SALES.table)
        replace(
            next_job, warehouse=failing_warehouse, full_refresh=full_refresh
        ).build()
    assert read_stored_sales(next_job) == [10, 20]
    # The updated store appears twice in the store master, so both uniqueness checks on its key fail.
    assert {(check.test, check.column) for check in next_job.execute().failed} == {
        ("unique", "store")
    }
    assert read_stored_sales(next_job) == [10, 20, 30]


def test_missing_source_column_fails_the_build(spark, warehouse, tmp_path):
    append_rows(
        tmp_path,
        STORE_MASTER.table,
        build_raw_table(STORE_MASTER, [{}]).drop_columns("size"),
    )
    with pytest.raises(SchemaError, match="size"):
        DailyJob(warehouse, RawTables(spark, str(tmp_path))).build(["stg_stores"])


def test_selects_models_by_name_and_folder():
    assert [model.name for model in select_models(["dim", "stg_fact"])] == [
        "stg_fact",
        "dim_date",
        "dim_store",
    ]
    with pytest.raises(ValueError, match="dim_typo"):
        select_models(["dim_typo"])


def test_corrections_upsert_by_key_and_quarantine_null_keys(spark, warehouse):
    metrics_df = build_raw_df(spark, STORE_METRICS, [])
    second_run = (SECOND, [make_sale(WEEK1, 11), make_sale(None, 5)])
    for run_time, rows in (
        (FIRST, [make_sale(WEEK1, 10), make_sale(WEEK2, 20)]),
        second_run,
        second_run,
    ):
        table = merge_sales_corrections(
            warehouse, build_raw_df(spark, DEPARTMENT, rows), metrics_df, Run(run_time)
        )
    assert_rows(
        table.read().select("weekly_sales", "created_at"), [(11, SECOND), (20, FIRST)]
    )
    assert_rows(
        warehouse.read("quarantine.fact_sales_corrected").select("weekly_sales"), [(5,)]
    )


def test_morning_pipeline_runs_when_a_feed_has_no_files(spark, warehouse, tmp_path):
    stage = FolderStage(spark, str(tmp_path))
    write_stage_file(
        tmp_path,
        "department/week1.csv",
        "header\n1,1,2022-03-25,10,no\n1,1,soon,10,no\n",
    )
    write_stage_file(tmp_path, "store_master/stores.csv", "header\n1,A,100\n")
    assert run_morning_pipeline(warehouse, stage, Run(FIRST)).passed
    write_stage_file(
        tmp_path, "department/week2.csv.gz", "header\n2,,04/01/2022,20,no\n"
    )
    counts_df = load_weekly_feeds(warehouse, stage, Run(SECOND)).where(
        "table_name = 'raw_department'"
    )
    assert_rows(counts_df, [("raw_department", 1, 1, 0, 2, 2)])
    assert not run_morning_pipeline(warehouse, stage, Run(SECOND)).passed
    assert_rows(
        warehouse.read(FACT_SALES.table).select("date", "created_at"),
        [(WEEK1, FIRST), (WEEK2, SECOND)],
    )


def test_staging_view_and_checks_reflect_new_load_without_rebuild(
    spark, warehouse, tmp_path
):
    stage = FolderStage(spark, str(tmp_path))
    job = DailyJob(warehouse, RawTables(spark, warehouse.root))
    write_stage_file(tmp_path, "department/week1.csv", "header\n1,1,2022-03-25,10,no\n")
    load_feed(warehouse, stage, DEPARTMENT, Run(FIRST))
    assert job.execute(["stg_department"]).passed
    write_stage_file(tmp_path, "department/week2.csv", "header\n1,,2022-04-01,20,no\n")
    load_feed(warehouse, stage, DEPARTMENT, Run(SECOND))
    assert_rows(
        warehouse.view("staging.stg_department").select("weekly_sales"), [(10,), (20,)]
    )
    assert not job.check([NotNull("stg_department", "dept")]).passed
