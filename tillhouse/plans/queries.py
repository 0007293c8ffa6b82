"""Predefined runs of the daily job over the raw tables in `data_dir`, each in a scratch warehouse."""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, money_sum
from tillhouse.ingest.loader import import_raw_tables, load_feeds
from tillhouse.plans.customers import CUSTOMER_TABLES, run_customer_pipeline
from tillhouse.plans.daily import (
    DIM_DATE,
    DIM_STORE,
    FACT_SALES,
    MART_MODELS,
    MODELS,
    DailyJob,
)
from tillhouse.quality.checks import select_checks
from tillhouse.quality.suite import MODEL_CHECKS, STORE_KEY_UNIQUE_CHECK
from tillhouse.replay import (
    FEBRUARY_2023_LOAD,
    HALF_YEARLY_RUN_TIMES,
    JANUARY_2022,
    JANUARY_2023,
    MID_JANUARY_2023,
    build_cumulative_runs,
    build_incremental_runs,
)
from tillhouse.reports.star import summarize_by_quarter_and_store_type
from tillhouse.run import Run
from tillhouse.session import union_all
from tillhouse.sources.feeds import CUSTOMERS, WEEKLY_FEEDS
from tillhouse.sources.raw import RawTables
from tillhouse.sources.stage import ArchivedStage
from tillhouse.warehouse import Warehouse


class SimulatedFailure(Exception):
    """Raised to interrupt a run when testing restart recovery."""


def build_replay_jobs(
    spark: SparkSession, data_dir: str, *run_times: datetime
) -> list[DailyJob]:
    """Create one job per run time in a shared scratch warehouse, each reading only rows loaded before that time."""
    warehouse = Warehouse.scratch(spark)
    runs = build_cumulative_runs(RawTables(spark, data_dir), run_times)
    return [DailyJob(warehouse, reader, run) for run, reader in runs]


def stage_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of weekly department sales."""
    return _read_staging_view(spark, data_dir, "stg_department")


def stage_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of store type and size."""
    return _read_staging_view(spark, data_dir, "stg_stores")


def stage_store_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of weekly weather, price, promotion and labour metrics."""
    return _read_staging_view(spark, data_dir, "stg_fact")


def dim_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store dimension after its initial build and checks."""
    [job] = build_replay_jobs(spark, data_dir, JANUARY_2023)
    job.execute([DIM_STORE.name], (*MODEL_CHECKS, STORE_KEY_UNIQUE_CHECK))
    return job.warehouse.read(DIM_STORE.table)


def dim_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store dimension after a second run upserts new store-department pairs and changed attributes."""
    for job in build_replay_jobs(spark, data_dir, *HALF_YEARLY_RUN_TIMES):
        job.build([DIM_STORE.name])
    return job.warehouse.read(DIM_STORE.table)


def sales_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact after its initial load, checked against the date dimension."""
    [job] = build_replay_jobs(spark, data_dir, JANUARY_2023)
    job.execute([DIM_DATE.name, FACT_SALES.name])
    return job.warehouse.read(FACT_SALES.table)


def sales_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact after three runs, the last two loading only weeks past its high-water mark."""
    for job in build_replay_jobs(spark, data_dir, JANUARY_2022, *HALF_YEARLY_RUN_TIMES):
        job.build([FACT_SALES.name])
    return job.warehouse.read(FACT_SALES.table)


def sales_fact_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact after two runs, the second using a four-week lookback to capture late-arriving rows."""
    for job in build_replay_jobs(spark, data_dir, *HALF_YEARLY_RUN_TIMES):
        replace(job, lookback_days=28).build([FACT_SALES.name])
    return job.warehouse.read(FACT_SALES.table)


def sales_fact_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and sales per date before and after a full refresh of the incrementally loaded fact."""
    for job in build_replay_jobs(spark, data_dir, *HALF_YEARLY_RUN_TIMES):
        job.build([FACT_SALES.name])
    before_df = job.warehouse.read(FACT_SALES.table).withColumn("refreshed", lit(False))
    replace(job, full_refresh=True).build([FACT_SALES.name])
    after_df = job.warehouse.read(FACT_SALES.table).withColumn("refreshed", lit(True))

    is_refreshed = col("refreshed")
    sales = coalesce("weekly_sales", lit(0))
    return (
        before_df.unionByName(after_df)
        .groupBy("date")
        .agg(
            count_if(~is_refreshed).alias("rows_before"),
            count_if(is_refreshed).alias("rows_after"),
            money_sum(when(~is_refreshed, sales).otherwise(0)).alias("sales_before"),
            money_sum(when(is_refreshed, sales).otherwise(0)).alias("sales_after"),
        )
    )


def daily_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on an empty warehouse and report each model's row count and test results."""
    [job] = build_replay_jobs(spark, data_dir, JANUARY_2023)
    report = job.execute()
    return union_all(
        job.warehouse.view(model.table).agg(
            lit(model.name).alias("model"),
            lit(model.layer).alias("layer"),
            count("*").alias("row_count"),
            lit(len(select_checks(report.failures, [model.name]))).alias("tests_run"),
            lit(len(select_checks(report.failed, [model.name]))).alias("tests_failed"),
        )
        for model in MODELS
    )


def daily_warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate restart recovery: the second of three runs fails while writing the fact table and is retried.

    Return each table's row count after the first and last runs, and the fact table's final sales total.
    """

    def fail_on_fact_publish(table: str) -> None:
        if table == FACT_SALES.table:
            raise SimulatedFailure

    first_job, second_job = build_replay_jobs(spark, data_dir, *HALF_YEARLY_RUN_TIMES)
    warehouse = first_job.warehouse
    first_job.execute()
    first_run_dfs = {model: warehouse.read(model.table) for model in MART_MODELS}
    with suppress(SimulatedFailure):
        replace(
            second_job,
            warehouse=replace(warehouse, before_publish=fail_on_fact_publish),
        ).execute()
    second_job.execute()
    replace(second_job, run=Run(second_job.run.time + timedelta(days=1))).execute()
    return union_all(
        warehouse.read(model.table)
        .agg(
            count("*").alias("rows_final"),
            (
                money_sum("weekly_sales")
                if model is FACT_SALES
                else lit(None).cast(MONEY_TOTAL_TYPE)
            ).alias("total_sales"),
        )
        .select(
            lit(model.name).alias("model"),
            df.select(count("*")).scalar().alias("rows_run1"),
            "*",
        )
        for model, df in first_run_dfs.items()
    )


def selective_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models, then only the dim folder, and report which tables the second run rebuilt."""
    first_job, second_job = build_replay_jobs(spark, data_dir, *HALF_YEARLY_RUN_TIMES)
    first_job.build()
    initial_versions = {
        model: first_job.warehouse.table(model.table).version for model in MART_MODELS
    }
    second_job.build(["dim"])
    tables = {model: second_job.warehouse.table(model.table) for model in MART_MODELS}
    return union_all(
        table.read().agg(
            lit(model.name).alias("model"),
            lit(table.version > initial_versions[model]).alias("rebuilt"),
            count("*").alias("row_count"),
        )
        for model, table in tables.items()
    )


def star_schema_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and run a BI-style query for total sales by quarter and store type."""
    [job] = build_replay_jobs(spark, data_dir, JANUARY_2023)
    job.build(["marts"])
    return summarize_by_quarter_and_store_type(
        *(
            job.warehouse.view(model.table)
            for model in (FACT_SALES, DIM_DATE, DIM_STORE)
        )
    )


def live_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views once and query them in SQL before and after each of two loads, without rebuilding."""
    warehouse = Warehouse.scratch(spark)
    stage = ArchivedStage(spark, data_dir)
    import_raw_tables(warehouse, RawTables(spark, data_dir), WEEKLY_FEEDS)
    DailyJob(warehouse, RawTables(spark, warehouse.root)).build(["staging"])
    measures = {
        "stg_department": "weekly_sales",
        "stg_stores": "store_size",
        "stg_fact": "markdown1",
    }

    def query_views(load_no: int) -> DataFrame:
        return union_all(
            spark.sql(f"""
                SELECT {load_no} AS load_no, '{view}' AS view_name, count(*) AS row_count,
                    count(DISTINCT store) AS stores, sum(CAST({measure} AS decimal(38,2))) AS total
                FROM {warehouse.schema_prefix}staging.{view}""")
            for view, measure in measures.items()
        )

    results = [query_views(0)]
    for run_time, stage_snapshot in (MID_JANUARY_2023, stage.as_of(MID_JANUARY_2023)), (
        FEBRUARY_2023_LOAD,
        stage,
    ):
        load_feeds(warehouse, stage_snapshot, WEEKLY_FEEDS, Run(run_time))
        results.append(query_views(len(results)))
    return union_all(results)


def warehouse_tables_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the customer pipeline twice, querying its four tables by name in SQL for counts per state after each run."""
    warehouse, results = Warehouse.scratch(spark), []
    for run_no, (run, reader) in enumerate(
        build_incremental_runs(RawTables(spark, data_dir)), start=1
    ):
        run_customer_pipeline(warehouse, reader.read(CUSTOMERS), run)
        results += [
            spark.sql(f"""
                SELECT {run_no} AS run_no, '{table}' AS table_name, state, count(*) AS row_count,
                    count(DISTINCT customer_id) AS customers
                FROM {warehouse.schema_prefix}{table} GROUP BY state""")
            for table in CUSTOMER_TABLES
        ]
    return union_all(results)


def _read_staging_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    [job] = build_replay_jobs(spark, data_dir, JANUARY_2023)
    [model] = job.build([name])
    view_df = job.warehouse.view(model.table)
    return view_df.toDF(*map(str.lower, view_df.columns))
