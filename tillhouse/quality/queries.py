"""Predefined data quality checks and audits for the raw tables in `data_dir`."""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators.latest import count_duplicate_key_versions
from tillhouse.plans.queries import build_replay_jobs
from tillhouse.quality import sales_audits, table_audits
from tillhouse.quality.checks import store_failures
from tillhouse.quality.suite import ENTITY_RELATIONSHIPS, SOURCE_CHECKS
from tillhouse.replay import JANUARY_2023
from tillhouse.session import union_all
from tillhouse.sources.feeds import (
    DEPARTMENT,
    ENTITY_FEEDS,
    ORDER_ITEMS,
    ORDERS,
    SALES_KEY,
    STORE_MASTER,
    STORE_METRICS,
    WEEKLY_FEEDS,
)
from tillhouse.sources.raw import RawTables
from tillhouse.warehouse import Warehouse


def quality_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the result of each declared check."""
    [job] = build_replay_jobs(spark, data_dir, JANUARY_2023)
    return job.execute().to_frame(spark)


def quality_stored_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the failing rows of each source check to a separate table and return their union."""
    reader = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store_failures(
        warehouse,
        SOURCE_CHECKS,
        {feed.table: reader.read(feed) for feed in WEEKLY_FEEDS},
    )
    labelled_dfs = (
        warehouse.read(f"failures.{check.name}").withColumns(
            {
                "table_name": lit(check.model),
                "column_name": lit(check.column),
                "test": lit(check.test),
            }
        )
        for check in SOURCE_CHECKS
    )
    failures_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )
    return failures_df.select(
        "table_name", "column_name", "test", *SALES_KEY, "loaded_at", "n_records"
    )


def source_freshness(
    spark: SparkSession, data_dir: str, *, as_of: date = JANUARY_2023.date()
) -> DataFrame:
    """Report the age and size of each weekly source's latest load at the daily job's start time on `as_of`."""
    reader = RawTables(spark, data_dir)
    start_time = datetime.combine(as_of, JANUARY_2023.time())
    return union_all(
        table_audits.check_freshness(reader.read(feed), start_time).select(
            lit(feed.table).alias("table_name"), "*"
        )
        for feed in WEEKLY_FEEDS
    )


def entity_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls in every column of the six entity tables."""
    reader = RawTables(spark, data_dir)
    return union_all(
        table_audits.profile_nulls(reader.read(feed)).select(
            lit(feed.table).alias("table_name"), "*"
        )
        for feed in ENTITY_FEEDS
    )


def entity_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in each entity table, distinguishing exact duplicates from differing versions."""
    reader = RawTables(spark, data_dir)
    return union_all(
        count_duplicate_key_versions(
            reader.read(feed).drop("loaded_at"), feed.id_column
        ).select(
            lit(feed.table).alias("table_name"),
            col(feed.id_column).alias("key_value"),
            "n_records",
            "n_versions",
        )
        for feed in ENTITY_FEEDS
    )


def entity_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in orders, order lines and products that have no match in the parent table."""
    reader = RawTables(spark, data_dir)
    tables = {feed.table: reader.read(feed) for feed in ENTITY_FEEDS}
    return union_all(
        check.failing_rows(tables).select(
            lit(check.model).alias("child_table"),
            lit(check.column).alias("column_name"),
            col(check.column).alias("key_value"),
            "n_records",
        )
        for check in ENTITY_RELATIONSHIPS
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return orders whose total does not reconcile with their line items, discount and tax."""
    reader = RawTables(spark, data_dir)
    table = Warehouse.scratch(spark).table("failures.order_totals")
    table.overwrite(
        table_audits.find_unreconciled_orders(
            reader.read(ORDERS), reader.read(ORDER_ITEMS)
        )
    )
    return table.read()


def sales_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales rows per year with no matching calendar date, metrics or store."""
    reader = RawTables(spark, data_dir)
    return sales_audits.compute_join_coverage(
        reader.read(DEPARTMENT), reader.read(STORE_MASTER), reader.read(STORE_METRICS)
    )


def sales_fact_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that violate the sales fact's grain, with the cause of each violation."""
    reader = RawTables(spark, data_dir)
    return sales_audits.find_grain_violations(
        reader.read(DEPARTMENT), reader.read(STORE_METRICS)
    )


def sales_fact_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving and corrected sales rows that incremental loads skip."""
    return sales_audits.find_skipped_late_rows(
        RawTables(spark, data_dir).read(DEPARTMENT)
    )


def missing_sales_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks with no sales record for each store and department."""
    return sales_audits.find_missing_weeks(RawTables(spark, data_dir).read(DEPARTMENT))


def sales_outlier_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks whose sales are outliers for their store and department."""
    return sales_audits.find_outlier_weeks(RawTables(spark, data_dir).read(DEPARTMENT))
