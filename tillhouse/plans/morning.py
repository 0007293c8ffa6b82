"""Morning pipeline: ingest the weekly feeds, then build and test the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse.ingest.loader import FeedTables, load_feeds
from tillhouse.ingest.reports import run_summary
from tillhouse.plans.daily import DailyJob
from tillhouse.quality.checks import CheckReport
from tillhouse.run import Run
from tillhouse.session import union_all
from tillhouse.sources.feeds import WEEKLY_FEEDS
from tillhouse.sources.raw import RawTables
from tillhouse.sources.stage import Stage
from tillhouse.warehouse import Table, Warehouse


def run_morning_pipeline(warehouse: Warehouse, stage: Stage, run: Run) -> CheckReport:
    """Ingest staged CSV files, then build and test the tables. Reruns process only new files and new weeks."""
    load_feeds(warehouse, stage, WEEKLY_FEEDS, run)
    return DailyJob(
        warehouse, RawTables(warehouse.spark, warehouse.root), run
    ).execute()


def load_weekly_feeds(warehouse: Warehouse, stage: Stage, run: Run) -> DataFrame:
    """Append the weekly feeds to their raw tables and reconcile each table's row count with the load counts."""
    snapshots = [FeedTables(warehouse, feed).raw for feed in WEEKLY_FEEDS]
    loaded_tables = load_feeds(warehouse, stage, WEEKLY_FEEDS, run)
    return union_all(
        _reconcile_row_counts(snapshot, tables, run)
        for snapshot, tables in zip(snapshots, loaded_tables)
    )


def _reconcile_row_counts(
    table_before: Table, tables: FeedTables, run: Run
) -> DataFrame:
    rows_before = (
        table_before.read().select(count("*")).scalar()
        if table_before.exists
        else lit(0).cast("bigint")
    )
    return run_summary(tables, run).select(
        lit(tables.feed.table).alias("table_name"),
        rows_before.alias("rows_before"),
        "rows_loaded",
        "rows_rejected",
        col("table_rows").alias("rows_after"),
        tables.raw.read()
        .select(count_distinct("store"))
        .scalar()
        .alias("stores_after"),
    )
