"""Predefined ingestion jobs for the source files in `data_dir`. Each load uses its own scratch warehouse."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.ingest.loader import load_feed, load_feeds
from tillhouse.ingest.reports import file_history, quarantined_lines, run_summary
from tillhouse.replay import FEBRUARY_2023, FEBRUARY_2023_LOAD, MID_JANUARY_2023
from tillhouse.run import Run
from tillhouse.session import union_all
from tillhouse.sources.csv_format import CsvFormat
from tillhouse.sources.feeds import (
    ALL_FEEDS,
    DATE,
    ENTITY_FEEDS,
    ORDER_ITEMS,
    PRODUCTS,
    TIMESTAMP,
)
from tillhouse.sources.json_format import JsonFormat
from tillhouse.sources.parquet_format import ParquetFormat
from tillhouse.sources.stage import STAGE_ROOT, ArchivedStage, FolderStage
from tillhouse.warehouse import Warehouse


def stage_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged files with their folder, size and modification time."""
    return ArchivedStage(spark, data_dir).listing()


def load_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all nine feeds and return each quarantined line with its source file and rejection reason."""
    stage = ArchivedStage(spark, data_dir)
    return quarantined_lines(
        load_feeds(Warehouse.scratch(spark), stage, ALL_FEEDS, Run(FEBRUARY_2023_LOAD))
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all nine feeds and return per-file counts of rows read, loaded and rejected."""
    stage = ArchivedStage(spark, data_dir)
    return file_history(
        load_feeds(Warehouse.scratch(spark), stage, ALL_FEEDS, Run(FEBRUARY_2023_LOAD))
    )


def load_only_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entity feeds in mid-January and twice more after all files arrive, ingesting each file only once."""
    warehouse = Warehouse.scratch(spark)
    stage = ArchivedStage(spark, data_dir)
    runs = {
        1: (Run(MID_JANUARY_2023), stage.as_of(MID_JANUARY_2023)),
        2: (Run(FEBRUARY_2023_LOAD), stage),
        3: (Run(FEBRUARY_2023), stage),
    }
    summaries = []
    for run_no, (run, stage_snapshot) in runs.items():
        feed_tables = load_feeds(warehouse, stage_snapshot, ENTITY_FEEDS, run)
        summaries += [
            run_summary(tables, run).withColumn("run_no", lit(run_no))
            for tables in feed_tables
        ]
    return union_all(summaries).select(
        "run_no", "folder", "files_loaded", "rows_loaded", "table_rows"
    )


def load_products_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all JSON files as products, one row per element, and return the new raw table."""
    stage = ArchivedStage(spark, data_dir)
    run = Run(FEBRUARY_2023_LOAD)
    return load_feed(
        Warehouse.scratch(spark), stage, PRODUCTS, run, JsonFormat(), STAGE_ROOT
    ).raw.read()


def load_order_items_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order items Parquet file and return the new raw table."""
    stage = FolderStage(spark, data_dir)
    source_path = f"{ORDER_ITEMS.table}.parquet"
    run = Run(FEBRUARY_2023_LOAD)
    return load_feed(
        Warehouse.scratch(spark), stage, ORDER_ITEMS, run, ParquetFormat(), source_path
    ).raw.read()


def load_detect_any_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every feed with date or timestamp columns from both CSV archives, with date format detection enabled.

    Return one row per data line: its ID, dates and timestamps if loaded, otherwise its rejection reason.
    """
    temporal_cols = {
        feed: [
            name for name, dtype in feed.columns.items() if dtype in (DATE, TIMESTAMP)
        ]
        for feed in ALL_FEEDS
    }
    stage = ArchivedStage(spark, data_dir, ("stage_csv", "stage_csv_mixed"))
    run = Run(FEBRUARY_2023_LOAD)
    feed_tables = load_feeds(
        Warehouse.scratch(spark),
        stage,
        filter(temporal_cols.get, temporal_cols),
        run,
        CsvFormat(detect_dates=True),
    )
    loaded_dfs = (
        tables.raw.read().selectExpr(
            f"'{tables.feed.name}' AS folder",
            f"string({tables.feed.id_column}) AS record_id",
            *temporal_cols[tables.feed],
        )
        for tables in feed_tables
    )
    rejected_df = quarantined_lines(feed_tables).select(
        "folder", "column_name", "reason"
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [*loaded_dfs, rejected_df],
    )
