"""Ingestion reports built from the load history and quarantine tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    substring_index,
    when,
)

from tillhouse.ingest.loader import FeedTables
from tillhouse.run import Run
from tillhouse.session import union_all


def quarantined_lines(feed_tables: Iterable[FeedTables]) -> DataFrame:
    """Return every rejected record with its source file, first invalid column and rejection reason."""
    rejected_df = union_all(tables.quarantine.read() for tables in feed_tables)
    return rejected_df.select(_folder_column(), "path", "line", "column_name", "reason")


def file_history(feed_tables: Iterable[FeedTables]) -> DataFrame:
    """Return one row per file with its row counts and status: loaded, partially loaded or failed."""
    status = (
        when(col("rows_rejected") == 0, "loaded")
        .when(col("rows_loaded") == 0, "failed")
        .otherwise("partially_loaded")
    )
    return (
        union_all(tables.history.read() for tables in feed_tables)
        .groupBy("path", _folder_column())
        .agg(
            _sum_or_zero("rows_read"),
            _sum_or_zero("rows_loaded"),
            _sum_or_zero("rows_rejected"),
        )
        .withColumn("status", status)
    )


def feed_status(tables: FeedTables) -> DataFrame:
    """Return a one-row summary of a feed's load history, even if the feed has never been loaded."""
    if tables.history.exists:
        history_df = tables.history.read()
    else:
        schema = "path string, modified_at timestamp_ntz, rows_loaded bigint, rows_rejected bigint"
        history_df = tables.history.spark.createDataFrame([], schema)
    return history_df.agg(
        lit(tables.feed.name).alias("entity"),
        count_distinct("path").alias("files_seen"),
        _sum_or_zero("rows_loaded"),
        _sum_or_zero("rows_rejected"),
        F.max("modified_at").alias("last_modified_at"),
    )


def run_summary(tables: FeedTables, run: Run) -> DataFrame:
    """Return one row with a run's file and row counts for a feed, plus the raw table's total row count."""
    run_history_df = tables.history.read().where(col("run_id") == run.id)
    counts_df = run_history_df.agg(
        count("*").alias("files_loaded"),
        _sum_or_zero("rows_loaded"),
        _sum_or_zero("rows_rejected"),
    )
    table_row_count = tables.raw.read().select(count("*")).scalar()
    return counts_df.select(
        lit(tables.feed.name).alias("folder"), "*", table_row_count.alias("table_rows")
    )


def _folder_column() -> Column:
    return substring_index("path", "/", 1).alias("folder")


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0)).alias(column)
