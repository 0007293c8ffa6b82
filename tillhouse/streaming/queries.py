"""Predefined streaming queries over the tables in `data_dir`.

Each processes all available data into its own scratch warehouse and returns the resulting table.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.feeds import CUSTOMERS, DEPARTMENT, STORE_MASTER, STORE_METRICS
from tillhouse.sources.raw import RawTables
from tillhouse.sources.stage import ArchivedStage
from tillhouse.streaming.batches import await_all_streams
from tillhouse.streaming.customers import ADDRESS_HISTORY, start_address_history
from tillhouse.streaming.loads import load_status, start_loads
from tillhouse.streaming.monitor import LOAD_DAY_RESULTS, start_sales_monitor
from tillhouse.streaming.sales import (
    LIVE_FACT,
    STORE_WEEK_TOTALS,
    start_sales_fact,
    start_store_week_totals,
)
from tillhouse.warehouse import Warehouse


def auto_ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available files for the six entity feeds and return their load status."""
    warehouse = Warehouse.scratch(spark)
    await_all_streams(*start_loads(warehouse, ArchivedStage(spark, data_dir)))
    return load_status(warehouse)


def stream_sales_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed sales fact table with one row per key, including late rows and corrections."""
    reader = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    await_all_streams(
        start_sales_fact(
            warehouse, reader.stream(DEPARTMENT), reader.read(STORE_METRICS)
        )
    )
    return warehouse.read(LIVE_FACT).drop("loaded_at")


def stream_store_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed sales totals by store and week, with corrections replacing earlier values."""
    reader = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    await_all_streams(start_store_week_totals(warehouse, reader.stream(DEPARTMENT)))
    return warehouse.read(STORE_WEEK_TOTALS).drop("raw_rows")


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 customer address history, with late changes applied in event-time order."""
    reader = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    await_all_streams(start_address_history(warehouse, reader.stream(CUSTOMERS)))
    return warehouse.read(ADDRESS_HISTORY)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts per load date of streamed sales rows with a null, new or duplicate key or an unknown store."""
    reader = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    await_all_streams(
        start_sales_monitor(
            warehouse, reader.stream(DEPARTMENT), reader.read(STORE_MASTER)
        )
    )
    return warehouse.read(LOAD_DAY_RESULTS)
