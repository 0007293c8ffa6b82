"""Predefined dimension and fact jobs over the raw tables in `data_dir`.

Jobs that persist a table write it to their own scratch warehouse and return its contents.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.keys import change_hash, surrogate_key
from tillhouse.models import fact_order_lines
from tillhouse.models.entities import (
    ADDRESS_COLUMNS,
    PRODUCT_HISTORY,
    SUPPLIER_HISTORY,
    backfill_store_history,
    merge_customer_changes,
)
from tillhouse.models.fact_sales import merge_sales_corrections
from tillhouse.models.staging import STG_STORES
from tillhouse.operators.history import as_of_join, build_scd2_from_log
from tillhouse.operators.latest import get_latest_records, get_latest_keeping_null_keys
from tillhouse.operators.merge import (
    DuplicateKeyError,
    find_ambiguous_matches,
    merge_into,
)
from tillhouse.operators.scd1 import refresh_scd1_dimension, scd1_merge
from tillhouse.operators.scd2 import IS_CURRENT_PARTITIONING
from tillhouse.replay import (
    JANUARY_2023,
    JULY_2022,
    QUARTERLY_RUN_TIMES,
    build_cumulative_runs,
    build_incremental_runs,
)
from tillhouse.run import Run, with_audit_columns
from tillhouse.sources.feeds import (
    CUSTOMERS,
    DEPARTMENT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SALES_KEY,
    SERIES_KEY,
    STORE_MASTER,
    STORE_METRICS,
    STORE_WEEK_KEY,
    SUPPLIERS,
)
from tillhouse.sources.raw import RawTables
from tillhouse.warehouse import Warehouse, by_months

logger = logging.getLogger(__name__)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashed surrogate keys at the store-department-date and store-department grains."""
    keys_df = RawTables(spark, data_dir).read(DEPARTMENT).select(*SALES_KEY).distinct()
    return keys_df.withColumns(
        {
            "sales_key": surrogate_key(*SALES_KEY),
            "store_key": surrogate_key(*SERIES_KEY),
        }
    )


def change_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change-detection hash of the catalogue columns for every product row."""
    row_hash = change_hash(
        "product_name", "description", "category", "unit_price", "is_active"
    )
    products_df = RawTables(spark, data_dir).read(PRODUCTS)
    return products_df.select(
        "product_id", "updated_at", "loaded_at", row_hash.alias("change_hash")
    )


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged stores with audit columns for the run time and run ID."""
    stores_df = STG_STORES.of(RawTables(spark, data_dir).read(STORE_MASTER))
    return with_audit_columns(stores_df, Run(JANUARY_2023))


def dedupe_merge_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per sales key, with the key's row count before deduplication."""
    return get_latest_records(
        RawTables(spark, data_dir).read(DEPARTMENT), SALES_KEY, count_as="copies"
    )


def merge_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to merge customers without deduplicating, and return target keys that match multiple source rows."""
    reader = RawTables(spark, data_dir)
    table = Warehouse.scratch(spark).table("dim.dim_customer")
    table.overwrite(
        get_latest_records(
            reader.loaded_before(JULY_2022).read(CUSTOMERS), "customer_id"
        ).drop("loaded_at")
    )
    source_df = reader.loaded_since(JULY_2022).read(CUSTOMERS).drop("loaded_at")
    conflicts_df = find_ambiguous_matches(table.read(), source_df, "customer_id")
    try:
        merge_into(table, source_df, "customer_id")
    except DuplicateKeyError as error:
        logger.info("dim_customer was left as it is: %s", error)
    return conflicts_df


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each incremental batch of orders by `order_id`, overwriting all columns on a match."""
    table = Warehouse.scratch(spark).table("fact.fact_orders", by_months("order_date"))
    for run, incremental_reader in build_incremental_runs(RawTables(spark, data_dir)):
        merge_into(
            table,
            get_latest_keeping_null_keys(incremental_reader.read(ORDERS), "order_id"),
            "order_id",
            batch=run.batch,
        )
    return table.read()


def sales_fact_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact, one row per key, after two incremental runs that include late-arriving data."""
    reader = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for (run, incremental_reader), (_, cumulative_reader) in zip(
        build_incremental_runs(reader), build_cumulative_runs(reader)
    ):
        table = merge_sales_corrections(
            warehouse,
            incremental_reader.read(DEPARTMENT),
            cumulative_reader.read(STORE_METRICS),
            run,
        )
    return table.read()


def scd1_merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers after two SCD Type 1 runs that update contact details but keep names, country and creation time."""
    table = Warehouse.scratch(spark).table("dim.dim_customer")
    contact_columns = ("email", "phone", *ADDRESS_COLUMNS)
    for run, incremental_reader in build_incremental_runs(RawTables(spark, data_dir)):
        source_df = get_latest_keeping_null_keys(
            incremental_reader.read(CUSTOMERS), "customer_id"
        )
        scd1_merge(
            table,
            source_df,
            "customer_id",
            contact_columns,
            ("first_name", "last_name", *contact_columns, "country"),
            run,
        )
    return table.read()


def scd1_merge_store_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store-weeks after two SCD Type 1 runs that overwrite CPI and unemployment with revised values."""
    table = Warehouse.scratch(spark).table("dim.dim_store_week", by_months("date"))
    update_columns = ("cpi", "unemployment")
    for run, incremental_reader in build_incremental_runs(RawTables(spark, data_dir)):
        source_df = get_latest_keeping_null_keys(
            incremental_reader.read(STORE_METRICS), STORE_WEEK_KEY
        )
        scd1_merge(
            table,
            source_df,
            STORE_WEEK_KEY,
            update_columns,
            ("temperature", "fuel_price", *update_columns),
            run,
        )
    return table.read()


def scd1_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products after two SCD Type 1 runs, the second reading only rows updated after the high-water mark."""
    table = Warehouse.scratch(spark).table("dim.dim_product")
    columns = (
        "product_name",
        "category",
        "subcategory",
        "brand",
        "unit_price",
        "cost",
        "supplier_id",
        "is_active",
    )
    for _, cumulative_reader in build_cumulative_runs(RawTables(spark, data_dir)):
        refresh_scd1_dimension(
            table, cumulative_reader.read(PRODUCTS), "product_id", columns
        )
    return table.read()


def scd2_merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of customer emails and addresses after two runs."""
    warehouse = Warehouse.scratch(spark)
    for run, incremental_reader in build_incremental_runs(RawTables(spark, data_dir)):
        table = merge_customer_changes(
            warehouse, incremental_reader.read(CUSTOMERS), run
        )
    return table.read()


def scd2_store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 store history after a run at the start of each quarter from 2020 to 2023."""
    reader = RawTables(spark, data_dir)
    return backfill_store_history(
        Warehouse.scratch(spark), reader, QUARTERLY_RUN_TIMES
    ).read()


def scd2_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which suppliers would be inserted, updated or left unchanged by the rows loaded since July 2022."""
    target_df, source_df = (
        get_latest_records(
            incremental_reader.read(SUPPLIERS), "supplier_id", SUPPLIER_HISTORY.tracked
        )
        for _, incremental_reader in build_incremental_runs(RawTables(spark, data_dir))
    )
    return SUPPLIER_HISTORY.preview(target_df, source_df)


def scd2_backfill_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 product history from the full change log, using `updated_at` as the effective time."""
    products_df = RawTables(spark, data_dir).read(PRODUCTS)
    table = Warehouse.scratch(spark).table(
        "dim.dim_product_history", IS_CURRENT_PARTITIONING
    )
    table.overwrite(
        build_scd2_from_log(products_df, PRODUCT_HISTORY.keys, PRODUCT_HISTORY.tracked)
    )
    return table.read()


def order_items_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with the product's list price and cost as of the time of sale."""
    reader = RawTables(spark, data_dir)
    order_lines_df = reader.read(ORDER_ITEMS).select(
        "order_item_id", "product_id", "created_at", "unit_price"
    )
    return as_of_join(
        order_lines_df,
        reader.read(PRODUCTS),
        "product_id",
        "created_at",
        ("unit_price", "cost"),
    ).select(
        *order_lines_df.columns,
        col("version.unit_price").alias("list_price"),
        col("version.cost").alias("cost"),
        col("version.updated_at").alias("version_at"),
        (col("unit_price") - col("version.unit_price")).alias("price_gap"),
    )


def order_line_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line fact from the six entity tables and run its primary key checks."""
    warehouse = Warehouse.scratch(spark)
    fact_order_lines.build_fact_order_lines(warehouse, RawTables(spark, data_dir))
    return warehouse.read(fact_order_lines.TABLE)
