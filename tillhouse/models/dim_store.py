"""The store dimension: one row per store and department that has reported sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.keys import surrogate_key
from tillhouse.models.staging import STG_STORES
from tillhouse.operators.latest import get_latest_records
from tillhouse.operators.merge import merge_into
from tillhouse.operators.skew import lookup_join
from tillhouse.run import Run, with_audit_times
from tillhouse.sources.feeds import DEPARTMENT, SERIES_KEY, STORE_MASTER
from tillhouse.sources.raw import RawTables
from tillhouse.warehouse import Table

UPDATE_COLUMNS = ("store_type", "store_size", "updated_at")


def with_store_attributes(df: DataFrame, store_master_df: DataFrame) -> DataFrame:
    """Add `store_type` and `store_size` from the store's latest master record. Both are null for unknown stores."""
    return lookup_join(
        df, STG_STORES.of(get_latest_records(store_master_df, "store")), "store"
    )


def dim_store(sales_df: DataFrame, store_master_df: DataFrame, run: Run) -> DataFrame:
    """Build the store dimension from the current source data. A null store or department is a distinct key value."""
    store_depts_df = with_store_attributes(
        sales_df.select(*SERIES_KEY).distinct(), store_master_df
    ).select(
        surrogate_key(*SERIES_KEY).alias("store_key"),
        col("store").alias("store_id"),
        col("dept").alias("dept_id"),
        "store_type",
        "store_size",
    )
    return with_audit_times(store_depts_df, run)


def refresh_dim_store(
    table: Table, raw_reader: RawTables, run: Run, full_refresh: bool = False
) -> None:
    """Upsert new store-department pairs and changed attributes, preserving the creation time of existing rows."""
    dim_df = dim_store(raw_reader.read(DEPARTMENT), raw_reader.read(STORE_MASTER), run)
    if full_refresh or not table.exists:
        table.overwrite(dim_df)
    else:
        merge_into(table, dim_df, "store_key", UPDATE_COLUMNS)
