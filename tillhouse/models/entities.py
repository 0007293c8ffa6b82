"""SCD Type 2 entity dimensions and the columns each one tracks."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.operators.latest import get_latest_records
from tillhouse.operators.quarantine import quarantine_null_keys
from tillhouse.operators.scd2 import IS_CURRENT_PARTITIONING, Scd2Spec
from tillhouse.run import Run
from tillhouse.sources.feeds import STORES
from tillhouse.sources.raw import RawTables
from tillhouse.warehouse import Table, Warehouse

ADDRESS_COLUMNS = ("address", "city", "state", "zip_code")

CUSTOMER_HISTORY = Scd2Spec("customer_id", ("email", *ADDRESS_COLUMNS))
PRODUCT_HISTORY = Scd2Spec(
    "product_id", ("category", "unit_price", "cost", "supplier_id", "is_active")
)
STORE_HISTORY = Scd2Spec(
    "store_id",
    ("store_type", "region", "district", "manager_name", "square_footage", "is_active"),
)
SUPPLIER_HISTORY = Scd2Spec(
    "supplier_id",
    (
        "supplier_name",
        "contact_name",
        "contact_email",
        "contact_phone",
        "address",
        "is_active",
    ),
)


def merge_customer_changes(
    warehouse: Warehouse, changes_df: DataFrame, run: Run
) -> Table:
    """Merge each customer's latest change into `dim.dim_customer_history`; rows without id are quarantined."""
    table = warehouse.table("dim.dim_customer_history", IS_CURRENT_PARTITIONING)
    valid_df = quarantine_null_keys(
        changes_df,
        "customer_id",
        warehouse.table("quarantine.dim_customer_history"),
        run.batch,
    )
    CUSTOMER_HISTORY.merge(
        table,
        get_latest_records(valid_df, "customer_id", CUSTOMER_HISTORY.tracked),
        run,
    )
    return table


def backfill_store_history(
    warehouse: Warehouse, reader: RawTables, run_times: Iterable[datetime]
) -> Table:
    """Merge the stores into `dim.dim_store_history` as they stood at each run time.

    Times up to the table's last finished run are passed over, so a stopped job resumes where it was.
    """
    table = warehouse.table("dim.dim_store_history", IS_CURRENT_PARTITIONING)
    for run in map(Run, sorted(run_times)):
        if run.batch > (table.last_batch or ""):
            stores_df = get_latest_records(
                reader.loaded_before(run.time).read(STORES),
                "store_id",
                STORE_HISTORY.tracked,
            )
            STORE_HISTORY.merge(table, stores_df, run, check_keys=False)
    return table
