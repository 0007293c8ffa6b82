"""Customer pipeline: ingest new rows, validate them, and maintain each customer's current and historical state."""

from pyspark.sql import DataFrame

from tillhouse.operators.latest import get_latest_records
from tillhouse.operators.scd1 import scd1_merge
from tillhouse.operators.scd2 import IS_CURRENT_PARTITIONING, Scd2Spec
from tillhouse.quality.checks import NotNull
from tillhouse.run import Run
from tillhouse.session import materialize
from tillhouse.warehouse import Warehouse

CUSTOMER_TABLES = (
    "raw.raw_customers",
    "dq.not_null_customer_id",
    "dim.customers",
    "dim.customer_history",
)
STATE_HISTORY = Scd2Spec("customer_id", ["state"])


def run_customer_pipeline(
    warehouse: Warehouse, incoming_df: DataFrame, run: Run
) -> None:
    """Append raw rows, store null-ID failures, and merge each ID's latest record into the SCD1 and SCD2 dimensions.

    Each of the `CUSTOMER_TABLES` is visible in SQL as soon as it is updated. Rerun an interrupted run to complete it.
    """
    raw_table, failures_table, current_table, history_table = CUSTOMER_TABLES
    warehouse.table(raw_table).append(incoming_df, run.batch)
    warehouse.table(failures_table).overwrite(
        NotNull(raw_table, "customer_id").failing_rows(
            {raw_table: warehouse.read(raw_table)}
        )
    )
    latest_df = materialize(get_latest_records(incoming_df, "customer_id", ["state"]))
    scd1_merge(
        warehouse.table(current_table),
        latest_df,
        "customer_id",
        ["state"],
        ["state"],
        run,
    )
    STATE_HISTORY.merge(
        warehouse.table(history_table, IS_CURRENT_PARTITIONING),
        latest_df,
        run,
        check_keys=False,
    )
