"""Streaming SCD Type 2 customer address dimension that handles out-of-order changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.models.entities import ADDRESS_COLUMNS
from tillhouse.operators.history import build_scd2_from_log
from tillhouse.operators.quarantine import quarantine_null_keys
from tillhouse.operators.skew import salted_join
from tillhouse.session import materialize
from tillhouse.streaming.batches import Stream, start_foreach_batch
from tillhouse.warehouse import Table, Warehouse, by_months

ADDRESS_HISTORY = "dim.dim_customer_address"
QUARANTINED_ADDRESS_CHANGES = "quarantine.dim_customer_address"


def start_address_history(
    warehouse: Warehouse, changes: Stream, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains SCD2 address history, quarantining changes with a null customer ID or timestamp.

    A late change can split a version or merge two, so all changes are logged, and each batch rebuilds its customers'
    history from their earliest change in that batch onwards. The log is partitioned by month of `updated_at` and the
    dimension by month of `valid_to`. Earlier partitions are therefore pruned, and a closed version's partition is
    rewritten only if a late change alters that version.
    """

    def update_history(batch_df: DataFrame, batch_id: str) -> None:
        valid_df = quarantine_null_keys(
            batch_df,
            ("customer_id", "updated_at"),
            warehouse.table(QUARANTINED_ADDRESS_CHANGES),
            batch_id,
        )
        change_log = warehouse.table(
            "state.customer_changes", by_months("updated_at", 1)
        )
        change_log.append(valid_df, batch_id)
        dimension = warehouse.table(ADDRESS_HISTORY, by_months("valid_to", 1))
        if dimension.exists:
            _rebuild_customer_history(
                dimension,
                change_log,
                valid_df.groupBy("customer_id").agg(
                    F.min("updated_at").alias("updated_at")
                ),
            )
        else:
            dimension.overwrite(_build_address_versions(change_log.read()))

    return start_foreach_batch(
        changes, warehouse, "dim_customer_address", update_history, every
    )


def _rebuild_customer_history(
    dimension: Table, change_log: Table, first_changes_df: DataFrame
) -> None:
    first_changes_df = materialize(first_changes_df)
    first_month = min(change_log.partitions_of(first_changes_df), default=None)
    if first_month is None:
        return

    def read_since_first_change(table: Table, condition: str) -> DataFrame:
        recent_df = table.read(
            {month for month in table.partitions if month >= first_month}
        )
        customers_df = first_changes_df.withColumnRenamed("updated_at", "since")
        return salted_join(recent_df, customers_df, "customer_id", "inner").where(
            condition
        )

    existing_df = read_since_first_change(dimension, "is_current OR valid_to >= since")
    # Seed the rebuild with the version valid just before the first change, to avoid replaying older changes.
    seed_df = existing_df.where("valid_from < since").selectExpr(
        "customer_id", *ADDRESS_COLUMNS, "valid_from AS updated_at"
    )
    changes_df = read_since_first_change(change_log, "updated_at >= since").drop(
        "since"
    )
    rebuilt_df = _build_address_versions(
        materialize(changes_df.unionByName(seed_df, allowMissingColumns=True))
    )

    combined_df = rebuilt_df.withColumn("change", lit(1)).unionByName(
        existing_df.drop("since").withColumn("change", lit(-1))
    )
    diff_df = materialize(
        combined_df.groupBy(*rebuilt_df.columns)
        .agg(F.sum("change").alias("change"))
        .where("change <> 0")
    )
    deletes_df, inserts_df = (
        diff_df.where(condition).drop("change")
        for condition in ("change < 0", "change > 0")
    )
    affected_partitions = dimension.partitions_of(deletes_df)
    unchanged_df = dimension.read(affected_partitions).join(
        deletes_df, ["customer_id", "valid_from"], "left_anti"
    )
    dimension.replace(affected_partitions, inserts_df, copied=unchanged_df)


def _build_address_versions(changes: DataFrame) -> DataFrame:
    return build_scd2_from_log(changes, "customer_id", ADDRESS_COLUMNS).drop(
        "version_no"
    )
