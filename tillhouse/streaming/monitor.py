"""Data quality checks for the weekly sales source, run on every micro-batch and reported by load date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    to_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.keys import all_not_null
from tillhouse.models.fact_sales import SALES_DATE_PARTITIONING
from tillhouse.operators.skew import lookup_join
from tillhouse.session import materialize
from tillhouse.sources.feeds import SALES_KEY
from tillhouse.streaming.batches import Stream, start_foreach_batch
from tillhouse.warehouse import Partitioning, Table, Warehouse

LOAD_DAY_RESULTS = "audit.sales_load_days"


def start_sales_monitor(
    warehouse: Warehouse,
    sales: Stream,
    store_master: DataFrame,
    layout: Partitioning = SALES_DATE_PARTITIONING,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that counts, per load date, all rows and those with null, new or duplicate keys or unknown stores."""

    def update_metrics(batch_df: DataFrame, batch_id: str) -> None:
        counts_table = warehouse.table("state.sales_load_day_counts")
        first_seen_table = warehouse.table("state.sales_keys_first_seen", layout)
        if first_seen_table.last_batch != batch_id:
            keys_df = batch_df.select(
                *SALES_KEY, to_date("loaded_at").alias("load_date")
            )
            _record_batch_counts(
                counts_table, first_seen_table, keys_df, store_master, batch_id
            )
        count_columns = ("rows_read", "null_key_rows", "new_keys", "unknown_store_rows")
        results_df = (
            counts_table.read()
            .groupBy("load_date")
            .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_columns))
        )
        duplicate_count_expr = "rows_read - null_key_rows - new_keys AS repeated_rows"
        warehouse.table(LOAD_DAY_RESULTS).overwrite(
            results_df.selectExpr(
                "load_date",
                "rows_read",
                "null_key_rows",
                "new_keys",
                duplicate_count_expr,
                "unknown_store_rows",
            )
        )

    return start_foreach_batch(
        sales, warehouse, "sales_load_days", update_metrics, every
    )


def _compute_additive_counts(batch_df: DataFrame, store_master: DataFrame) -> DataFrame:
    """Compute the counts per load date that can be summed across batches."""
    store_counts_df = batch_df.groupBy("store", "load_date").agg(
        count("*").alias("n_rows"),
        count_if(~all_not_null(*SALES_KEY)).alias("n_unkeyed"),
    )
    known_stores_df = store_master.select("store", lit(True).alias("known")).distinct()
    is_unknown_store = all_not_null("store") & isnull("known")
    return (
        lookup_join(store_counts_df, known_stores_df, "store")
        .groupBy("load_date")
        .agg(
            F.sum("n_rows").alias("rows_read"),
            F.sum("n_unkeyed").alias("null_key_rows"),
            F.sum(when(is_unknown_store, col("n_rows"))).alias("unknown_store_rows"),
        )
    )


def _record_batch_counts(
    counts_table: Table,
    first_seen_table: Table,
    batch_df: DataFrame,
    store_master: DataFrame,
    batch_id: str,
) -> None:
    """Append the batch's count deltas per load date, then upsert each key's first-seen date.

    A late row can backdate a key's first-seen date, which decrements `new_keys` for the previously recorded date.
    """
    key_dates_df = (
        batch_df.where(all_not_null(*SALES_KEY))
        .groupBy(*SALES_KEY)
        .agg(F.min("load_date").alias("load_date"))
    )
    if first_seen_table.exists:
        key_dates_df = materialize(key_dates_df)
        existing_df = first_seen_table.read(
            first_seen_table.partitions_of(key_dates_df)
        ).join(key_dates_df, list(SALES_KEY), "left_semi")
        key_dates_df = key_dates_df.join(
            existing_df.withColumnRenamed("load_date", "old_date"),
            list(SALES_KEY),
            "left",
        )
    else:
        key_dates_df = key_dates_df.withColumn("old_date", lit(None).cast("date"))
    upserts_df = materialize(
        key_dates_df.where("old_date IS NULL OR load_date < old_date")
    )

    deltas_df = upserts_df.selectExpr(
        "stack(2, load_date, 1, old_date, -1) AS (load_date, shift)"
    ).dropna()
    new_key_counts_df = deltas_df.groupBy("load_date").agg(
        F.sum("shift").alias("new_keys")
    )
    counts_table.append(
        _compute_additive_counts(batch_df, store_master).unionByName(
            new_key_counts_df, allowMissingColumns=True
        ),
        batch_id,
    )

    # New keys are appended. A partition is rewritten only if one of its keys was backdated.
    if first_seen_table.exists:
        affected_partitions = first_seen_table.partitions_of(
            upserts_df.where("old_date IS NOT NULL")
        )
        unchanged_df = first_seen_table.read(affected_partitions).join(
            upserts_df, list(SALES_KEY), "left_anti"
        )
        first_seen_table.replace(
            affected_partitions,
            upserts_df.drop("old_date"),
            batch_id,
            copied=unchanged_df,
        )
    else:
        first_seen_table.overwrite(upserts_df.drop("old_date"), batch_id)
