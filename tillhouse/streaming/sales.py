"""Streaming upserts of weekly sales, where corrections replace earlier values.

Each batch deduplicates only its own keys, aggregates only its own store-weeks, and rewrites only the affected
weekly partitions. A custom `layout` must also partition by date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import COMPANY_CALENDAR, Calendar
from tillhouse.functions.keys import all_not_null
from tillhouse.functions.numbers import money_sum
from tillhouse.models.fact_sales import SALES_DATE_PARTITIONING, with_latest_measures
from tillhouse.operators.latest import get_latest_records
from tillhouse.operators.merge import merge_with_reducer
from tillhouse.operators.quarantine import quarantine_null_keys
from tillhouse.operators.skew import lookup_join, salted_join
from tillhouse.session import materialize
from tillhouse.sources.feeds import SALES_KEY, STORE_WEEK_KEY
from tillhouse.streaming.batches import Stream, start_foreach_batch
from tillhouse.warehouse import Partitioning, Warehouse

LIVE_FACT = "fact.fact_sales_live"
QUARANTINED_SALES = "quarantine.fact_sales_live"
STORE_WEEK_TOTALS = "fact.store_week_totals"


def start_sales_fact(
    warehouse: Warehouse,
    sales: Stream,
    metrics: DataFrame,
    calendar: Calendar = COMPANY_CALENDAR,
    layout: Partitioning = SALES_DATE_PARTITIONING,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the latest sales row per key, enriched with the latest static `metrics`.

    The fact table stores `loaded_at` for comparison with later batches. Rows with a null key column are quarantined.
    """

    def upsert_batch(rows: DataFrame, batch_id: str) -> None:
        valid_df = quarantine_null_keys(
            rows, SALES_KEY, warehouse.table(QUARANTINED_SALES), batch_id
        )
        fact_table = warehouse.table(LIVE_FACT, layout)
        if not fact_table.exists:
            fact_table.overwrite(with_latest_measures(valid_df, metrics, calendar))
            return
        updates_df = materialize(get_latest_records(valid_df, SALES_KEY))
        affected_partitions = fact_table.partitions_of(updates_df)
        existing_df = fact_table.read(affected_partitions)
        keys_df = updates_df.select(*SALES_KEY)
        matched_df, unchanged_df = (
            existing_df.join(keys_df, keys_df.columns, how)
            for how in ("left_semi", "left_anti")
        )
        # Deduplicate using only the narrow sales columns, then rejoin the measures to the latest rows.
        candidates_df = updates_df.union(matched_df.select(*updates_df.columns))
        batch_metrics_df = lookup_join(
            metrics.where(fact_table.belongs_in(affected_partitions)),
            keys_df.select(*STORE_WEEK_KEY),
            STORE_WEEK_KEY,
            "left_semi",
        )
        fact_table.replace(
            affected_partitions,
            with_latest_measures(
                candidates_df, batch_metrics_df, calendar, sampled=updates_df
            ),
            copied=unchanged_df,
        )

    return start_foreach_batch(sales, warehouse, "fact_sales_live", upsert_batch, every)


def start_store_week_totals(
    warehouse: Warehouse,
    sales: Stream,
    layout: Partitioning = SALES_DATE_PARTITIONING,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that sums each department's latest sales and counts raw rows, by store and date."""

    def update_totals(rows: DataFrame, batch_id: str) -> None:
        valid_df = rows.where(all_not_null(*SALES_KEY)).selectExpr(
            *SALES_KEY, "weekly_sales", "loaded_at", "1L AS raw_rows"
        )
        state_table = warehouse.table("state.latest_sales_figures", layout)
        if state_table.last_batch != batch_id:
            merge_with_reducer(
                state_table, valid_df, SALES_KEY, _get_latest_sales, batch_id
            )
        totals_table = warehouse.table(STORE_WEEK_TOTALS, state_table.partitioning)
        if not totals_table.exists:
            totals_table.overwrite(_aggregate_store_week_totals(state_table.read()))
            return
        store_weeks_df = materialize(valid_df.select(*STORE_WEEK_KEY).distinct())
        affected_partitions = totals_table.partitions_of(store_weeks_df)
        recomputed_df = _aggregate_store_week_totals(
            salted_join(
                state_table.read(affected_partitions),
                store_weeks_df,
                STORE_WEEK_KEY,
                "left_semi",
            )
        )
        totals_table.replace(
            affected_partitions,
            recomputed_df,
            copied=totals_table.read(affected_partitions).join(
                store_weeks_df, store_weeks_df.columns, "left_anti"
            ),
        )

    return start_foreach_batch(
        sales, warehouse, "store_week_totals", update_totals, every
    )


def _get_latest_sales(rows: DataFrame) -> DataFrame:
    latest_record = F.max(struct("loaded_at", "weekly_sales")).alias("winner")
    latest_df = rows.groupBy(*SALES_KEY).agg(
        latest_record, F.sum("raw_rows").alias("raw_rows")
    )
    return latest_df.select(*SALES_KEY, "winner.*", "raw_rows")


def _aggregate_store_week_totals(latest_sales_df: DataFrame) -> DataFrame:
    return latest_sales_df.groupBy(*STORE_WEEK_KEY).agg(
        F.sum("raw_rows").alias("raw_rows"),
        count("*").alias("departments"),
        money_sum("weekly_sales").alias("total_sales"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
