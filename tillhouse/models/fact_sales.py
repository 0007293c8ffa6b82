"""The sales fact table: weekly department sales enriched with store-week metrics and a date key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub

from tillhouse.functions.dates import COMPANY_CALENDAR, Calendar
from tillhouse.operators.latest import get_latest_records
from tillhouse.operators.merge import get_high_water_mark, merge_groups, merge_into
from tillhouse.operators.quarantine import quarantine_null_keys
from tillhouse.operators.skew import two_sided_salted_join, reduce_and_join
from tillhouse.run import Run
from tillhouse.sources.feeds import (
    DEPARTMENT,
    MARKDOWNS,
    SALES_KEY,
    STORE_METRICS,
    STORE_WEEK_KEY,
)
from tillhouse.sources.raw import RawTables
from tillhouse.warehouse import Table, Warehouse, by_weeks

MEASURES = ("temperature", "fuel_price", *MARKDOWNS, "cpi", "unemployment")
FACT_COLUMNS = (*SALES_KEY, "date_key", "weekly_sales", "isholiday", *MEASURES)
SALES_DATE_PARTITIONING = by_weeks("date")


def fact_sales(
    sales_df: DataFrame, metrics_df: DataFrame, calendar: Calendar = COMPANY_CALENDAR
) -> DataFrame:
    """Left join sales to metrics on store and date, and add the date key.

    Rows are not filtered or deduplicated here, so data quality checks can surface problems in the sources.
    """
    joined_df = two_sided_salted_join(
        sales_df, metrics_df.select(*STORE_WEEK_KEY, *MEASURES), STORE_WEEK_KEY
    )
    return joined_df.withColumn("date_key", calendar.date_key("date")).select(
        *FACT_COLUMNS
    )


def with_latest_measures(
    sales_df: DataFrame,
    metrics_df: DataFrame,
    calendar: Calendar = COMPANY_CALENDAR,
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Join the latest sales record per key to the latest store-week metrics, keeping the sales `loaded_at`.

    Sales and metrics are each shuffled once, by store-week, and hot keys are salted. If the sales derive from a
    similarly sized DataFrame that is cheaper to compute, pass it as `sampled` to detect the hot keys there.
    """
    joined_df = reduce_and_join(
        sales_df,
        metrics_df,
        STORE_WEEK_KEY,
        # Put the store-week key first so the deduplicated rows are already sorted for the join.
        lambda df: get_latest_records(df, [*STORE_WEEK_KEY, "dept"]),
        lambda df: get_latest_records(df, STORE_WEEK_KEY, MEASURES),
        sampled,
    )
    return joined_df.withColumn("date_key", calendar.date_key("date")).select(
        *FACT_COLUMNS, "loaded_at"
    )


def refresh_fact_sales(
    table: Table,
    reader: RawTables,
    run: Run,
    calendar: Calendar = COMPANY_CALENDAR,
    full_refresh: bool = False,
    lookback_days: int = 0,
) -> None:
    """Load sales dated after the table's high-water mark, or all sales on a first load or full refresh.

    Late-arriving rows and corrections for loaded dates are skipped unless they fall within `lookback_days`.
    """
    sales_df = reader.read(DEPARTMENT)
    metrics_df = reader.read(STORE_METRICS)
    if full_refresh or not table.exists:
        table.overwrite(
            fact_sales(sales_df, metrics_df, calendar).withColumn(
                "created_at", run.timestamp
            )
        )
        return
    is_new = col("date") > date_sub(get_high_water_mark(table, "date"), lookback_days)
    incremental_df = fact_sales(
        sales_df.where(is_new), metrics_df.where(is_new), calendar
    ).withColumn("created_at", run.timestamp)
    if lookback_days > 0:
        merge_groups(table, incremental_df, SALES_KEY, within=is_new)
    else:
        table.append(incremental_df)


def merge_sales_corrections(
    warehouse: Warehouse,
    new_sales_df: DataFrame,
    metrics_df: DataFrame,
    run: Run,
    calendar: Calendar = COMPANY_CALENDAR,
) -> Table:
    """Merge newly loaded sales of any date into `fact.fact_sales_corrected`, which has one row per key.

    A key's latest row replaces the stored one, with the latest metrics. Rows without a full key are quarantined.
    """
    table = warehouse.table("fact.fact_sales_corrected", SALES_DATE_PARTITIONING)
    valid_df = quarantine_null_keys(
        new_sales_df,
        SALES_KEY,
        warehouse.table("quarantine.fact_sales_corrected"),
        run.batch,
    )
    fact_df = with_latest_measures(valid_df, metrics_df, calendar).drop("loaded_at")
    merge_into(
        table,
        fact_df.withColumn("created_at", run.timestamp),
        SALES_KEY,
        batch=run.batch,
        check_keys=False,
    )
    return table
