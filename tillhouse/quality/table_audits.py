"""Raw table audits: null profiling, freshness and order reconciliation."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, when, zeroifnull

from tillhouse.functions.dates import time_literal
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, percentage
from tillhouse.operators.latest import get_latest_records


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return one row of null statistics per column, computed in a single scan."""
    non_null_counts = df.agg(
        count("*").alias("_rows"), *(count(name).alias(name) for name in df.columns)
    )
    null_count = col("_rows") - col("_filled")
    return non_null_counts.unpivot(
        "_rows", df.columns, "column_name", "_filled"
    ).select(
        "column_name",
        col("_rows").alias("row_count"),
        null_count.alias("null_count"),
        percentage(null_count, "_rows").alias("null_pct"),
        when(null_count == 0, "pass").otherwise("fail").alias("status"),
    )


def check_freshness(weekly_source: DataFrame, checked_at: datetime) -> DataFrame:
    """Return one row with the age, row count and store count of a weekly source's latest load."""
    last_loaded_at = weekly_source.select(F.max("loaded_at")).scalar()
    last_load = weekly_source.where(col("loaded_at") == last_loaded_at).agg(
        F.max("loaded_at").alias("last_loaded_at"),
        count("*").alias("rows_last_load"),
        count_distinct("store").alias("stores_last_load"),
    )
    age_seconds = (time_literal(checked_at) - col("last_loaded_at")).cast(
        "decimal(20,6)"
    )
    return last_load.select(
        weekly_source.select(count("*")).scalar().alias("row_count"),
        "last_loaded_at",
        (age_seconds.cast("double") / 3600).alias("age_hours"),
        "rows_last_load",
        "stores_last_load",
    )


def find_unreconciled_orders(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return current orders that do not reconcile to their current lines minus discount plus tax, with the reason."""
    lines = get_latest_records(order_items, "order_item_id", ("order_id", "line_total"))
    line_totals = lines.groupBy("order_id").agg(
        count("*").alias("lines"), F.sum("line_total").alias("line_sum")
    )
    expected_total = (
        zeroifnull("line_sum")
        - zeroifnull("discount_amount")
        + zeroifnull("tax_amount")
    )
    failure_reason = (
        when(isnull("lines"), "no_items")
        .when(isnull("total_amount"), "no_total")
        .when(col("total_amount") != expected_total, "mismatch")
    )
    return (
        get_latest_records(
            orders, "order_id", ("total_amount", "discount_amount", "tax_amount")
        )
        .join(line_totals, "order_id", "left")
        .select(
            "order_id",
            "total_amount",
            zeroifnull("lines").alias("item_count"),
            expected_total.cast(MONEY_TOTAL_TYPE).alias("expected_total"),
            failure_reason.alias("problem"),
        )
        .where("problem IS NOT NULL")
    )
