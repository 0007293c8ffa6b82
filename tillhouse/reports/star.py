"""Reports that read the dimensions of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    when,
    zeroifnull,
)

from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.numbers import money_sum
from tillhouse.sources.feeds import SERIES_KEY


def summarize_by_calendar_day(dim_date: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the full date dimension with daily sales totals and row counts. Counts include rows with a null amount."""
    by_date = sales.groupBy(col("date").alias("date_key"))
    daily_totals = by_date.agg(
        count("*").alias("n_rows"), money_sum("weekly_sales").alias("total_sales")
    )
    return (
        dim_date.drop("created_at")
        .join(daily_totals, "date_key", "left")
        .fillna(0, ["n_rows", "total_sales"])
    )


def summarize_by_quarter_and_store_type(
    fact_sales: DataFrame, dim_date: DataFrame, dim_store: DataFrame
) -> DataFrame:
    """Aggregate all fact rows into total and holiday sales per calendar quarter and store type.

    Rows with no matching date or store get null attributes and are counted, exposing referential integrity issues.
    """
    series_totals = (
        fact_sales.join(dim_date.select("date_key", "year_quarter"), "date_key", "left")
        .groupBy(*SERIES_KEY, "year_quarter", "isholiday")
        .agg(
            count("*").alias("n_rows"),
            money_sum(zeroifnull("weekly_sales")).alias("sales"),
        )
    )
    return (
        series_totals.withColumn("store_key", surrogate_key(*SERIES_KEY))
        .join(dim_store.withColumn("found", lit(True)), "store_key", "left")
        .groupBy("year_quarter", "store_type")
        .agg(
            count_distinct("store").alias("stores"),
            F.sum("n_rows").alias("n_rows"),
            expr("sum(if(year_quarter IS NULL, n_rows, 0)) AS rows_without_day"),
            expr("sum(if(found, 0, n_rows)) AS rows_without_store"),
            money_sum("sales").alias("total_sales"),
            money_sum(when(col("isholiday"), col("sales")).otherwise(0)).alias(
                "holiday_sales"
            ),
        )
    )
