"""Store comparisons by type and floor size. Sales are aggregated per store before joining to the store master."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillhouse.functions.keys import all_not_null
from tillhouse.functions.numbers import money_sum, percentage, safe_divide
from tillhouse.models.dim_store import with_store_attributes
from tillhouse.reports.totals import (
    grand_total,
    build_rollup_aggregates,
    aggregate_sales,
    with_avg_weekly_sales,
)
from tillhouse.session import materialize

# Inclusive lower bound of each size band in square feet, largest first.
SIZE_BANDS = {
    "from_180k": 180_000,
    "130k_to_180k": 130_000,
    "40k_to_130k": 40_000,
    "under_40k": 1,
}


def summarize_by_store_type(sales: DataFrame, store_master: DataFrame) -> DataFrame:
    """Return each store type's sales and share of chain sales. Unknown stores have a null type."""
    store_totals = with_store_attributes(aggregate_sales(sales, "store"), store_master)
    type_totals = materialize(
        store_totals.groupBy("store_type").agg(*build_rollup_aggregates(count("store")))
    )
    return with_avg_weekly_sales(type_totals).withColumn(
        "share_pct", percentage("total_sales", grand_total(type_totals))
    )


def summarize_by_size_band(sales: DataFrame, store_master: DataFrame) -> DataFrame:
    """Return sales per square foot for each size band. Stores without a positive size fall in the `unknown` band."""
    size = col("store_size")
    band = coalesce(
        *(when(size >= min_size, name) for name, min_size in SIZE_BANDS.items()),
        lit("unknown"),
    )
    return (
        with_store_attributes(
            aggregate_sales(sales.where(all_not_null("store")), "store"), store_master
        )
        .groupBy(band.alias("size_band"))
        .agg(
            count("*").alias("stores"),
            money_sum("total_sales").alias("total_sales"),
            F.sum(when(size > 0, size)).alias("total_size"),
        )
        .withColumn("sales_per_sq_ft", safe_divide("total_sales", "total_size"))
    )
