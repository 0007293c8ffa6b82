"""Reports on how sales vary with holidays, weather, prices and promotions.

Like the sales fact table, these reports count a sales row once per metrics row with the same store and date. To
avoid that join fan-out, metrics rows are first counted per store and date, and the counts are used as weights.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, floor, posexplode

from tillhouse.functions.keys import all_not_null
from tillhouse.functions.numbers import growth_percentage, mean_from_total, money_sum
from tillhouse.models.dim_store import with_store_attributes
from tillhouse.operators.moments import correlation, compute_paired_moments
from tillhouse.operators.skew import salted_join
from tillhouse.reports.totals import (
    build_rollup_aggregates,
    aggregate_sales,
    with_avg_weekly_sales,
    with_department_index,
)
from tillhouse.sources.feeds import (
    ECONOMIC_FACTORS,
    MARKDOWNS,
    SERIES_KEY,
    STORE_WEEK_KEY,
)


def summarize_by_holiday(sales: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the sales fact's average and total for holiday weeks, non-holiday weeks and weeks with a null flag."""
    duplicate_counts = (
        metrics.groupBy(*STORE_WEEK_KEY)
        .agg(count("*").alias("copies"))
        .where("copies > 1")
    )
    store_weeks = sales.groupBy(*STORE_WEEK_KEY, "isholiday")
    totals = store_weeks.agg(
        count("weekly_sales").alias("n_rows"),
        money_sum("weekly_sales").alias("total_sales"),
    )
    totals_with_weights = totals.join(
        duplicate_counts, list(STORE_WEEK_KEY), "left"
    ).fillna({"copies": 1})
    by_holiday = totals_with_weights.groupBy("isholiday").agg(
        *_weighted_totals("copies")
    )
    return with_avg_weekly_sales(by_holiday).select(
        "isholiday", "avg_weekly_sales", "total_sales"
    )


def by_temperature(sales: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return average weekly sales per department and ten-degree band, indexed against the department's average."""
    bands = _count_bands(metrics, (floor(col("temperature") / 10) * 10).cast("int"))
    totals = aggregate_sales(
        salted_join(sales, bands, STORE_WEEK_KEY, "inner"),
        "dept",
        "band_from",
        "copies",
    )
    by_band = totals.groupBy("dept", "band_from").agg(*_weighted_totals("copies"))
    return with_department_index(by_band, "sales_index")


def summarize_by_fuel_price(
    sales: DataFrame, store_master: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Aggregate sales by store type and quarter-dollar fuel price band."""
    bands = _count_bands(
        metrics, (floor(col("fuel_price") * 4) / 4).cast("decimal(5,2)")
    )
    store_weeks = aggregate_sales(sales, *STORE_WEEK_KEY).join(
        bands, list(STORE_WEEK_KEY)
    )
    store_bands = store_weeks.groupBy("store", "band_from").agg(
        *_weighted_totals("copies")
    )
    by_type = with_store_attributes(store_bands, store_master).groupBy(
        "store_type", "band_from"
    )
    totals = by_type.agg(*build_rollup_aggregates(count("store")))
    return with_avg_weekly_sales(
        totals.select("store_type", "band_from", "n_rows", "stores", "total_sales")
    )


def by_markdown(sales: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compare each department's average weekly sales with and without each markdown. Only markdowns above 0 count."""
    active_counts = (
        count_if(col(markdown) > 0).alias(markdown) for markdown in MARKDOWNS
    )
    store_weeks = metrics.groupBy(*STORE_WEEK_KEY).agg(
        count("*").alias("copies"), *active_counts
    )
    totals = aggregate_sales(
        salted_join(sales, store_weeks, STORE_WEEK_KEY, "inner"),
        "dept",
        "copies",
        *MARKDOWNS,
    )
    return (
        totals.select(
            "*", posexplode(array(*MARKDOWNS)).alias("position", "copies_with")
        )
        .withColumn("copies_without", col("copies") - col("copies_with"))
        .groupBy("dept", (col("position") + 1).alias("markdown_no"))
        .agg(
            *_weighted_totals("copies_with", "rows_with", "sales_with"),
            *_weighted_totals("copies_without", "rows_without", "sales_without"),
        )
        .withColumn("avg_with", mean_from_total("sales_with", "rows_with"))
        .withColumn("avg_without", mean_from_total("sales_without", "rows_without"))
        .withColumn("lift_pct", growth_percentage("avg_with", "avg_without"))
        .drop("sales_with", "sales_without")
    )


def economic_correlations(sales: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the Pearson correlation of sales with each factor per store-department, or null if either is constant."""
    valid_sales = sales.where(all_not_null("dept", "weekly_sales"))
    moments = compute_paired_moments(
        valid_sales,
        metrics,
        STORE_WEEK_KEY,
        SERIES_KEY,
        "weekly_sales",
        ECONOMIC_FACTORS,
    )
    correlations = (
        correlation(factor).alias(f"corr_{factor}") for factor in ECONOMIC_FACTORS
    )
    return moments.select(*SERIES_KEY, "n_rows", *correlations)


def _count_bands(metrics: DataFrame, band: Column) -> DataFrame:
    banded = metrics.withColumn("band_from", band).where(all_not_null("band_from"))
    return banded.groupBy(*STORE_WEEK_KEY, "band_from").agg(count("*").alias("copies"))


def _weighted_totals(
    weight_column: str, rows: str = "n_rows", sales: str = "total_sales"
) -> list[Column]:
    weight = col(weight_column)
    return [
        F.sum(col("n_rows") * weight).alias(rows),
        money_sum(col("total_sales") * weight).alias(sales),
    ]
