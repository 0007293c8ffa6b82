"""Built-in reports over the raw tables in `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import quarter_starts
from tillhouse.models.dim_date import dim_date
from tillhouse.replay import QUARTER_STARTS
from tillhouse.reports import conditions, departments, orders, periods, star, stores
from tillhouse.run import Run
from tillhouse.sources.feeds import (
    DEPARTMENT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORE_MASTER,
    STORE_METRICS,
)
from tillhouse.sources.raw import read_raw


def holiday_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average and total weekly sales for holiday and non-holiday weeks."""
    return conditions.summarize_by_holiday(
        *read_raw(spark, data_dir, DEPARTMENT, STORE_METRICS)
    )


def temperature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's average sales by ten-degree temperature band, for seasonal planning."""
    return conditions.by_temperature(
        *read_raw(spark, data_dir, DEPARTMENT, STORE_METRICS)
    )


def fuel_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average sales by store type and fuel price band."""
    return conditions.summarize_by_fuel_price(
        *read_raw(spark, data_dir, DEPARTMENT, STORE_MASTER, STORE_METRICS)
    )


def markdown_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's sales in weeks with and without each of the five markdowns."""
    return conditions.by_markdown(*read_raw(spark, data_dir, DEPARTMENT, STORE_METRICS))


def economic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each store-department's sales with prices, unemployment, fuel price and temperature."""
    return conditions.economic_correlations(
        *read_raw(spark, data_dir, DEPARTMENT, STORE_METRICS)
    )


def sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual sales and year-over-year growth per store."""
    return periods.compute_year_over_year(*read_raw(spark, data_dir, DEPARTMENT))


def comparable_week_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return growth per week for store-departments that also had sales 52 weeks earlier."""
    return periods.compute_comparable_growth(*read_raw(spark, data_dir, DEPARTMENT))


def sales_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per store, with a four-month moving average and the fiscal year-to-date total."""
    return periods.compute_monthly_trend(*read_raw(spark, data_dir, DEPARTMENT))


def sales_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's average weekly sales per month with its overall average."""
    return periods.compute_seasonality(*read_raw(spark, data_dir, DEPARTMENT))


def fiscal_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by fiscal year, fiscal month and store type, with subtotals and a grand total."""
    return periods.compute_fiscal_rollup(
        *read_raw(spark, data_dir, DEPARTMENT, STORE_MASTER)
    )


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full date dimension with daily sales, for pivoting by any calendar attribute."""
    return star.summarize_by_calendar_day(
        dim_date(spark, Run()), *read_raw(spark, data_dir, DEPARTMENT)
    )


def store_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store type's sales and share of chain sales."""
    return stores.summarize_by_store_type(
        *read_raw(spark, data_dir, DEPARTMENT, STORE_MASTER)
    )


def store_size_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per square foot for each store size band."""
    return stores.summarize_by_size_band(
        *read_raw(spark, data_dir, DEPARTMENT, STORE_MASTER)
    )


def department_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by sales, with their individual and cumulative shares of chain sales."""
    return departments.compute_chain_shares(*read_raw(spark, data_dir, DEPARTMENT))


def top_departments_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling departments per store and fiscal year."""
    return departments.get_top_departments_per_store(
        *read_raw(spark, data_dir, DEPARTMENT)
    )


def weekend_vs_weekday_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's weekend and weekday orders."""
    return orders.compare_weekend_and_weekday_orders(*read_raw(spark, data_dir, ORDERS))


def guarded_order_item_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net unit price, price ratio and discount of each order line."""
    return orders.compute_line_ratios(*read_raw(spark, data_dir, ORDER_ITEMS))


def supplier_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cost of goods and margin per supplier and category."""
    return orders.compute_supplier_margins(
        *read_raw(spark, data_dir, ORDER_ITEMS, PRODUCTS)
    )


def product_catalog_as_of(
    spark: SparkSession, data_dir: str, *, as_of: date = QUARTER_STARTS[-1]
) -> DataFrame:
    """Summarize the catalog by category at the start of each quarter from 2020 up to `as_of`."""
    return orders.summarize_catalog_by_category(
        *read_raw(spark, data_dir, PRODUCTS), quarter_starts(QUARTER_STARTS[0], as_of)
    )
