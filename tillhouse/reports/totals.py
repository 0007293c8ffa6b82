"""Shared aggregations for the sales reports: `n_rows` and an exact `total_sales` per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.functions.dates import Calendar
from tillhouse.functions.keys import all_not_null
from tillhouse.functions.numbers import mean_from_total, money_sum, percentage


def filter_sales_to_calendar(sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Filter sales to the dates covered by the date dimension."""
    return sales.where(calendar.covers("date"))


def aggregate_sales(sales: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Count and sum non-null `weekly_sales` per group. Duplicate rows are included."""
    grouped = sales.where(all_not_null("weekly_sales")).groupBy(*group_columns)
    return grouped.agg(
        count("*").alias("n_rows"), money_sum("weekly_sales").alias("total_sales")
    )


def build_rollup_aggregates(store_count: Column) -> list[Column]:
    """Build the aggregate expressions that roll totals up to a coarser grain, using `store_count` to count stores."""
    return [
        store_count.alias("stores"),
        F.sum("n_rows").alias("n_rows"),
        money_sum("total_sales").alias("total_sales"),
    ]


def with_avg_weekly_sales(totals: DataFrame) -> DataFrame:
    """Add `avg_weekly_sales`."""
    return totals.withColumn(
        "avg_weekly_sales", mean_from_total("total_sales", "n_rows")
    )


def with_department_index(totals: DataFrame, index_column: str) -> DataFrame:
    """Replace `total_sales` with each group's weekly average and its index (department average = 100).

    Assumes a small number of groups per department.
    """
    dept_window = Window.partitionBy("dept")
    dept_avg = mean_from_total(
        F.sum("total_sales").over(dept_window), F.sum("n_rows").over(dept_window)
    )
    return (
        with_avg_weekly_sales(totals)
        .withColumn(index_column, percentage("avg_weekly_sales", dept_avg))
        .drop("total_sales")
    )


def grand_total(totals: DataFrame) -> Column:
    """Return the sum of `total_sales` as a scalar subquery."""
    return totals.select(F.sum("total_sales")).scalar()
