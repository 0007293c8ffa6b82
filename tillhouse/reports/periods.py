"""Sales over time. Each report aggregates first, so window functions run over calendar periods, not raw sales rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    count,
    count_distinct,
    date_format,
    grouping_id,
    month,
    quarter,
    trunc,
    unix_date,
    year,
)

from tillhouse.functions.dates import COMPANY_CALENDAR, Calendar
from tillhouse.functions.keys import all_not_null
from tillhouse.functions.numbers import growth_percentage, mean_from_total, money_sum
from tillhouse.models.dim_store import with_store_attributes
from tillhouse.operators.skew import aggregate_within_keys
from tillhouse.reports.totals import (
    filter_sales_to_calendar,
    build_rollup_aggregates,
    aggregate_sales,
    with_department_index,
)
from tillhouse.sources.feeds import SALES_KEY, SERIES_KEY

DAYS_IN_52_WEEKS = 364


def compute_year_over_year(
    sales: DataFrame, calendar: Calendar = COMPANY_CALENDAR
) -> DataFrame:
    """Compare each store's sales per calendar year with the immediately preceding year."""
    prior_year_window = Window.partitionBy("store").orderBy("year").rangeBetween(-1, -1)
    return (
        aggregate_sales(
            filter_sales_to_calendar(sales, calendar),
            "store",
            year("date").alias("year"),
        )
        .drop("n_rows")
        .withColumn("prior_sales", F.max("total_sales").over(prior_year_window))
        .withColumn("growth_pct", growth_percentage("total_sales", "prior_sales"))
    )


def compute_comparable_growth(sales: DataFrame) -> DataFrame:
    """Compute growth per date for store-departments that also had sales 52 weeks earlier, to exclude new openings."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(unix_date("date"))
    prior_year_window = series_window.rangeBetween(-DAYS_IN_52_WEEKS, -DAYS_IN_52_WEEKS)

    def aggregate_with_prior_sales(df: DataFrame) -> DataFrame:
        return aggregate_sales(df, *SALES_KEY).withColumn(
            "prior_sales", F.max("total_sales").over(prior_year_window)
        )

    return (
        aggregate_within_keys(
            sales.where(all_not_null(*SALES_KEY)),
            SERIES_KEY,
            aggregate_with_prior_sales,
        )
        .where(all_not_null("prior_sales"))
        .groupBy("date")
        .agg(
            count("*").alias("series"),
            money_sum("total_sales").alias("total_sales"),
            money_sum("prior_sales").alias("prior_sales"),
        )
        .withColumn("growth_pct", growth_percentage("total_sales", "prior_sales"))
    )


def compute_monthly_trend(
    sales: DataFrame, calendar: Calendar = COMPANY_CALENDAR, window_months: int = 4
) -> DataFrame:
    """Compute each store's monthly sales, moving average (skipping months without data) and fiscal YTD total."""
    moving_window = (
        Window.partitionBy("store").orderBy("month").rowsBetween(1 - window_months, 0)
    )
    ytd_window = Window.partitionBy("store", "fiscal_year").orderBy("month")
    return (
        aggregate_sales(
            filter_sales_to_calendar(sales, calendar),
            "store",
            trunc("date", "month").alias("month"),
        )
        .withColumn(
            "moving_avg",
            mean_from_total(
                F.sum("total_sales").over(moving_window), count("*").over(moving_window)
            ),
        )
        .withColumn("fiscal_year", calendar.fiscal_year("month"))
        .select(
            "store",
            date_format("month", "yyyy-MM").alias("year_month"),
            "total_sales",
            "moving_avg",
            "fiscal_year",
            money_sum("total_sales", ytd_window).alias("fiscal_ytd_sales"),
        )
    )


def compute_seasonality(
    sales: DataFrame, calendar: Calendar = COMPANY_CALENDAR
) -> DataFrame:
    """Return average weekly sales per department and month of the year, indexed against the department's average."""
    period_columns = month("date").alias("month"), quarter("date").alias("quarter")
    return with_department_index(
        aggregate_sales(
            filter_sales_to_calendar(sales, calendar), "dept", *period_columns
        ),
        "seasonal_index",
    )


def compute_fiscal_rollup(
    sales: DataFrame, store_master: DataFrame, calendar: Calendar = COMPANY_CALENDAR
) -> DataFrame:
    """Roll up sales by fiscal year, fiscal month and store type. `level` is a row's number of grouping columns."""
    group_columns = ("fiscal_year", "fiscal_month", "store_type")
    store_months = aggregate_sales(
        filter_sales_to_calendar(sales, calendar),
        "store",
        trunc("date", "month").alias("month"),
    )
    return (
        with_store_attributes(store_months, store_master)
        .withColumns(
            {
                "fiscal_year": calendar.fiscal_year("month"),
                "fiscal_month": calendar.fiscal_month("month"),
            }
        )
        .rollup(*group_columns)
        .agg(
            (len(group_columns) - bit_count(grouping_id())).alias("level"),
            *build_rollup_aggregates(count_distinct("store"))
        )
        .select("level", *group_columns, "n_rows", "stores", "total_sales")
    )
