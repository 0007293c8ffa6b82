"""Department rankings. The web shop adds departments as it grows, so their cardinality is unbounded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, zeroifnull

from tillhouse.functions.dates import COMPANY_CALENDAR, Calendar
from tillhouse.functions.keys import all_not_null
from tillhouse.functions.numbers import money_sum, percentage
from tillhouse.operators.running import (
    sum_after,
    with_quantile_slices,
    with_running_aggregates,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.reports.totals import (
    filter_sales_to_calendar,
    grand_total,
    build_rollup_aggregates,
    aggregate_sales,
)
from tillhouse.session import materialize
from tillhouse.sources.feeds import SERIES_KEY


def compute_chain_shares(sales: DataFrame) -> DataFrame:
    """Rank departments by sales, with individual and cumulative shares. Ties get the same rank and cumulative share."""
    departments = materialize(
        aggregate_sales(sales, *SERIES_KEY)
        .groupBy("dept")
        .agg(*build_rollup_aggregates(count("store")))
    )
    tie_groups = departments.groupBy("total_sales").agg(
        count("*").alias("tied"), money_sum("total_sales").alias("tied_sales")
    )
    running_totals = with_running_aggregates(
        with_quantile_slices(tie_groups, "total_sales"),
        keys=[],
        order=["total_sales"],
        better=sum_after("tied"),
        better_sales=sum_after("tied_sales"),
    )
    chain_total = grand_total(departments)
    return lookup_join(departments, running_totals, "total_sales").select(
        "dept",
        "stores",
        "total_sales",
        (zeroifnull("better") + 1).cast("int").alias("sales_rank"),
        percentage("total_sales", chain_total).alias("share_pct"),
        percentage(zeroifnull("better_sales") + col("tied_sales"), chain_total).alias(
            "cumulative_pct"
        ),
    )


def get_top_departments_per_store(
    sales: DataFrame, top_n: int = 3, calendar: Calendar = COMPANY_CALENDAR
) -> DataFrame:
    """Return the best-selling departments per store and fiscal year, with their share of the store's annual sales.

    Spark also applies the rank limit before the shuffle, so each task emits only its local `top_n` per store and year.
    """
    store_year_key = ["store", "fiscal_year"]
    valid_sales = filter_sales_to_calendar(sales, calendar).where(
        all_not_null(*SERIES_KEY)
    )
    totals = aggregate_sales(
        valid_sales, "store", calendar.fiscal_year("date").alias("fiscal_year"), "dept"
    )
    rank_window = Window.partitionBy(*store_year_key).orderBy(
        desc("total_sales"), "dept"
    )
    top_depts = totals.withColumn("sales_rank", row_number().over(rank_window)).where(
        col("sales_rank") <= top_n
    )
    store_totals = totals.groupBy(*store_year_key).agg(
        F.sum("total_sales").alias("store_sales")
    )
    return top_depts.join(store_totals, store_year_key).select(
        *store_year_key,
        "sales_rank",
        "dept",
        "total_sales",
        percentage("total_sales", "store_sales").alias("share_pct")
    )
