"""Weekly sales audits for gaps and duplicates that the declared checks do not catch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_date,
    when,
    year,
    zip_with,
)

from tillhouse.functions.dates import (
    COMPANY_CALENDAR,
    Calendar,
    date_literal,
    week_number,
    week_start,
)
from tillhouse.functions.keys import all_not_null
from tillhouse.functions.numbers import percentage
from tillhouse.operators.median import with_median_deviation
from tillhouse.operators.merge import DEFAULT_HIGH_WATER_MARK
from tillhouse.operators.running import (
    SLICE_COLUMN,
    max_before,
    with_running_aggregates,
)
from tillhouse.operators.skew import salted_join
from tillhouse.session import materialize
from tillhouse.sources.feeds import SALES_KEY, SERIES_KEY, STORE_WEEK_KEY


def compute_join_coverage(
    sales: DataFrame,
    store_master: DataFrame,
    metrics: DataFrame,
    calendar: Calendar = COMPANY_CALENDAR,
) -> DataFrame:
    """Count sales rows per year with no matching calendar day, metrics or store, and the percentage fully matched."""
    store_weeks = sales.groupBy(*STORE_WEEK_KEY).agg(count("*").alias("n_rows"))
    metrics_keys = metrics.select(
        *STORE_WEEK_KEY, lit(True).alias("has_metrics")
    ).distinct()
    store_keys = store_master.select("store", lit(True).alias("has_store")).distinct()
    flagged = store_weeks.join(metrics_keys, list(STORE_WEEK_KEY), "left").join(
        store_keys, "store", "left"
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_rows")).otherwise(0))

    matched_count = count_rows_where(
        all_not_null("date_key", "has_metrics", "has_store")
    )
    return (
        flagged.withColumn("date_key", calendar.date_key("date"))
        .groupBy(year("date").alias("year"))
        .agg(
            F.sum("n_rows").alias("sales_rows"),
            count_rows_where(isnull("date_key")).alias("no_calendar"),
            count_rows_where(isnull("has_metrics")).alias("no_metrics"),
            count_rows_where(isnull("has_store")).alias("no_store"),
            percentage(matched_count, F.sum("n_rows")).alias("covered_pct"),
        )
    )


def find_grain_violations(sales: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return keys that would be duplicated in the fact table, and whether sales, metrics or both are the cause."""
    sales_counts = (
        sales.where(all_not_null(*SALES_KEY))
        .groupBy(*SALES_KEY)
        .agg(count("*").alias("sales_rows"))
    )
    metrics_counts = metrics.groupBy(*STORE_WEEK_KEY).agg(
        count("*").alias("metrics_rows")
    )
    sales_rows = col("sales_rows")
    metrics_rows = col("metrics_rows")
    return (
        salted_join(sales_counts, metrics_counts, STORE_WEEK_KEY, sampled=sales)
        .fillna({"metrics_rows": 0})
        .withColumn("fact_rows", sales_rows * greatest(metrics_rows, lit(1)))
        .where("fact_rows > 1")
        .withColumn(
            "cause",
            when(metrics_rows <= 1, "sales")
            .when(sales_rows == 1, "metrics")
            .otherwise("both"),
        )
    )


def find_skipped_late_rows(sales: DataFrame) -> DataFrame:
    """Return rows not dated after the high-water mark, which an incremental run after each load would skip."""
    loads = (
        sales.groupBy("loaded_at")
        .agg(F.max("date").alias("newest"))
        .withColumn(SLICE_COLUMN, to_date("loaded_at"))
    )
    # The struct is null only for the initial full load, whereas its date can also be null for later loads.
    high_water_marks = (
        with_running_aggregates(
            loads, [], ["loaded_at"], earlier=max_before(struct("newest"))
        )
        .where(all_not_null("earlier"))
        .select(
            "loaded_at",
            coalesce("earlier.newest", date_literal(DEFAULT_HIGH_WATER_MARK)).alias(
                "mark"
            ),
        )
    )
    return (
        salted_join(sales, materialize(high_water_marks), "loaded_at", "inner")
        .where("date IS NULL OR date <= mark")
        .select(
            *SALES_KEY,
            "weekly_sales",
            "loaded_at",
            "mark",
            datediff("mark", "date").alias("days_behind")
        )
    )


def find_missing_weeks(
    sales: DataFrame, calendar: Calendar = COMPANY_CALENDAR
) -> DataFrame:
    """Return the missing weeks between each series' first and last row, with the length of each gap.

    The collected array holds each calendar week at most once, regardless of the series' row count.
    """
    weeks = col("weeks")
    next_weeks = F.slice(weeks, 2, size(weeks))
    week_pairs = zip_with(
        weeks,
        next_weeks,
        lambda start, end: struct(start.alias("after"), end.alias("before")),
    )
    return (
        sales.where(all_not_null(*SERIES_KEY) & calendar.covers("date"))
        .groupBy(*SERIES_KEY)
        .agg(sort_array(collect_set(week_number("date"))).alias("weeks"))
        .select(*SERIES_KEY, inline(week_pairs))
        .withColumn("gap_weeks", col("before") - col("after") - 1)
        .where("gap_weeks > 0")
        .withColumn("week", explode(sequence(col("after") + 1, col("before") - 1)))
        .select(*SERIES_KEY, week_start("week").alias("week_start"), "gap_weeks")
    )


def find_outlier_weeks(sales: DataFrame, mad_threshold: int = 6) -> DataFrame:
    """Return rows more than `mad_threshold` median absolute deviations (MAD) from their series' median."""
    deviations = with_median_deviation(
        sales.select(*SALES_KEY, "weekly_sales"), SERIES_KEY, "weekly_sales"
    )
    return deviations.where(
        (col("mad") > 0) & (col("deviation") > mad_threshold * col("mad"))
    ).select(*SALES_KEY, "weekly_sales", col("median").alias("median_sales"), "mad")
