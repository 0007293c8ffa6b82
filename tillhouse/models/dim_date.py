"""The date dimension: one row per calendar day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    dayofyear,
    month,
    quarter,
    weekofyear,
    year,
)

from tillhouse.functions.dates import (
    COMPANY_CALENDAR,
    Calendar,
    date_literal,
    is_weekend,
)
from tillhouse.run import Run


def build_date_spine(
    spark: SparkSession, calendar: Calendar = COMPANY_CALENDAR
) -> DataFrame:
    """Build a date spine with one `date_day` row per day of the calendar."""
    day_offsets_df = spark.range(
        (calendar.last_day - calendar.start).days + 1, numPartitions=1
    )
    return day_offsets_df.select(
        date_add(date_literal(calendar.start), col("id").cast("int")).alias("date_day")
    )


def dim_date(
    spark: SparkSession, run: Run, calendar: Calendar = COMPANY_CALENDAR
) -> DataFrame:
    """Build the date dimension with its reporting attributes. Weeks are ISO weeks, and Sunday is `day_of_week` 0."""
    day = col("date_day")
    weekend = is_weekend("date_day")
    attributes = {
        "date_key": day,
        "full_date": day,
        "year": year(day),
        "quarter": quarter(day),
        "month": month(day),
        "week_of_year": weekofyear(day),
        "day_of_week": dayofweek(day) - 1,
        "day_of_year": dayofyear(day),
        "day_of_month": dayofmonth(day),
        "year_name": date_format(day, "yyyy"),
        "year_month": date_format(day, "yyyy-MM"),
        "month_name_short": date_format(day, "MMM"),
        "month_name_long": date_format(day, "MMMM"),
        "day_name_short": date_format(day, "EEE"),
        "day_name_long": date_format(day, "EEEE"),
        "fiscal_year": calendar.fiscal_year("date_day"),
        "fiscal_month": calendar.fiscal_month("date_day"),
        "quarter_name": date_format(day, "QQQ"),
        "year_quarter": date_format(day, "yyyy-QQQ"),
        "is_weekend": weekend,
        "is_weekday": ~weekend,
        "is_month_start": dayofmonth(day) == 1,
        "is_month_end": dayofmonth(day + 1) == 1,
        "is_year_start": dayofyear(day) == 1,
        "is_year_end": dayofyear(day + 1) == 1,
        "created_at": run.timestamp,
    }
    return build_date_spine(spark, calendar).withColumns(attributes).drop("date_day")
