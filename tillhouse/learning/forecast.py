"""Weekly sales forecasts: each series' level and trend, multiplied by its department's seasonal factor.

Seasonality is modelled as one factor for each of 60 slots per year. A slot is a week of the month counted back from
month end, which aligns with the major retail holidays: the last week of November has the same slot every year, while
its week number changes. Holiday effects are therefore captured by the seasonality and need no holiday calendar.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    datediff,
    element_at,
    explode,
    floor,
    inline,
    last_day,
    lit,
    map_from_entries,
    month,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import date_literal
from tillhouse.functions.numbers import clamp, mean_from_total, safe_divide
from tillhouse.learning.smoothing import HoltParams, daily_values, collect_series_points
from tillhouse.operators.skew import salted_join, aggregate_within_keys
from tillhouse.session import materialize
from tillhouse.sources.feeds import SALES_KEY

SLOTS_PER_MONTH = 5
SLOTS = 12 * SLOTS_PER_MONTH

# Weight of the chain-wide prior in a department's seasonal factor, in weeks of observations.
PRIOR_WEEKS = 8
# Sales outside these multiples of the series median are usually data errors, so the ratio is clamped.
RATIO_BOUNDS = (0.2, 3.0)
# For the same reason, the one-step forecast error is capped at this fraction of the median.
MAX_DEVIATION = 0.5
FORECAST_SMOOTHING = HoltParams(level_weight=0.1, trend_weight=0.02)


def forecast_sales(
    sales: DataFrame, trained_until: date, horizon_weeks: int = 13
) -> DataFrame:
    """Return a weekly `forecast` after `trained_until` for each series with sales in that date's month.

    Rows after `trained_until` are ignored.
    """
    return _compute_predictions(sales, trained_until, horizon_weeks).drop("past_mean")


def backtest(
    sales: DataFrame, trained_until: date, horizon_weeks: int = 13
) -> DataFrame:
    """Compare each forecast week's mean absolute error with that of a per-series historical mean baseline."""
    actuals = aggregate_within_keys(
        sales.where(col("date") > date_literal(trained_until)), SALES_KEY, daily_values
    )
    return (
        _compute_predictions(sales, trained_until, horizon_weeks)
        .join(actuals, list(SALES_KEY))
        .groupBy("date")
        .agg(
            count("*").alias("series"),
            avg(F.abs(col("forecast") - col("value"))).alias("forecast_error"),
            avg(F.abs(col("past_mean") - col("value"))).alias("past_mean_error"),
        )
        .withColumn(
            "error_ratio",
            safe_divide("forecast_error", "past_mean_error", default=None),
        )
    )


def _compute_predictions(
    sales: DataFrame, trained_until: date, horizon_weeks: int
) -> DataFrame:
    values = col("points.value")
    last_date = element_at("points.date", -1)
    points = collect_series_points(
        sales.where(col("date") <= date_literal(trained_until))
    )
    series = materialize(points.withColumn("usual", _median_level(values)))
    active_series = series.where(
        last_date >= date_literal(trained_until.replace(day=1))
    )

    deseasonalised = transform(
        "points", lambda point: point["value"] / _seasonal_baseline(point["date"])
    )
    fitted = salted_join(
        active_series, _fit_department_seasonality(series), "dept"
    ).withColumns(
        {
            "last_date": last_date,
            "state": FORECAST_SMOOTHING.final_state(
                deseasonalised, lit(1.0), MAX_DEVIATION
            ),
            "past_mean": mean_from_total(
                aggregate(values, lit(0.0), lambda total, value: total + value),
                size(values),
            ),
        }
    )
    dates = array(
        *(
            date_literal(trained_until + timedelta(weeks=week + 1))
            for week in range(horizon_weeks)
        )
    )
    level = col("state.level") + col("state.trend") * datediff("date", "last_date") / 7
    forecast = F.round(level * _seasonal_baseline(col("date")), 2)
    return fitted.withColumn("date", explode(dates)).select(
        *SALES_KEY, forecast.alias("forecast"), "past_mean"
    )


def _seasonal_slot(date_col: Column) -> Column:
    weeks_to_month_end = floor(datediff(last_day(date_col), date_col) / 7)
    return ((month(date_col) - 1) * SLOTS_PER_MONTH + weeks_to_month_end).cast("int")


def _median_level(values: Column) -> Column:
    """Return the series median, or 1 if it is not positive."""
    median = sort_array(values)[floor(size(values) / 2)]
    return when(median > 0, median).otherwise(1.0)


def _seasonal_baseline(date_col: Column) -> Column:
    return col("usual") * col("season")[_seasonal_slot(date_col)]


def _fit_department_seasonality(series: DataFrame) -> DataFrame:
    """Estimate each department's seasonal factors as `season`.

    Sparse slots shrink towards the chain-wide factor, rescaled to the department's monthly level.
    """
    # Ratios are summed as integers so the result is independent of row order and forecasts are deterministic.
    ratio = clamp(col("value") / col("usual"), *RATIO_BOUNDS)
    slot_stats = materialize(
        series.select("dept", "usual", inline("points"))
        .groupBy("dept", _seasonal_slot(col("date")).alias("slot"))
        .agg(
            F.sum(floor(ratio * 1000 + 0.5)).alias("thousandths"),
            count("*").alias("weeks"),
        )
    )
    chain_factors = dict(
        slot_stats.groupBy("slot")
        .agg(F.sum("thousandths") / F.sum("weeks") / 1000)
        .collect()
    )

    stats_by_slot = map_from_entries(
        collect_list(struct("slot", struct("thousandths", "weeks")))
    )
    all_slots = posexplode(
        lit([chain_factors.get(slot, 1.0) for slot in range(SLOTS)])
    ).alias("slot", "chain")
    observed = col("seen")[col("slot")]
    ratio_sum = col("total")
    n_weeks = col("weeks")
    by_month = Window.partitionBy("dept", floor(col("slot") / SLOTS_PER_MONTH))
    prior = (
        col("chain")
        * (F.sum(ratio_sum).over(by_month) + 1)
        / (F.sum(n_weeks * col("chain")).over(by_month) + 1)
    )
    return (
        slot_stats.groupBy("dept")
        .agg(stats_by_slot.alias("seen"))
        .select("*", all_slots)
        .withColumns(
            {
                "total": zeroifnull(observed["thousandths"]) / 1000,
                "weeks": zeroifnull(observed["weeks"]),
            }
        )
        .withColumn(
            "factor", (ratio_sum + PRIOR_WEEKS * prior) / (n_weeks + PRIOR_WEEKS)
        )
        .groupBy("dept")
        .agg(
            sort_array(collect_list(struct("slot", "factor")))["factor"].alias("season")
        )
    )
