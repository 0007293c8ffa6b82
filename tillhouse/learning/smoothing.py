"""Holt's exponential smoothing of each store-department's sales, implemented as a fold over the series."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    element_at,
    lit,
    size,
    sort_array,
    struct,
)

from tillhouse.functions.keys import all_not_null
from tillhouse.functions.numbers import clamp
from tillhouse.operators.skew import aggregate_within_keys
from tillhouse.sources.feeds import SALES_KEY, SERIES_KEY


class HoltParams(NamedTuple):
    """Smoothing parameters for the level (alpha) and trend (beta) in Holt's method."""

    level_weight: float = 0.3
    trend_weight: float = 0.1

    def final_state(
        self, values: Column, start: Column, max_error: float | None = None
    ) -> Column:
        """Smooth an array of values and return the final `level` and `trend`, initialised to `start` and 0.

        If `max_error` is set, each one-step forecast error is clamped to that magnitude.
        """

        def update_state(state: Column, value: Column) -> Column:
            predicted = state["level"] + state["trend"]
            error = value - predicted
            correction = self.level_weight * (
                clamp(error, -max_error, max_error) if max_error else error
            )
            return _state(
                predicted + correction, state["trend"] + self.trend_weight * correction
            )

        return aggregate(values, _state(start, lit(0.0)), update_state)


def daily_values(sales: DataFrame) -> DataFrame:
    """Return the mean sales per store, department and date as `value`."""
    valid_sales = sales.where(all_not_null(*SALES_KEY, "weekly_sales"))
    return valid_sales.groupBy(*SALES_KEY).agg(
        avg(col("weekly_sales").cast("double")).alias("value")
    )


def collect_series_points(sales: DataFrame) -> DataFrame:
    """Collect each store-department's `daily_values` into a `points` array sorted by date.

    Rows with duplicate keys are averaged first, so a series has at most one point per calendar day.
    """
    points = sort_array(collect_list(struct("date", "value")))
    return aggregate_within_keys(
        sales,
        SERIES_KEY,
        lambda df: daily_values(df).groupBy(*SERIES_KEY).agg(points.alias("points")),
    )


def smoothed_trends(sales: DataFrame, params: HoltParams = HoltParams()) -> DataFrame:
    """Return the latest level and trend of each series, treating each date as one step regardless of gaps."""
    values = col("points.value")
    series = collect_series_points(sales).select(
        *SERIES_KEY,
        size("points").cast("bigint").alias("n_dates"),
        element_at("points.date", -1).alias("last_date"),
        params.final_state(values, start=values[0]).alias("state"),
    )
    return series.select(*SERIES_KEY, "n_dates", "last_date", "state.*")


def _state(level: Column, trend: Column) -> Column:
    return struct(level.alias("level"), trend.alias("trend"))
