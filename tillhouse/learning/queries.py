"""Predefined modelling queries over the raw tables in `data_dir`."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import last_week_end
from tillhouse.learning.forecast import backtest, forecast_sales
from tillhouse.learning.regression import cpi_elasticity, linear_sales_model
from tillhouse.learning.sales_index import like_for_like
from tillhouse.learning.segments import segment_stores
from tillhouse.learning.smoothing import smoothed_trends
from tillhouse.learning.uplift import markdown_uplift
from tillhouse.sources.feeds import (
    DEPARTMENT,
    PROMO_DEPARTMENT,
    STORE_MASTER,
    STORE_METRICS,
)
from tillhouse.sources.raw import read_raw

END_OF_SEPTEMBER_2022 = date(2022, 9, 30)
END_OF_2022 = date(2022, 12, 31)


def like_for_like_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly sales index that is independent of which stores and departments reported."""
    return like_for_like(*read_raw(spark, data_dir, DEPARTMENT))


def sales_trend_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed level and trend of each store-department as of its latest date."""
    return smoothed_trends(*read_raw(spark, data_dir, DEPARTMENT))


def weekly_sales_forecast(
    spark: SparkSession, data_dir: str, *, as_of: date = END_OF_SEPTEMBER_2022
) -> DataFrame:
    """Forecast each active store-department for the 13 weeks after the last week completed by `as_of`."""
    return forecast_sales(*read_raw(spark, data_dir, DEPARTMENT), last_week_end(as_of))


def forecast_backtest(
    spark: SparkSession, data_dir: str, *, as_of: date = END_OF_2022
) -> DataFrame:
    """Measure forecast error against actual sales for the last 13 weeks completed by `as_of`."""
    return backtest(
        *read_raw(spark, data_dir, DEPARTMENT),
        last_week_end(as_of) - timedelta(weeks=13)
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's within-store sales elasticity with respect to the consumer price index."""
    return cpi_elasticity(*read_raw(spark, data_dir, DEPARTMENT, STORE_METRICS))


def sales_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a linear model of sales on store size, weather, economy, promotions and holidays."""
    return linear_sales_model(
        *read_raw(spark, data_dir, DEPARTMENT, STORE_MASTER, STORE_METRICS)
    )


def markdown_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales uplift per department and markdown type, controlling for seasonality, holidays and economy."""
    return markdown_uplift(
        *read_raw(spark, data_dir, DEPARTMENT, STORE_MASTER, STORE_METRICS)
    )


def promo_markdown_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate markdown uplift for the few large promotion departments, which determine the markdown budget."""
    return markdown_uplift(
        *read_raw(spark, data_dir, PROMO_DEPARTMENT, STORE_MASTER, STORE_METRICS)
    )


def store_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into three segments by size, average sales and holiday sales ratio."""
    return segment_stores(*read_raw(spark, data_dir, DEPARTMENT, STORE_MASTER))
