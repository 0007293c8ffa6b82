"""Exact medians per group. Even-sized groups use the lower middle value, which preserves the column's data type."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, row_number, when

from tillhouse.functions.keys import all_not_null
from tillhouse.operators.running import SLICE_COLUMN, with_quantile_slices
from tillhouse.operators.skew import transform_by_key_size, lookup_join
from tillhouse.session import materialize


def with_median_deviation(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add the group's `median`, each row's absolute `deviation` from it, and the median absolute deviation `mad`.

    Rows with a null key or value are dropped. Non-skewed groups need one shuffle; hot keys use quantile slices.
    """

    def with_mad(with_median: Callable[..., DataFrame], df: DataFrame) -> DataFrame:
        with_median_df = with_median(df, keys, value, "median")
        deviations_df = with_median_df.withColumn(
            "deviation", F.abs(col(value) - col("median"))
        )
        return with_median(deviations_df, keys, "deviation", "mad")

    non_null_df = rows.where(all_not_null(*keys, value))
    return transform_by_key_size(
        non_null_df,
        keys,
        partial(with_mad, _with_windowed_median),
        partial(with_mad, _with_sliced_median),
    )


def _with_windowed_median(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(value)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_lower_half = (
        row_number().over(ordered_window) <= (count("*").over(group_window) + 1) / 2
    )
    return rows.withColumn(name, when(in_lower_half, col(value))).withColumn(
        name, F.max(name).over(group_window)
    )


def _with_sliced_median(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the median by counting rows per quantile slice, then sorting only the slice that contains it."""
    value_counts_df = with_quantile_slices(
        rows.groupBy(*keys, value).agg(count("*").alias("_rows")), value
    )
    group_window = Window.partitionBy(*keys)
    row_count = F.sum("_in_slice")
    median_position = ceil(row_count.over(group_window) / 2) - (
        row_count.over(group_window.orderBy(SLICE_COLUMN)) - col("_in_slice")
    )
    median_slices_df = (
        value_counts_df.groupBy(*keys, SLICE_COLUMN)
        .agg(F.sum("_rows").alias("_in_slice"))
        .withColumn("_position", median_position)
        .where("_position BETWEEN 1 AND _in_slice")
    )
    medians_df = (
        lookup_join(
            value_counts_df,
            materialize(median_slices_df),
            [*keys, SLICE_COLUMN],
            "inner",
        )
        .withColumn("_reached", F.sum("_rows").over(group_window.orderBy(value)))
        .where("_reached >= _position")
        .groupBy(*keys)
        .agg(F.min(value).alias(name))
    )
    return lookup_join(rows, materialize(medians_df), keys)
