"""Running aggregates over groups that are too large for one window partition.

Each group is range-partitioned into slices. The window is evaluated within each slice, then combined with partial
aggregates from the other slices. The result is equivalent to a single window over the whole group.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, expr, greatest, least
from pyspark.sql.types import NumericType

from tillhouse.session import materialize, parallelism

SLICE_COLUMN = "_slice"


class RunningAggregate(NamedTuple):
    """An aggregate over each row's preceding or following rows, with a function to combine partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = asc

    def over(self, partition_columns: Sequence[str], order: Sequence[str]) -> Column:
        """Return the aggregate as a window expression that excludes the current row."""
        window = Window.partitionBy(*partition_columns).orderBy(
            *map(self.direction, order)
        )
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def max_before(value: Column | str) -> RunningAggregate:
    """Return the running maximum over preceding rows, which is null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Return the running minimum over following rows, which is null if there are none."""
    return RunningAggregate(value, F.min, least, desc)


def sum_before(value: Column | str) -> RunningAggregate:
    """Return the running sum over preceding rows, which is null if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def sum_after(value: Column | str) -> RunningAggregate:
    """Return the running sum over following rows, which is null if there are none."""
    return sum_before(value)._replace(direction=desc)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by `keys` and sorted ascending by `order`. Keys must not be null.

    If `df` has `SLICE_COLUMN`, the window is also partitioned by it. Its values must be non-decreasing in `order`.
    """
    if SLICE_COLUMN not in df.columns:
        return df.withColumns(
            {name: spec.over(keys, order) for name, spec in columns.items()}
        )

    partition_columns = [*keys, SLICE_COLUMN]
    partial_aggregates = {f"_carried_{name}": spec for name, spec in columns.items()}
    partials_df = (
        df.groupBy(*partition_columns)
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in partial_aggregates.items()
            )
        )
        .withColumns(
            {
                name: spec._replace(value=name).over(keys, [SLICE_COLUMN])
                for name, spec in partial_aggregates.items()
            }
        )
    )
    combined_exprs = {
        name: spec.combine(spec.over(partition_columns, order), col(f"_carried_{name}"))
        for name, spec in columns.items()
    }
    return (
        df.join(partials_df, partition_columns)
        .withColumns(combined_exprs)
        .drop(*partial_aggregates)
    )


def with_quantile_slices(df: DataFrame, column: str) -> DataFrame:
    """Add `SLICE_COLUMN`, bucketing a non-null numeric or time column into ranges with roughly equal row counts.

    There is one slice per shuffle partition. Equal values fall in the same slice, so deduplicate or aggregate first.
    """
    if isinstance(df.schema[column].dataType, NumericType):
        numeric_value = col(column)
    else:
        numeric_value = expr(
            f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', `{column}`)"
        )
    df = materialize(df).withColumn("_position", numeric_value.cast("double"))
    num_slices = parallelism(df.sparkSession)
    quantiles = df.approxQuantile(
        "_position", [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    return (
        Bucketizer(splits=splits, inputCol="_position", outputCol=SLICE_COLUMN)
        .transform(df)
        .drop("_position")
    )
