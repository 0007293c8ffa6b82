"""Numeric helpers for safe division and exact monetary sums."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

MONEY_TOTAL_TYPE = "decimal(28,2)"


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float | None = 0.0
) -> Column:
    """Return the quotient as a double, or `default` if the denominator is zero or null."""
    divisor = _to_double(denominator)
    return when(divisor != 0, _to_double(numerator) / divisor).otherwise(lit(default))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or 0 if `total` is zero or null."""
    return safe_divide(part, total) * 100


def growth_percentage(current: str, prior: str) -> Column:
    """Return the percentage change from `prior` to `current`, or 0 if `prior` is zero or null."""
    return percentage(col(current) - col(prior), prior)


def mean_from_total(total: Column | str, count: Column | str) -> Column:
    """Return the mean from an exact total, or null for zero rows. Decimal `avg` would round to six places."""
    return safe_divide(total, count, default=None)


def money_sum(amount: Column | str, window: WindowSpec | None = None) -> Column:
    """Return an exact sum over a group or window, cast to a fixed decimal type so re-aggregation does not widen it."""
    total = F.sum(amount)
    return (total if window is None else total.over(window)).cast(MONEY_TOTAL_TYPE)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a non-null value to the given range."""
    return greatest(least(value, lit(upper_bound)), lit(lower_bound))


def _to_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
