"""Compute second moments over a many-to-many join without materializing the joined pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sqrt, struct, try_divide, when

from tillhouse.functions.numbers import clamp
from tillhouse.operators.skew import salted_join


def compute_paired_moments(
    outcomes_df: DataFrame,
    factors_df: DataFrame,
    join_keys: Sequence[str],
    group_keys: Sequence[str],
    y_column: str,
    x_columns: Sequence[str],
) -> DataFrame:
    """Compute centred sums of squares and cross-products of `y_column` with each of `x_columns` over a join.

    Returns one row per `group_keys` group, with the joined pair count `n_rows` and, for each x, a struct of `xx`,
    `yy` and `xy` over pairs where x is not null. A constant variable gives exactly 0. `y_column` must be non-null.

    Factors are pre-aggregated to a count, mean and variance per join key, so the join does not fan out.
    Outcomes with the same match counts have equal weight and form a stratum, which is summarised with Spark's
    numerically stable aggregates. The few strata in each group are then pooled.
    """
    factor_stats_df = (
        factors_df.withColumns({x: col(x).cast("double") for x in x_columns})
        .groupBy(*join_keys)
        .agg(
            count("*").alias("_copies"),
            *(agg_expr for x in x_columns for agg_expr in _build_key_aggregates(x)),
        )
    )
    strata_df = (
        salted_join(
            outcomes_df.withColumn("_y", col(y_column).cast("double")),
            factor_stats_df,
            join_keys,
            "inner",
        )
        .groupBy(*group_keys, "_copies", *(f"{x}_n" for x in x_columns))
        .agg(
            *_alias_expressions(
                _rows="count(*)",
                _y_mean="avg(_y)",
                _y_var="var_pop(_y)",
                _y_min="min(_y)",
                _y_max="max(_y)",
            ),
            *(agg_expr for x in x_columns for agg_expr in _build_stratum_aggregates(x)),
        )
    )
    deviations = {
        f"{x}_d{variable}": _deviation_from_group_mean(
            mean_column, col("_rows") * col(f"{x}_n").cast("double"), group_keys
        )
        for x in x_columns
        for variable, mean_column in (("x", f"{x}_mean"), ("y", "_y_mean"))
    }
    pair_count = F.sum(col("_rows") * col("_copies"))
    return (
        strata_df.withColumns(deviations)
        .groupBy(*group_keys)
        .agg(pair_count.alias("n_rows"), *map(_pool_moments, x_columns))
    )


def correlation(moments_column: str) -> Column:
    """Return the Pearson correlation from a `compute_paired_moments` struct, or null if either variable is constant."""
    moments = col(moments_column)
    denominator = sqrt(moments["xx"] * moments["yy"])
    return when(denominator > 0, clamp(moments["xy"] / denominator, -1.0, 1.0))


def _alias_expressions(**expressions: str) -> list[Column]:
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def _build_key_aggregates(x: str) -> list[Column]:
    agg_functions = {
        "n": "count",
        "mean": "avg",
        "var": "var_pop",
        "min": "min",
        "max": "max",
    }
    return [
        expr(f"{function}({x}) AS {x}_{suffix}")
        for suffix, function in agg_functions.items()
    ]


def _build_stratum_aggregates(x: str) -> list[Column]:
    return [
        expr(f"avg({x}_mean) AS {x}_mean"),
        expr(f"var_pop({x}_mean) + avg({x}_var) AS {x}_var"),
        expr(f"covar_pop({x}_mean, _y) AS {x}_cov"),
        expr(f"min({x}_min) AS {x}_min"),
        expr(f"max({x}_max) AS {x}_max"),
    ]


def _deviation_from_group_mean(
    mean_column: str, weight: Column, group_keys: Sequence[str]
) -> Column:
    group_window = Window.partitionBy(*group_keys)
    return col(mean_column) - try_divide(
        F.sum(weight * col(mean_column)).over(group_window),
        F.sum(weight).over(group_window),
    )


def _pool_moments(x: str) -> Column:
    weight = f"double(_rows) * {x}_n"
    x_varies = f"min({x}_min) < max({x}_max)"
    y_varies = (
        f"min(_y_min) FILTER (WHERE {x}_n > 0) < max(_y_max) FILTER (WHERE {x}_n > 0)"
    )
    moments = _alias_expressions(
        xx=f"if({x_varies}, sum({weight} * ({x}_var + {x}_dx * {x}_dx)), 0)",
        yy=f"if({y_varies}, sum({weight} * (_y_var + {x}_dy * {x}_dy)), 0)",
        xy=f"if({x_varies} AND {y_varies}, sum({weight} * ({x}_cov + {x}_dx * {x}_dy)), 0)",
    )
    return struct(*moments).alias(x)
