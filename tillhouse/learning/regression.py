"""Least-squares models of weekly sales. A sales row counts once per metrics row matching its store and date."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log, try_divide, var_pop, zeroifnull

from tillhouse.functions.keys import all_not_null
from tillhouse.learning.normal_equations import solve_normal_equations
from tillhouse.models.dim_store import with_store_attributes
from tillhouse.operators.moments import compute_paired_moments
from tillhouse.operators.skew import salted_join
from tillhouse.session import cached, create_summary_df
from tillhouse.sources.feeds import MARKDOWNS, SERIES_KEY, STORE_WEEK_KEY

TERMS = (
    "store_size",
    "temperature",
    "fuel_price",
    "cpi",
    "unemployment",
    "markdown_total",
    "isholiday",
)
FIT_SCHEMA = "term string, coefficient double, n_rows bigint, r_squared double"


def cpi_elasticity(sales: DataFrame, metrics: DataFrame) -> DataFrame:
    """Estimate the slope of log sales on log CPI for each department, with store fixed effects.

    The slope is null if CPI is constant within each of the department's stores.
    """
    log_sales = sales.where("dept IS NOT NULL AND weekly_sales > 0").withColumn(
        "log_sales", log("weekly_sales")
    )
    log_cpi = metrics.where("cpi > 0").withColumn("log_cpi", log("cpi"))
    return (
        compute_paired_moments(
            log_sales, log_cpi, STORE_WEEK_KEY, SERIES_KEY, "log_sales", ["log_cpi"]
        )
        .groupBy("dept")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("stores"),
            try_divide(F.sum("log_cpi.xy"), F.sum("log_cpi.xx")).alias("elasticity"),
        )
    )


def linear_sales_model(
    sales: DataFrame, store_master: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Fit a pooled ordinary least-squares model of weekly sales on an intercept and `TERMS`, in original units.

    All departments in a store-week share the same predictors, so they are aggregated into one weighted mean. If the
    design is rank-deficient, one of the optimal solutions is returned.
    """
    amount = col("weekly_sales").cast("double")
    store_weeks = (
        sales.where(all_not_null("weekly_sales", "isholiday"))
        .groupBy(*STORE_WEEK_KEY, "isholiday")
        .agg(
            count("*").alias("weight"),
            avg(amount).alias("target"),
            var_pop(amount).alias("spread"),
        )
    )
    features = metrics.drop("isholiday").withColumn(
        "markdown_total", sum(map(zeroifnull, MARKDOWNS))
    )
    joined = with_store_attributes(
        salted_join(features, store_weeks, STORE_WEEK_KEY, "inner"), store_master
    )
    term_cols = (col(term).cast("double") for term in TERMS)
    with cached(
        joined.where(all_not_null(*TERMS)).select(
            *term_cols, "target", "weight", "spread"
        )
    ) as design:
        n_rows, coefficients, r_squared = _fit_ols(design, TERMS)
    records = [
        {
            "term": term,
            "coefficient": coefficient,
            "n_rows": n_rows,
            "r_squared": r_squared,
        }
        for term, coefficient in zip(("intercept", *TERMS), coefficients)
    ]
    return create_summary_df(sales.sparkSession, records, FIT_SCHEMA)


def _fit_ols(
    design: DataFrame, terms: Sequence[str]
) -> tuple[int, list[float], float | None]:
    """Return the row count, coefficients and R-squared, using one pass for the means and one for the scatter matrix."""
    columns = [*terms, "target"]
    # Use a constant column's value as its mean, so that centring yields exactly 0.
    mean_exprs = (
        f"if(min({name}) = max({name}), min({name}), sum(weight * {name}) / sum(weight))"
        for name in columns
    )
    n_rows, within_group_ss, *means = design.selectExpr(
        "sum(weight)", "sum(weight * spread)", *mean_exprs
    ).first()
    if not n_rows:
        return 0, [0.0] * len(columns), None
    centred = [f"({name} - {mean!r}D)" for name, mean in zip(columns, means)]
    cross_products = (
        f"sum(weight * {left} * {right})"
        for left, right in combinations_with_replacement(centred, 2)
    )
    upper = np.zeros((len(columns), len(columns)))
    upper[np.triu_indices(len(columns))] = design.selectExpr(*cross_products).first()
    fit = solve_normal_equations(upper + np.triu(upper, 1).T)
    total_ss = upper[-1, -1] + within_group_ss
    r_squared = (
        float(1 - (fit.residual + within_group_ss) / total_ss) if total_ss > 0 else None
    )
    return (
        n_rows,
        [float(means[-1] - fit.slopes @ means[:-1]), *fit.slopes.tolist()],
        r_squared,
    )
