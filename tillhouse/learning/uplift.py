"""Estimate sales uplift per department and markdown type, controlling for the observed covariates.

For each department, log sales are regressed on controls for seasonality, holidays, trend and economic factors, plus
three terms per markdown: an indicator, the log amount and the amount. These capture a constant effect, diminishing
returns and a linear effect respectively. Store fixed effects ensure that only within-store variation is used. The
estimate is causal only if markdown timing is not driven by unobserved confounders.

Centring is vectorised over each Arrow batch of series. Each task emits one array of sufficient statistics per
department, and the model is solved from those alone. A series has at most one row per calendar day.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.learning.normal_equations import solve_normal_equations
from tillhouse.models.dim_store import with_store_attributes
from tillhouse.models.fact_sales import MEASURES
from tillhouse.operators.latest import get_latest_records
from tillhouse.operators.skew import salted_join
from tillhouse.sources.feeds import (
    ECONOMIC_FACTORS,
    MARKDOWNS,
    SALES_KEY,
    SERIES_KEY,
    STORE_WEEK_KEY,
)

DAYS_PER_YEAR = 365.25
SEASONAL_HARMONICS = (1, 2, 3, 4)
# Holidays in these months have a much larger effect than the others, so each month gets an interaction term.
PEAK_HOLIDAY_MONTHS = (11, 12)
# The Christmas peak is too sharp for the Fourier terms, so each of its weeks gets an indicator.
PEAK_WEEKS = (47, 48, 49, 50, 51, 52)
TERMS_PER_MARKDOWN = 3

STATS_SCHEMA = pa.schema({"dept": pa.int64(), "sums": pa.list_(pa.float64())})
ESTIMATES_SCHEMA = pa.schema(
    {"dept": pa.int64(), "markdown_no": pa.int32(), "n_rows": pa.int64()}
    | dict.fromkeys(("uplift_pct", "std_error_pct", "extra_sales"), pa.float64())
)
SERIES_PER_CHUNK = 256
ROWS_PER_BATCH = 500


def markdown_uplift(
    sales: DataFrame, store_master: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Estimate uplift for each of the five markdown types per department.

    Uses the latest record per key, keeping those with positive sales and matching metrics.

    `uplift_pct` is the sales increase in weeks when the markdown was active, at the observed amounts, and
    `std_error_pct` is its standard error. `extra_sales` is the incremental revenue. All three are null if the effect
    is not identifiable. A null or negative amount is treated as no markdown. For a markdown that is always active,
    only the effect of its amount can be estimated.
    """
    joined = salted_join(
        get_latest_records(sales, SALES_KEY).where("weekly_sales > 0"),
        get_latest_records(metrics, STORE_WEEK_KEY, MEASURES),
        STORE_WEEK_KEY,
        "inner",
        sampled=sales,
    )
    calendar_exprs = "unix_date(date)", "month(date)", "weekofyear(date)", "isholiday"
    amount_exprs = (f"greatest({markdown}, 0) / 1000" for markdown in MARKDOWNS)
    columns = "weekly_sales", *calendar_exprs, *amount_exprs, *ECONOMIC_FACTORS
    values_sql = ", ".join(
        f"nvl(double({column}), double('NaN'))" for column in columns
    )
    series = joined.groupBy(*SERIES_KEY).agg(
        expr(f"flatten(collect_list(array({values_sql}))) AS weeks")
    )
    return (
        with_store_attributes(series, store_master)
        .selectExpr("dept", "double(store_size) AS store_size", "weeks")
        .sortWithinPartitions("dept")
        .mapInArrow(_sum_per_department, from_arrow_schema(STATS_SCHEMA))
        .repartition("dept")
        .sortWithinPartitions("dept")
        .mapInArrow(_solve_per_department, from_arrow_schema(ESTIMATES_SCHEMA))
    )


def _sum_per_department(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(i, SERIES_PER_CHUNK)
        for batch in batches
        for i in range(0, len(batch), SERIES_PER_CHUNK)
    )
    return _to_record_batches(
        _merge_partial_sums(
            stats for chunk in chunks for stats in _compute_sufficient_stats(chunk)
        ),
        STATS_SCHEMA,
    )


def _solve_per_department(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partial_sums = (
        (dept.as_py(), sums.values.to_numpy())
        for batch in batches
        for dept, sums in zip(*batch.columns)
    )
    return _to_record_batches(
        (
            row
            for dept, sums in _merge_partial_sums(partial_sums)
            for row in _estimate_uplift(dept, sums)
        ),
        ESTIMATES_SCHEMA,
    )


def _compute_sufficient_stats(
    series: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each department's row and series counts, sales-weighted markdown sums and within-series scatter matrix."""
    n_columns = 5 + len(MARKDOWNS) + len(ECONOMIC_FACTORS)
    lengths = series["weeks"].value_lengths().to_numpy() // n_columns
    offsets = np.append(0, np.cumsum(lengths))
    observations = series["weeks"].flatten().to_numpy().reshape(-1, n_columns).T.copy()
    design = _build_design_matrix(
        observations, series["store_size"].to_numpy(zero_copy_only=False), offsets
    )

    def reduce_series(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(values, offsets[:-1], axis=1, dtype=float)

    # Missing controls are imputed with the series mean, and constant controls are centred to exactly 0.
    not_nan = ~np.isnan(design)
    means = reduce_series(np.add, np.where(not_nan, design, 0)) / np.maximum(
        reduce_series(np.add, not_nan), 1
    )
    has_variance = np.repeat(
        reduce_series(np.fmin, design) < reduce_series(np.fmax, design), lengths, axis=1
    )
    centred = np.where(
        not_nan & has_variance, design - np.repeat(means, lengths, axis=1), 0
    )

    for dept, first_index, n_series in zip(
        *np.unique(series["dept"], return_index=True, return_counts=True)
    ):
        rows = slice(offsets[first_index], offsets[first_index + n_series])
        exposure = (
            design[: len(MARKDOWNS) * TERMS_PER_MARKDOWN, rows] @ observations[0, rows]
        )
        scatter = centred[:, rows] @ centred[:, rows].T
        yield dept, np.concatenate(
            ([rows.stop - rows.start, n_series], exposure, scatter.ravel())
        )


def _build_design_matrix(
    observations: np.ndarray, store_sizes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Build a matrix with one row per term: markdown terms first, then controls, then log sales."""
    (sales, day, month, week, holiday), amounts, economic_factors = np.split(
        observations, [5, 5 + len(MARKDOWNS)]
    )
    years = day / DAYS_PER_YEAR
    phases = np.outer(SEASONAL_HARMONICS, 2 * np.pi * years)
    # The period before a series' first markdown gets its own intercept. Otherwise, any later level shift would be
    # attributed to the markdowns that are almost always active.
    first_markdown_day = np.minimum.reduceat(
        np.where(amounts.any(axis=0), day, np.inf), offsets[:-1]
    )
    return np.vstack(
        (
            *(
                term
                for amount in amounts
                for term in (amount > 0, np.log1p(amount), amount)
            ),
            economic_factors,
            holiday,
            holiday * np.equal.outer(PEAK_HOLIDAY_MONTHS, month),
            np.equal.outer(PEAK_WEEKS, week),
            np.sin(phases),
            np.cos(phases),
            years,
            years * np.repeat(store_sizes, np.diff(offsets)),
            day < np.repeat(first_markdown_day, np.diff(offsets)),
            np.log(sales),
        )
    )


def _estimate_uplift(dept: int, stats: np.ndarray) -> Iterator[tuple]:
    (n_rows, n_series), exposure, scatter = np.split(
        stats, [2, 2 + len(MARKDOWNS) * TERMS_PER_MARKDOWN]
    )
    fit = solve_normal_equations(scatter.reshape(-1, int(np.sqrt(len(scatter)))))
    residual_dof = n_rows - n_series - fit.rank
    for index, terms in enumerate(exposure.reshape(-1, TERMS_PER_MARKDOWN)):
        # Evaluate the effect at the sales-weighted mean of the markdown's terms over its active weeks.
        treated_sales = terms[0]
        contrast = np.zeros(len(fit.slopes))
        contrast[index * len(terms) :][: len(terms)] = terms / (treated_sales or 1)
        effect = fit.effect(contrast)
        estimates = (None, None, None)
        if effect and residual_dof > 0:
            log_uplift, variance = effect
            std_error = np.exp(log_uplift) * np.sqrt(
                variance * fit.residual / residual_dof
            )
            estimates = (
                100 * np.expm1(log_uplift),
                100 * std_error,
                -treated_sales * np.expm1(-log_uplift),
            )
        yield dept, index + 1, int(n_rows), *estimates


def _merge_partial_sums(
    partial_sums: Iterable[tuple[int, np.ndarray]],
) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (dept, sum(map(itemgetter(1), group)))
        for dept, group in groupby(partial_sums, itemgetter(0))
    )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch)), schema)


# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
