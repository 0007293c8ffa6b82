"""A like-for-like weekly sales index, unaffected by stores and departments that start or stop reporting."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, log, struct

from tillhouse.functions.dates import week_number, week_start
from tillhouse.functions.keys import all_not_null
from tillhouse.operators.skew import aggregate_within_keys
from tillhouse.session import materialize, create_summary_df
from tillhouse.sources.feeds import SALES_KEY, SERIES_KEY


def like_for_like(sales: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Decompose log sales into store-department and week fixed effects by alternating projections.

    The index is 100 * exp(week effect). Sales are shuffled once into one row per series; each iteration is then
    a single pass over those rows that returns one value per calendar week.
    """
    logs = sales.where(all_not_null(*SALES_KEY) & (col("weekly_sales") > 0)).select(
        *SERIES_KEY, week_number("date").alias("week"), log("weekly_sales").alias("y")
    )
    totals = sorted(_aggregate_log_sales(logs, "week").collect())
    weeks, row_counts, log_sums = (
        np.array([row[name] for row in totals]) for name in ("week", "n", "y")
    )
    series = materialize(aggregate_within_keys(logs, SERIES_KEY, _aggregate_series))
    week_effects = np.zeros(len(weeks))
    for _ in range(n_iterations if totals else 0):
        week_effects = (
            log_sums - _sum_series_effects_by_week(series, weeks, week_effects)
        ) / row_counts
    indexes = (100 * np.exp(week_effects)).tolist()
    records = [
        {"week": row.week, "n_rows": row.n, "sales_index": index}
        for row, index in zip(totals, indexes)
    ]
    index_df = create_summary_df(
        sales.sparkSession, records, "week int, n_rows bigint, sales_index double"
    )
    return index_df.select(
        week_start("week").alias("week_start"), "n_rows", "sales_index"
    )


def _aggregate_log_sales(logs: DataFrame, *group_cols: str) -> DataFrame:
    return logs.groupBy(*group_cols).agg(count("*").alias("n"), F.sum("y").alias("y"))


def _aggregate_series(logs: DataFrame) -> DataFrame:
    """Return each series' totals, with its row count per calendar week in `cells`."""
    week_counts = collect_list(struct("week", "n")).alias("cells")
    by_series = _aggregate_log_sales(logs, *SERIES_KEY, "week").groupBy(*SERIES_KEY)
    return by_series.agg(
        F.sum("n").alias("series_n"), F.sum("y").alias("series_y"), week_counts
    ).drop(*SERIES_KEY)


def _sum_series_effects_by_week(
    series: DataFrame, weeks: np.ndarray, week_effects: np.ndarray
) -> np.ndarray:
    """Estimate the series effects given the week effects, and sum them over each week's rows."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series_idx = batch["cells"].value_parent_indices().to_numpy()
            week, n = (field.to_numpy() for field in batch["cells"].flatten().flatten())
            week_idx = np.searchsorted(weeks, week)
            residual_sums = batch["series_y"].to_numpy() - np.bincount(
                series_idx, n * week_effects[week_idx]
            )
            effects = residual_sums / batch["series_n"].to_numpy()
            yield pa.record_batch(
                {
                    "week": weeks,
                    "part": np.bincount(week_idx, n * effects[series_idx], len(weeks)),
                }
            )

    sums = (
        series.mapInArrow(compute_partial_sums, "week bigint, part double")
        .groupBy("week")
        .sum("part")
        .collect()
    )
    return np.array([total for _, total in sorted(sums)])
