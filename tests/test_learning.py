"""Tests for fitted models against full-dataset NumPy fits, holdout weeks and known synthetic effects."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from tests.building import build_raw_df
from tests.comparison import assert_rows, connect_duckdb, sample_data_dir
from tillhouse.learning import queries
from tillhouse.learning.forecast import forecast_sales
from tillhouse.learning.regression import TERMS, cpi_elasticity, linear_sales_model
from tillhouse.learning.sales_index import like_for_like
from tillhouse.learning.segments import FEATURES, segment_stores
from tillhouse.learning.uplift import markdown_uplift
from tillhouse.sources.feeds import DEPARTMENT, MARKDOWNS, STORE_MASTER, STORE_METRICS
from tillhouse.sources.raw import read_raw
from tillhouse.sql_files import read_sql

TRAINING_END_DATE = date(2022, 9, 30)
FRIDAYS = [TRAINING_END_DATE - timedelta(weeks=weeks) for weeks in reversed(range(150))]
HORIZON = [TRAINING_END_DATE + timedelta(weeks=weeks) for weeks in range(1, 14)]


def make_sale(store, dept, day, amount, holiday=False):
    return {
        "store": store,
        "dept": dept,
        "date": day,
        "weekly_sales": amount,
        "isholiday": holiday,
    }


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_data):
    return odd_data if request.param == "odd" else sample_data_dir("sf0.01")


def test_linear_model_matches_numpy_least_squares(spark, data_dir):
    samples = np.array(
        connect_duckdb(data_dir).sql(read_sql("learning/regression_rows")).fetchall(),
        float,
    )
    design = np.column_stack((np.ones(len(samples)), samples[:, :-1]))
    target = samples[:, -1]
    expected = design @ np.linalg.lstsq(design, target)[0]
    fit = {row.term: row for row in queries.sales_regression(spark, data_dir).collect()}
    assert design @ [
        fit[term].coefficient for term in ("intercept", *TERMS)
    ] == pytest.approx(expected, rel=1e-7)
    assert {row.n_rows for row in fit.values()} == {len(samples)}
    assert fit["cpi"].r_squared == pytest.approx(
        1 - np.var(target - expected) / np.var(target)
    )


def test_linear_model_handles_empty_input(spark):
    fit_df = linear_sales_model(
        *(
            build_raw_df(spark, feed, [])
            for feed in (DEPARTMENT, STORE_MASTER, STORE_METRICS)
        )
    )
    assert_rows(fit_df, [(term, 0.0, 0, None) for term in ("intercept", *TERMS)])


def test_elasticity_controls_for_store_fixed_effects_and_requires_cpi_variation(spark):
    cpi_by_store = {1: [100, 200, 400], 2: [50, 50, 100], 3: [210.1] * 3}
    weeks = [
        (store, day, cpi)
        for store, values in cpi_by_store.items()
        for day, cpi in zip(FRIDAYS, values)
    ]
    metrics_df = build_raw_df(
        spark,
        STORE_METRICS,
        [{"store": store, "date": day, "cpi": cpi} for store, day, cpi in weeks],
    )
    sales = [
        make_sale(store, store // 3, day, 10**store * 1.6e6 / cpi**2)
        for store, day, cpi in weeks
    ]
    assert_rows(
        cpi_elasticity(build_raw_df(spark, DEPARTMENT, sales), metrics_df),
        [(0, 6, 2, -2.0), (1, 3, 1, None)],
    )


def test_like_for_like_index_is_unchanged_when_a_large_store_opens(spark):
    sales = [make_sale(1, 1, day, 10) for day in FRIDAYS[:6]] + [
        make_sale(2, 1, day, 5000) for day in FRIDAYS[3:6]
    ]
    index_df = like_for_like(build_raw_df(spark, DEPARTMENT, sales))
    assert [row.sales_index for row in index_df.collect()] == pytest.approx([100] * 6)


def test_every_active_series_gets_a_finite_forecast_for_every_week(spark, data_dir):
    query = """
        SELECT DISTINCT store, dept FROM raw_department
        WHERE COLUMNS(['store', 'dept', 'weekly_sales']) IS NOT NULL AND strftime(date, '%Y-%m') = '2022-09'
    """
    forecasts_df = queries.weekly_sales_forecast(spark, data_dir)
    expected = [
        (*series, day, True)
        for series in connect_duckdb(data_dir).sql(query).fetchall()
        for day in HORIZON
    ]
    assert_rows(
        forecasts_df.withColumn("forecast", F.abs("forecast") < float("inf")), expected
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_halves_mean_baseline_error_and_backtest_matches_sql(spark, scale):
    connection = connect_duckdb(sample_data_dir(scale))
    connection.register(
        "forecasts",
        queries.weekly_sales_forecast(spark, sample_data_dir(scale)).toArrow(),
    )
    weekly_errors = connection.sql(read_sql("learning/forecast_errors")).fetchall()
    assert_rows(queries.forecast_backtest(spark, sample_data_dir(scale)), weekly_errors)
    series_counts, forecast_errors, baseline_errors = np.array(
        [row[1:4] for row in weekly_errors]
    ).T
    assert series_counts @ forecast_errors <= 0.5 * series_counts @ baseline_errors


def test_forecast_ignores_future_rows_and_row_order(spark):
    [sales_df] = read_raw(spark, sample_data_dir("sf0.001"), DEPARTMENT)
    shuffled_train_df = sales_df.where(col("date") <= TRAINING_END_DATE).repartition(5)
    actual, expected = (
        set(forecast_sales(df, TRAINING_END_DATE).collect())
        for df in (sales_df, shuffled_train_df)
    )
    assert actual == expected


def test_forecast_captures_holiday_peak_and_is_robust_to_outlier(spark):
    def is_peak(day):
        return day.month == 11 and day.day > 23

    sales = [
        make_sale(store, 1, day, 200 if is_peak(day) else 100)
        for store in range(8)
        for day in FRIDAYS
    ]
    sales[-1]["weekly_sales"] = 1000
    new_store_sale = make_sale(9, 2, TRAINING_END_DATE, 100)
    for row in forecast_sales(
        build_raw_df(spark, DEPARTMENT, [*sales, new_store_sale]), TRAINING_END_DATE
    ).collect():
        assert row.forecast == pytest.approx(200 if is_peak(row.date) else 100, rel=0.1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clusters_are_compact_and_converged(spark, scale):
    stores = queries.store_clusters(spark, sample_data_dir(scale)).toPandas()
    points = (stores[FEATURES] - stores[FEATURES].mean()) / stores[FEATURES].std(ddof=0)
    centroids = points.groupby(stores["cluster_no"]).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2]
    assert (sq_distances.argmin(axis=1) == stores["cluster_no"]).mean() >= 0.98
    assert (
        sq_distances[stores.index, stores["cluster_no"]].sum()
        <= 0.65 * (points.to_numpy() ** 2).sum()
    )


def test_clusters_contain_stores_with_complete_features(spark, data_dir):
    profiles = (
        connect_duckdb(data_dir).sql(read_sql("learning/store_profiles")).fetchall()
    )
    assert_rows(queries.store_clusters(spark, data_dir).drop("cluster_no"), profiles)


@pytest.mark.parametrize("sizes", [[], [5], [5, 5, 5], [1, 2, 3], [5] * 40 + [6, 900]])
def test_few_distinct_profiles_get_one_cluster_each(spark, sizes):
    sales_df = build_raw_df(
        spark,
        DEPARTMENT,
        [make_sale(store, 1, None, 0.1, holiday=True) for store in range(len(sizes))],
    )
    stores_df = build_raw_df(
        spark,
        STORE_MASTER,
        [{"store": store, "size": size} for store, size in enumerate(sizes)],
    )
    labels = [row.cluster_no for row in segment_stores(sales_df, stores_df).collect()]
    assert (len(labels), len(set(labels))) == (len(sizes), len(set(sizes)))


def test_uplift_recovers_known_effects_controlling_for_season_holidays_and_store_size(
    spark, any_key_size
):
    # Markdown 1 has a step effect, markdown 2 has diminishing returns and markdown 3 is linear in the amount.
    effects = (
        lambda x: 0.08 * (x > 0),
        lambda x: 0.05 * np.sqrt(x / 1000),
        lambda x: 0.02 * x / 1000,
        lambda x: 0,
    )
    rng, sales, metrics, true_extra_sales = (
        np.random.default_rng(8),
        [],
        [],
        np.zeros(4),
    )
    for store in range(1, 13):
        for day in FRIDAYS:
            holiday = day.month == 11 and day.day > 23
            season = np.sin(2 * np.pi * day.toordinal() / 365.25)
            # Confounders: markdowns are deeper in large stores, and deeper and more frequent in summer and on holidays.
            is_active = rng.random(4) < 0.4 + 0.2 * season + 0.5 * holiday
            amounts = is_active * (
                rng.uniform(0, 4000, 4)
                + 100 * store
                + 500 * (1 + season)
                + 3000 * holiday
            )
            log_uplifts = np.array(
                [effect(amount) for effect, amount in zip(effects, amounts)]
            )
            weekly_sales = (
                1000
                * store
                * np.exp(
                    0.3 * season
                    + 0.5 * holiday
                    + log_uplifts.sum()
                    + rng.normal(0, 0.01)
                )
            )
            true_extra_sales -= weekly_sales * np.expm1(-log_uplifts)
            sales.append(make_sale(store, 1, day, weekly_sales, holiday))
            metrics.append(
                {"store": store, "date": day, **dict(zip(MARKDOWNS, [*amounts, 0.1]))}
            )
    sales += [
        make_sale(1, 2, FRIDAYS[0], 5),
        make_sale(1, 3, HORIZON[0], 5),
        make_sale(1, 1, None, 5),
        make_sale(99, 1, FRIDAYS[0], 0),
    ]
    input_dfs = (
        build_raw_df(spark, *table)
        for table in ((DEPARTMENT, sales), (STORE_MASTER, []), (STORE_METRICS, metrics))
    )
    estimates = {
        (row.dept, row.markdown_no): row
        for row in markdown_uplift(*input_dfs).collect()
    }
    assert estimates[1, 1].uplift_pct == pytest.approx(100 * np.expm1(0.08), abs=0.3)
    assert [estimates[1, number].extra_sales for number in (1, 2, 3)] == pytest.approx(
        true_extra_sales[:3], rel=0.05
    )
    assert abs(estimates[1, 4].uplift_pct) < 3 * estimates[1, 4].std_error_pct < 0.2
    assert [
        key for key, row in sorted(estimates.items()) if row.uplift_pct is not None
    ] == [(1, n) for n in (1, 2, 3, 4)]
    assert len(estimates) == 10


def test_uplift_has_five_rows_per_department(spark, data_dir):
    grouped_df = (
        queries.markdown_uplift_model(spark, data_dir)
        .groupBy("dept")
        .agg(collect_list("markdown_no"))
    )
    assert {
        tuple(sorted(markdown_numbers)) for _, markdown_numbers in grouped_df.collect()
    } == {(1, 2, 3, 4, 5)}
