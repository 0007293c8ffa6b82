"""Tests that every built-in query with reference SQL returns the same results as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.resources import files

import pytest

from tests.comparison import assert_matches_sql, sample_data_dir
from tillhouse.sql_files import read_sql

PACKAGES = ("ingest", "learning", "models", "plans", "quality", "reports", "streaming")
SQL_VERIFIED_QUERIES = {
    f"{package}/{name}": query
    for package in PACKAGES
    for name, query in vars(import_module(f"tillhouse.{package}.queries")).items()
    if files(f"tillhouse.{package}").joinpath("sql", f"{name}.sql").is_file()
}
SKEW_AWARE_QUERIES = (
    "learning/like_for_like_index",
    "learning/sales_trend_smoothing",
    "models/order_items_at_list_price",
    "models/order_line_fact_build",
    "models/scd2_backfill_products",
    "plans/sales_fact_build",
    "quality/sales_outlier_weeks",
    "reports/comparable_week_growth",
    "reports/holiday_impact",
    "streaming/stream_customer_history",
)


@pytest.fixture(
    scope="module", params=["sample tables", "odd rows in another time zone"]
)
def comparisons(request, spark, odd_data):
    """Return a future per selected comparison. They run concurrently because one alone leaves most cores idle."""
    session, data_dir = spark.newSession(), sample_data_dir("sf0.001")
    if request.param != "sample tables":
        session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        data_dir = odd_data

    def compare_with_sql(name):
        assert_matches_sql(
            SQL_VERIFIED_QUERIES[name](session, data_dir), read_sql(name), data_dir
        )

    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare_with_sql, name) for name in sorted(query_names)
        }


@pytest.mark.parametrize("name", SQL_VERIFIED_QUERIES)
def test_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
@pytest.mark.parametrize("any_key_size", ["hot keys"], indirect=True)
def test_hot_key_code_path_matches_reference_sql(spark, any_key_size, odd_data, name):
    assert_matches_sql(
        SQL_VERIFIED_QUERIES[name](spark, odd_data), read_sql(name), odd_data
    )
