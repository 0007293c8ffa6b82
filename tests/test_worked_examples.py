"""Test every report and audit against hand-calculated results for a small retail dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from tests.building import append_rows, build_raw_table
from tests.comparison import assert_rows
from tillhouse.plans.queries import star_schema_sales
from tillhouse.quality import queries as audits
from tillhouse.reports import queries as reports
from tillhouse.sources import feeds

DEC19 = date(2019, 12, 27)
JAN21 = date(2021, 1, 8)
JAN22 = date(2022, 1, 7)
FEB22 = date(2022, 2, 4)
SATURDAY = date(2022, 1, 8)
MONDAY = date(2022, 1, 10)
FIRST = datetime(2021, 1, 9, 5)
SECOND = datetime(2022, 7, 1)
THIRD = datetime(2022, 12, 31, 4, 30)

TABLES = {
    (feeds.DEPARTMENT, "store dept date weekly_sales isholiday loaded_at"): [
        (9, 1, DEC19, 100, None, FIRST),
        (1, 1, JAN21, 100, False, FIRST),
        (1, 1, JAN22, 150, True, SECOND),
        (2, 1, JAN22, 300, True, SECOND),
        (2, 1, JAN22, 100, True, SECOND),
        (1, 2, JAN22, 200, True, THIRD),
        (1, 1, FEB22, 50, False, THIRD),
        (1, 2, FEB22, None, False, THIRD),
    ],
    (feeds.STORE_MASTER, "store type size loaded_at"): [
        (1, "B", 10, FIRST),
        (1, "A", 50_000, THIRD),
        (2, "B", 200, THIRD),
    ],
    (
        feeds.STORE_METRICS,
        "store date temperature fuel_price markdown1 cpi loaded_at",
    ): [
        (1, JAN21, -0.5, 2.499, None, 200, FIRST),
        (1, JAN22, 5, 2.5, 10, 210, SECOND),
        (1, JAN22, 5, 2.5, 10, 210, SECOND),
        (1, FEB22, 9.99, 2.6, 0, 190, THIRD),
    ],
    (
        feeds.ORDERS,
        "order_id customer_id store_id order_date total_amount discount_amount tax_amount updated_at",
    ): [
        ("o1", "c1", "s1", SATURDAY, 10, 1, 2, FIRST),
        ("o1", "c1", "s1", SATURDAY, 21, 1, 2, SECOND),
        ("o2", "C1", "s1", MONDAY, 7, None, None, FIRST),
        ("o3", None, "s1", MONDAY, None, None, 3, FIRST),
    ],
    (
        feeds.ORDER_ITEMS,
        "order_item_id order_id product_id quantity unit_price line_total",
    ): [
        ("i1", "o1", "p1", 2, 12.5, 20),
        ("i2", "o2", "p1", 0, 5, 5),
        ("i3", "o9", "p1", 1, 5, None),
    ],
    (
        feeds.PRODUCTS,
        "product_id category unit_price cost supplier_id is_active updated_at",
    ): [
        ("p1", "toys", 10, 9, "u1", True, SECOND),
        ("p1", "games", 12, 4, "u1", False, THIRD),
    ],
    (feeds.CUSTOMERS, "customer_id loaded_at"): [("c1", FIRST), ("c1", SECOND)],
    (feeds.STORES, "store_id"): [("s1",)],
    (feeds.SUPPLIERS, "supplier_id"): [],
}

EXPECTED = {
    reports.holiday_impact: [
        (True, 1100 / 6, 1100),
        (False, 75, 150),
        (None, 100, 100),
    ],
    reports.temperature_impact: [
        (1, -10, 1, 100.0, 800 / 9),
        (1, 0, 3, 350 / 3, 2800 / 27),
        (2, 0, 2, 200, 100),
    ],
    reports.fuel_price_impact: [
        ("A", 2.25, 1, 1, 100, 100),
        ("A", 2.5, 5, 1, 750, 150),
    ],
    reports.markdown_effectiveness: [
        (1, 1, 2, 2, 150, 75, 100),
        (2, 1, 2, 0, 200, None, 0),
        *((1, markdown_no, 0, 4, None, 112.5, None) for markdown_no in (2, 3, 4, 5)),
        *((2, markdown_no, 0, 2, None, 200, None) for markdown_no in (2, 3, 4, 5)),
    ],
    reports.sales_year_over_year: [
        (1, 2021, 100, None, 0),
        (1, 2022, 400, 100, 300),
        (2, 2022, 400, None, 0),
    ],
    reports.comparable_week_growth: [(JAN22, 1, 150, 100, 50)],
    reports.sales_trend_monthly: [
        (1, "2021-01", 100, 100, 2020, 100),
        (1, "2022-01", 350, 225, 2021, 350),
        (1, "2022-02", 50, 500 / 3, 2022, 50),
        (2, "2022-01", 400, 400, 2021, 400),
    ],
    reports.sales_seasonality: [
        (1, 1, 1, 4, 162.5, 1625 / 14),
        (1, 2, 1, 1, 50.0, 500 / 14),
        (2, 1, 1, 1, 200, 100),
    ],
    reports.fiscal_sales_rollup: [
        *(
            (3, 2020, 12, "A", 1, 1, 100),
            (2, 2020, 12, None, 1, 1, 100),
            (1, 2020, None, None, 1, 1, 100),
        ),
        *((3, 2021, 12, "A", 2, 1, 350), (3, 2021, 12, "B", 2, 1, 400)),
        *((2, 2021, 12, None, 4, 2, 750), (1, 2021, None, None, 4, 2, 750)),
        *(
            (3, 2022, 1, "A", 1, 1, 50),
            (2, 2022, 1, None, 1, 1, 50),
            (1, 2022, None, None, 1, 1, 50),
        ),
        (0, None, None, None, 6, 2, 900),
    ],
    reports.store_type_performance: [
        ("A", 1, 4, 500, 125, 50),
        ("B", 1, 2, 400, 200, 40),
        (None, 1, 1, 100, 100, 10),
    ],
    reports.store_size_segments: [
        ("under_40k", 1, 400, 200, 2),
        ("40k_to_130k", 1, 500, 50_000, 0.01),
        ("unknown", 1, 100, None, 0),
    ],
    reports.department_share: [(1, 3, 800, 1, 80, 80), (2, 1, 200, 2, 20, 100)],
    reports.top_departments_per_store: [
        (1, 2020, 1, 1, 100, 100),
        (1, 2021, 1, 2, 200, 200 / 350 * 100),
        (1, 2021, 2, 1, 150, 150 / 350 * 100),
        (1, 2022, 1, 1, 50, 100),
        (2, 2021, 1, 1, 400, 100),
    ],
    reports.weekend_vs_weekday_orders: [
        ("s1", True, 1, 21, 21, 1 / 3 * 100),
        ("s1", False, 2, 7, 7, 2 / 3 * 100),
    ],
    reports.guarded_order_item_ratios: [
        ("i1", 10, 0.8, 20),
        ("i2", 0, 1, 0),
        ("i3", None, None, None),
    ],
    reports.supplier_margin: [("u1", "games", 2, 25, 8, 68)],
    reports.product_catalog_as_of: [
        (date(2022, 7, 1), "toys", 1, 1, 10),
        (date(2022, 10, 1), "toys", 1, 1, 10),
        (date(2023, 1, 1), "games", 1, 0, 12),
    ],
    star_schema_sales: [
        (None, None, 1, 1, 1, 0, 100, 0),
        ("2021-Q1", "A", 1, 1, 0, 0, 100, 0),
        ("2022-Q1", "A", 1, 6, 0, 0, 750, 700),
        ("2022-Q1", "B", 1, 2, 0, 0, 400, 400),
    ],
    audits.source_freshness: [
        ("raw_department", 8, THIRD, 25.5, 3, 1),
        ("raw_store_master", 3, THIRD, 25.5, 2, 2),
        ("raw_store_metrics", 4, THIRD, 25.5, 1, 1),
    ],
    audits.entity_duplicate_keys: [
        ("raw_customers", "c1", 2, 1),
        ("raw_products", "p1", 2, 2),
        ("raw_orders", "o1", 2, 2),
    ],
    audits.entity_orphan_keys: [
        ("raw_orders", "customer_id", "C1", 1),
        ("raw_order_items", "order_id", "o9", 1),
        ("raw_products", "supplier_id", "u1", 2),
    ],
    audits.order_total_reconciliation: [
        ("o2", 7, 1, 5, "mismatch"),
        ("o3", None, 0, 3, "no_items"),
    ],
    audits.sales_coverage_check: [
        (2019, 1, 1, 1, 1, 0),
        (2021, 1, 0, 0, 0, 100),
        (2022, 6, 0, 2, 0, 200 / 3),
    ],
    audits.sales_fact_grain_check: [
        (1, 1, JAN22, 1, 2, 2, "metrics"),
        (1, 2, JAN22, 1, 2, 2, "metrics"),
        (2, 1, JAN22, 2, 0, 2, "sales"),
    ],
    audits.sales_fact_late_rows: [(1, 2, JAN22, 200, THIRD, JAN22, 0)],
    audits.missing_sales_weeks: [
        *((1, 1, date(2021, 1, 11) + timedelta(weeks=week), 51) for week in range(51)),
        *((1, dept, date(2022, 1, day), 3) for dept in (1, 2) for day in (10, 17, 24)),
    ],
}


@pytest.fixture(scope="module")
def chain(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("chain")
    for (feed, columns), rows in TABLES.items():
        append_rows(
            data_dir,
            feed.table,
            build_raw_table(
                feed, [dict(zip(columns.split(), row, strict=True)) for row in rows]
            ),
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def outcomes(spark, chain):
    """Run the comparisons concurrently, since a single one leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(
                lambda job: assert_rows(job(spark, chain), EXPECTED[job]), job
            )
            for job in EXPECTED
        }


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(outcomes, job):
    outcomes[job].result()


def test_correlation_is_one_when_sales_are_linear_in_cpi(spark, chain):
    result_df = reports.economic_correlation(spark, chain).drop(
        "corr_fuel_price", "corr_temperature"
    )
    assert_rows(result_df, [(1, 1, 4, 1.0, None), (1, 2, 2, None, None)])


def test_calendar_row_counts_include_null_amounts(spark, chain):
    days_df = (
        reports.sales_calendar(spark, chain)
        .where("n_rows > 0")
        .select("date_key", "n_rows", "total_sales")
    )
    assert_rows(days_df, [(JAN21, 1, 100), (JAN22, 4, 750), (FEB22, 2, 50)])


def test_null_profile_of_key_columns(spark, chain):
    profile_df = audits.entity_null_profile(spark, chain).where(
        "column_name IN ('customer_id', 'supplier_id')"
    )
    expected = [("raw_orders", 4, 1, 25, "fail"), ("raw_customers", 2, 0, 0, "pass")]
    expected += [("raw_products", 2, 0, 0, "pass"), ("raw_suppliers", 0, 0, 0, "pass")]
    assert_rows(profile_df.drop("column_name"), expected)


def test_flags_outliers_more_than_six_deviations_from_lower_median(spark, tmp_path):
    rows = [
        {"store": 1, "dept": 1, "weekly_sales": amount}
        for amount in (94, 99, 100, 101, 101, 107)
    ]
    append_rows(
        tmp_path, feeds.DEPARTMENT.table, build_raw_table(feeds.DEPARTMENT, rows)
    )
    assert_rows(
        audits.sales_outlier_weeks(spark, str(tmp_path)), [(1, 1, None, 107, 100, 1)]
    )
