"""Tests for declarative data quality checks: failure counts, check selection and stored failures."""

import pytest

from tests.building import frame
from tests.comparison import assert_rows
from tillhouse.quality.checks import (
    NotNull,
    Relationship,
    Unique,
    run_checks,
    select_checks,
    store_failures,
)
from tillhouse.quality.suite import STAR_SCHEMA_CHECKS

CHECKS = (
    NotNull("child", "k"),
    Unique("child", "k"),
    Relationship("child", "k", "parent", "id"),
)


@pytest.fixture
def models(spark):
    child_df = frame(
        spark,
        "k string",
        *zip(["a", "a", "A", "A", "A", "", None, None, None, None, None]),
    )
    return {
        "child": child_df,
        "parent": frame(spark, "id string", *zip(["a", "a", None])),
    }


def test_counts_null_rows_orphan_rows_and_duplicated_values(models):
    report = run_checks(CHECKS, models)
    assert list(report.failures.values()) == [5, 2, 4]
    assert not report.passed


def test_empty_model_passes(models):
    assert run_checks(CHECKS, {**models, "child": models["child"].limit(0)}).passed


def test_check_error_does_not_stop_other_checks(spark, models):
    invalid_checks = (NotNull("absent", "k"), Unique("child", "absent"))
    checks = (
        *invalid_checks,
        NotNull("parent", "id"),
        Relationship("parent", "id", "child", "k"),
    )
    report = run_checks(checks, models)
    assert [row.status for row in report.to_frame(spark).collect()] == [
        "error",
        "error",
        "fail",
        "pass",
    ]
    assert report.failed == list(checks[:3])


def test_selects_checks_by_model_and_type():
    assert len(STAR_SCHEMA_CHECKS) == 23
    assert len(select_checks(STAR_SCHEMA_CHECKS, tests=["not_null"])) == 19
    assert len(select_checks(STAR_SCHEMA_CHECKS, ["fact_sales"])) == 4
    assert select_checks(STAR_SCHEMA_CHECKS, ["dim_date"], ["unique"]) == [
        Unique("dim_date", "date_key")
    ]


def test_store_failures_overwrites_previous_run(warehouse, models):
    store_failures(warehouse, CHECKS, models)
    assert_rows(warehouse.read("failures.unique_child_k"), [("a", 2), ("A", 3)])
    assert_rows(warehouse.read("failures.relationships_child_k"), [("A", 3), ("", 1)])
    store_failures(
        warehouse,
        CHECKS,
        {**models, "child": models["child"].where("k = 'a'").distinct()},
    )
    assert all(warehouse.read(f"failures.{check.name}").isEmpty() for check in CHECKS)
