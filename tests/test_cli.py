"""End-to-end CLI tests, from loading staged files to running reports."""

from datetime import date, datetime, timedelta

import pytest

from tests.building import write_stage_file
from tests.comparison import assert_matches_sql, assert_rows, sample_data_dir
from tillhouse.cli import main
from tillhouse.sql_files import read_sql


@pytest.fixture
def tillhouse(warehouse):
    warehouse_args = [
        "--warehouse",
        warehouse.root,
        "--schema-prefix",
        warehouse.schema_prefix,
    ]
    return lambda command, *args: main([command, *warehouse_args, *map(str, args)])


def test_load_build_and_test(tillhouse, warehouse, tmp_path, capsys):
    write_stage_file(tmp_path, "department/a.csv", "header\n1,1,2019-03-01,10,no\n")
    write_stage_file(tmp_path, "store_master/a.csv", "header\n1,A,100\n1,B,100\n")
    assert (
        tillhouse(
            "load",
            "--stage",
            tmp_path,
            "--feeds",
            "department",
            "store_master",
            "store_metrics",
        )
        == 0
    )
    assert tillhouse("build", "--select", "marts", "--first-day", "2019-01-01") == 0
    assert warehouse.read("fact.fact_sales").first().date_key.year == 2019
    assert tillhouse("test", "--tests", "not_null") == 0
    capsys.readouterr()
    assert tillhouse("test", "--models", "stg_stores", "--store-failures") == 1
    assert "fail" in capsys.readouterr().out
    assert_rows(warehouse.read("failures.unique_stg_stores_store"), [(1, 2)])
    assert main(["report", "store_size_segments", "--raw", warehouse.root]) == 0
    assert "under_40k" in capsys.readouterr().out


def test_watch_and_compact(tillhouse, warehouse, tmp_path):
    write_stage_file(tmp_path, "orders/a.csv", "header\no1,,,1673006818\n")
    assert (
        tillhouse("watch", "--stage", tmp_path, "--feeds", "orders", "--detect-dates")
        == 0
    )
    assert tillhouse("compact", "raw.raw_orders") == 0
    assert str(warehouse.read("raw.raw_orders").first().order_date) == "2023-01-06"


def test_report(spark, tmp_path):
    data_dir = sample_data_dir("sf0.001")
    output_path = str(tmp_path / "result")
    assert (
        main(["report", "holiday_impact", "--raw", data_dir, "--output", output_path])
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), read_sql("reports/holiday_impact"), data_dir
    )


def test_report_with_as_of_date(spark, tmp_path):
    def run_report(name):
        path_args = [
            "--raw",
            sample_data_dir("sf0.001"),
            "--output",
            str(tmp_path / name),
        ]
        assert main(["report", name, *path_args, "--as-of", "2022-03-01"]) == 0
        return spark.read.parquet(str(tmp_path / name))

    freshness_row = run_report("source_freshness").first()
    assert freshness_row.last_loaded_at + timedelta(
        hours=freshness_row.age_hours
    ) == datetime(2022, 3, 1, 6)
    assert_rows(
        run_report("weekly_sales_forecast").selectExpr("min(date)"),
        [(date(2022, 3, 4),)],
    )
