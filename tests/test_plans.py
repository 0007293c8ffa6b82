"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.comparison import assert_rows, sample_data_dir
from tillhouse.learning import queries as fits
from tillhouse.models import queries as models
from tillhouse.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    two_sided_salted_join,
    build_hot_key_filter,
    lookup_join,
)
from tillhouse.quality import queries as audits
from tillhouse.reports import conditions
from tillhouse.reports import queries as reports
from tillhouse.sources.feeds import ECONOMIC_FACTORS, MARKDOWNS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
JOIN_OR_RANK_REPORTS = (
    reports.holiday_impact,
    reports.temperature_impact,
    reports.fuel_price_impact,
    reports.markdown_effectiveness,
    reports.economic_correlation,
    reports.fiscal_sales_rollup,
    reports.top_departments_per_store,
    reports.supplier_margin,
    reports.product_catalog_as_of,
    models.order_items_at_list_price,
    audits.sales_coverage_check,
    audits.sales_outlier_weeks,
    audits.entity_orphan_keys,
    fits.price_elasticity,
    fits.markdown_uplift_model,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", JOIN_OR_RANK_REPORTS)
def test_plan_does_not_force_broadcast_cross_join_or_single_partition(
    spark, configure, plan_of, query
):
    configure(NO_BROADCAST_CONF)
    assert not re.search(
        "Broadcast|CartesianProduct|SinglePartition",
        plan_of(query(spark, sample_data_dir("sf0.001"))),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, plan_of):
    plan = plan_of(reports.sales_year_over_year(spark, sample_data_dir("sf0.001")))
    assert "GreaterThanOrEqual(date,2020-01-01)" in plan
    assert (
        "ReadSchema: struct<store:bigint,date:date,weekly_sales:decimal(18,2)>" in plan
    )


def test_top_departments_applies_group_limit_before_shuffle(spark, plan_of):
    assert "row_number(), 3, Partial" in plan_of(
        reports.top_departments_per_store(spark, sample_data_dir("sf0.001"))
    )


def test_lookup_join_against_aggregate_lets_aqe_split_skewed_partition(
    spark, configure
):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = spark.range(300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS k", "xxhash64(id) AS v"
    )
    totals_df = (
        spark.range(10_000, numPartitions=2)
        .groupBy((col("id") % 5000).alias("k"))
        .count()
    )
    stats_df = (
        lookup_join(df, totals_df, "k")
        .groupBy(spark_partition_id())
        .agg(count("*"), F.max("v"), F.max("count"))
    )
    partition_sizes = [row[1] for row in stats_df.collect()]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 20_000


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salting_distributes_duplicate_rows_without_aqe(spark, configure, hot_side):
    configure(
        {
            **NO_BROADCAST_CONF,
            HOT_KEY_ROWS_SETTING: "1000",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    left_df = spark.range(300).selectExpr("nullif(id % 100, 99) AS k", "id AS v")
    right_df = spark.range(20_090, numPartitions=32).selectExpr(
        "if(id < 90, id, 0) AS k", "id % 2 AS w"
    )
    if hot_side == "left":
        left_df, right_df = right_df, left_df
    joined_df = two_sided_salted_join(left_df, right_df, "k")
    assert_rows(joined_df, left_df.join(right_df, "k", "left").collect())
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 15_000
    )


def test_salted_join_returns_same_rows_after_shuffle_file_loss(spark, configure):
    configure({**NO_BROADCAST_CONF, HOT_KEY_ROWS_SETTING: "100"})
    df = (
        spark.range(3000, numPartitions=7)
        .selectExpr("if(id % 3 = 0, 0, id) AS k", "id AS v")
        .distinct()
    )
    joined_df = two_sided_salted_join(
        df, spark.range(2000).selectExpr("id AS k", "-id AS w"), "k"
    )
    original_rows = joined_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert len(original_rows) == 3000
    assert_rows(joined_df, original_rows)


def test_detects_hot_keys_by_sampling(spark, configure):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id) AS k")
    configure({HOT_KEY_ROWS_SETTING: "20000"})
    assert df.where(build_hot_key_filter(df, ["k"])).count() == 100_000
    assert build_hot_key_filter(df.where("k >= 0"), ["k"]) is None


@pytest.mark.parametrize(
    "report",
    [
        conditions.by_temperature,
        conditions.by_markdown,
        conditions.economic_correlations,
    ],
)
def test_hot_store_week_in_both_tables_is_weighted_to_avoid_join_explosion(
    spark, report
):
    row_count = 200_000
    store_week_df = spark.range(row_count).withColumns(
        {"store": lit(1), "date": lit(date(2022, 1, 7))}
    )
    sales_df = store_week_df.withColumns(
        {"dept": lit(1), "weekly_sales": col("id").cast("decimal(18,2)")}
    )
    metrics_df = store_week_df.withColumns(
        {name: (col("id") + 1) / row_count for name in (*ECONOMIC_FACTORS, *MARKDOWNS)}
    )
    row = report(sales_df, metrics_df).first().asDict()
    assert row.get("n_rows", row.get("rows_with")) == row_count**2
