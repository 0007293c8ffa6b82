"""Performance tests: jobs avoid redundant scans, and small batches stay cheap regardless of table size."""

import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr

from tests.comparison import assert_rows, sample_data_dir
from tillhouse.learning.forecast import backtest, forecast_sales
from tillhouse.learning.smoothing import smoothed_trends
from tillhouse.models.fact_order_lines import fact_order_lines
from tillhouse.models.fact_sales import merge_sales_corrections, with_latest_measures
from tillhouse.operators.merge import merge_into
from tillhouse.operators.skew import HOT_KEY_ROWS_SETTING, ROWS_PER_TASK_SETTING
from tillhouse.plans.daily import FACT_SALES, DailyJob
from tillhouse.quality.sales_audits import find_outlier_weeks
from tillhouse.reports.periods import compute_comparable_growth
from tillhouse.reports.queries import holiday_impact
from tillhouse.run import Run
from tillhouse.sources.feeds import (
    CUSTOMERS,
    DEPARTMENT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORE_MASTER,
    STORE_METRICS,
)
from tillhouse.sources.raw import RawTables
from tillhouse.streaming import customers, monitor, orders, sales
from tillhouse.streaming.batches import await_all_streams

STORED_ROWS = 60_000
TASK_ROWS = 5_000


@pytest.fixture
def work(spark):
    """Return a context manager that collects input and shuffle stage metrics for the Spark jobs run inside it.

    `largest_task` is the maximum number of shuffle records read by a single task.
    """
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def run_marker_job():
        sc.setJobGroup(group_id := uuid.uuid4().hex, "marker")
        spark.range(1, numPartitions=1).collect()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return max(tracker.getJobIdsForGroup(group_id))

    def get_shuffle_read_counts(stage):
        tasks = (
            sc._jsc.sc()
            .statusStore()
            .taskList(stage.stageId, stage.currentAttemptId, stage.numTasks)
        )
        metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        return [
            task.get().shuffleReadMetrics().recordsRead()
            for task in metrics
            if task.isDefined()
        ]

    @contextmanager
    def collect_metrics():
        stats, start_job_id = Counter(), run_marker_job()
        yield stats
        jobs = map(tracker.getJobInfo, range(start_job_id + 1, run_marker_job()))
        for stage in map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        ):
            if stage and stage.numCompletedTasks:
                metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage.stageId)
                stats.update(
                    read=metrics.inputRecords(), shuffled=metrics.shuffleWriteRecords()
                )
                stats.update(shuffled_bytes=metrics.shuffleWriteBytes())
                stats["largest_task"] = max(
                    [stats["largest_task"], *get_shuffle_read_counts(stage)]
                )

    return collect_metrics


@pytest.fixture
def raw(spark):
    return RawTables(spark, sample_data_dir("sf0.01"))


def count_raw_rows(raw, *feeds):
    return sum(raw.read(feed).count() for feed in feeds)


def generate_raw_rows(spark, feed, ids, **columns):
    """Generate raw rows from SQL expressions over `id`. Unspecified feed columns are null."""
    exprs = (
        f"CAST({columns.get(name, 'NULL')} AS {dtype.sql}) AS {name}"
        for name, dtype in feed.columns.items()
    )
    return spark.range(*ids).selectExpr(
        *exprs, "timestampadd(SECOND, id, TIMESTAMP_NTZ '2023-01-01') AS loaded_at"
    )


@pytest.fixture
def steady_sales(spark, configure):
    """Generate 1,000 series with weekly sales of 100 for the 60 weeks through the end of 2022, enough for 12 tasks."""
    configure({ROWS_PER_TASK_SETTING: str(TASK_ROWS)})
    key_exprs = {
        "store": "id % 500",
        "dept": "id DIV 500 % 2",
        "date": "DATE '2022-12-30' - int(id DIV 1000 * 7)",
    }
    return generate_raw_rows(
        spark, DEPARTMENT, [STORED_ROWS], **key_exprs, weekly_sales="100"
    )


def test_holiday_report_reads_each_table_once(spark, work, raw):
    with work() as stats:
        holiday_impact(spark, raw.root).collect()
    assert stats["read"] == count_raw_rows(raw, DEPARTMENT, STORE_METRICS)


def test_sales_fact_scans_for_hot_keys_once_per_table(warehouse, work, raw):
    with work() as stats:
        DailyJob(warehouse, raw).build([FACT_SALES.name])
    assert stats["read"] == 2 * count_raw_rows(raw, DEPARTMENT, STORE_METRICS)


def test_order_line_fact_scans_for_hot_keys_once_per_table(work, raw):
    with work() as stats:
        fact_order_lines(raw)
    assert stats["read"] == count_raw_rows(raw, ORDER_ITEMS, ORDERS, PRODUCTS)


@pytest.mark.parametrize("stream", ["fact", "totals", "monitor"])
def test_small_sales_batch_skips_unaffected_keys_and_partitions(
    spark, warehouse, work, tmp_path, stream
):
    metrics_df, stores_df = (
        generate_raw_rows(spark, feed, [0]) for feed in (STORE_METRICS, STORE_MASTER)
    )
    start_stream, static_dfs, table = {
        "fact": (sales.start_sales_fact, [metrics_df], sales.LIVE_FACT),
        "totals": (sales.start_store_week_totals, [], "state.latest_sales_figures"),
        "monitor": (
            monitor.start_sales_monitor,
            [stores_df],
            "state.sales_keys_first_seen",
        ),
    }[stream]

    def run_batch(*ids):
        key_exprs = {
            "store": "id DIV 10 % 300",
            "dept": "id DIV 3000 % 20",
            "date": "DATE '2022-01-07' + int(id % 10 * 7)",
        }
        batch_df = generate_raw_rows(
            spark, DEPARTMENT, ids, **key_exprs, weekly_sales="id"
        )
        batch_df.write.mode("append").parquet(f"{tmp_path}/{DEPARTMENT.table}.parquet")
        await_all_streams(
            start_stream(
                warehouse,
                RawTables(spark, str(tmp_path)).stream(DEPARTMENT),
                *static_dfs,
            )
        )
        return set(warehouse.read(table).inputFiles())

    files_before = run_batch(STORED_ROWS)
    with work() as stats:
        files_after = run_batch(STORED_ROWS, STORED_ROWS + 50, 10)
    assert stats["shuffled"] < 200 and warehouse.read(table).count() == STORED_ROWS
    assert all("=20220103/" in file for file in files_before ^ files_after)


def test_address_changes_rewrite_closed_versions_only_when_split(
    spark, warehouse, work, tmp_path
):
    def run_batch(ids, updated_at_expr):
        batch_df = generate_raw_rows(
            spark,
            CUSTOMERS,
            ids,
            customer_id="id % 10000",
            city="id",
            updated_at=updated_at_expr,
        )
        batch_df.write.mode("append").parquet(f"{tmp_path}/{CUSTOMERS.table}.parquet")
        await_all_streams(
            customers.start_address_history(
                warehouse, RawTables(spark, str(tmp_path)).stream(CUSTOMERS)
            )
        )
        return set(warehouse.read(customers.ADDRESS_HISTORY).inputFiles())

    def get_partition_months(files):
        return {file.split("=")[-1].split("/")[0] for file in files}

    initial_files = run_batch(
        [STORED_ROWS], "add_months('2022-01-10', int(id DIV 10000))"
    )
    with work() as stats:
        files_after_new = run_batch([STORED_ROWS, STORED_ROWS + 40], "'2022-08-01'")
        files_after_late = run_batch(
            [STORED_ROWS + 40, STORED_ROWS + 80], "'2022-02-20'"
        )
    assert (
        stats["shuffled"] < 3000
        and warehouse.read(customers.ADDRESS_HISTORY).count() == STORED_ROWS + 80
    )
    assert (
        get_partition_months(initial_files - files_after_new),
        get_partition_months(files_after_new - files_after_late),
    ) == ({"999912"}, {"202203"})


def test_small_order_merge_skips_unaffected_orders_and_partitions(
    spark, warehouse, work
):
    def run_batch(*ids):
        order_exprs = {
            "order_id": "100000 + id",
            "order_date": "DATE '2022-01-07' + int(id DIV 6000 * 7)",
        }
        orders.merge_orders(
            warehouse, generate_raw_rows(spark, ORDERS, ids, **order_exprs)
        )
        return set(warehouse.read(orders.CURRENT_ORDERS).inputFiles())

    files_before = run_batch(STORED_ROWS)
    with work() as stats:
        files_after = run_batch(5)
    assert stats["shuffled"] < 100 and stats["read"] < STORED_ROWS / 2
    assert all("=20220103/" in file for file in files_before ^ files_after)


def test_comparable_growth_scales_tasks_with_row_count(work, steady_sales):
    with work() as stats:
        weeks = compute_comparable_growth(steady_sales).collect()
    assert [week[1:] for week in weeks] == [(1000, 100_000, 100_000, 0)] * 8
    assert stats["largest_task"] < 2 * TASK_ROWS


def test_backtest_scales_tasks_with_training_and_holdout_row_count(work, steady_sales):
    with work() as stats:
        weeks = backtest(steady_sales, date(2022, 9, 30)).collect()
    assert [week[1:] for week in weeks] == [(1000, 0, 0, None)] * 13
    assert stats["largest_task"] < 2 * TASK_ROWS


def test_forecast_scales_tasks_with_row_count(work, steady_sales):
    with work() as stats:
        forecasts = forecast_sales(steady_sales, date(2022, 9, 30)).collect()
    assert [row.forecast for row in forecasts] == [100] * 13_000
    assert stats["largest_task"] < 2 * TASK_ROWS


def test_smoothing_scales_tasks_with_row_count(work, steady_sales):
    with work() as stats:
        trends = smoothed_trends(steady_sales).collect()
    assert [series[2:] for series in trends] == [
        (60, date(2022, 12, 30), 100, 0)
    ] * 1000
    assert stats["largest_task"] < 2 * TASK_ROWS


def test_outlier_detection_scales_tasks_with_row_count(work, steady_sales):
    amount = expr(
        "CAST(if(date = DATE '2022-12-30', 900, 100 + unix_date(date) % 3) AS decimal(18,2))"
    )
    with work() as stats:
        outliers = find_outlier_weeks(
            steady_sales.withColumn("weekly_sales", amount)
        ).collect()
    assert [row[2:] for row in outliers] == [(date(2022, 12, 30), 900, 101, 1)] * 1000
    assert stats["largest_task"] < 2 * TASK_ROWS


def test_corrections_are_ranked_and_joined_to_metrics_in_one_shuffle(
    spark, warehouse, configure, work, steady_sales
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    key_exprs = {"store": "id % 500", "date": "DATE '2022-12-30' - int(id DIV 500 * 7)"}
    metrics_df = generate_raw_rows(
        spark, STORE_METRICS, [STORED_ROWS // 2], **key_exprs, cpi="id % 500"
    )
    with work() as stats:
        fact = merge_sales_corrections(
            warehouse, steady_sales, metrics_df, Run(datetime(2023, 1, 2))
        )
    assert fact.read().where("cpi = store").count() == STORED_ROWS
    # Sales are shuffled a second time to repartition by week for the write.
    assert stats["shuffled"] < 2 * STORED_ROWS + metrics_df.count() + 1000


@pytest.mark.parametrize(
    ("sales_copies", "metrics_copies"),
    [(1, 1), (20_000, 1), (1, 20_000), (20_000, 20_000)],
)
def test_heavily_duplicated_store_week_does_not_skew_tasks(
    spark, configure, work, sales_copies, metrics_copies
):
    configure({HOT_KEY_ROWS_SETTING: "1000"})
    key_exprs = {"store": "least(id, 9)", "date": "DATE '2022-12-30'"}
    sales_df = generate_raw_rows(
        spark, DEPARTMENT, [9 + sales_copies], **key_exprs, dept="1", weekly_sales="id"
    )
    metrics_df = generate_raw_rows(
        spark, STORE_METRICS, [1, 9 + metrics_copies], **key_exprs, markdown1="id"
    )
    expected = [
        (0, 0, None),
        *((store,) * 3 for store in range(1, 9)),
        (9, 8 + sales_copies, 8 + metrics_copies),
    ]
    with work() as stats:
        assert_rows(
            with_latest_measures(sales_df, metrics_df).select(
                "store", "weekly_sales", "markdown1"
            ),
            expected,
        )
    assert stats["largest_task"] < 1000


def test_large_insert_heavy_merge_does_not_shuffle_full_target_rows(
    spark, warehouse, configure, work
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    table, digest_bytes = warehouse.table("dim.t"), 64
    table.overwrite(
        spark.range(STORED_ROWS).selectExpr("id", "sha2(string(id), 512) AS text")
    )
    with work() as stats:
        merge_into(
            table,
            spark.range(STORED_ROWS - 10, 2 * STORED_ROWS).selectExpr(
                "id", "'new' AS text"
            ),
            "id",
        )
    assert_rows(
        table.read().selectExpr("count(*)", "count_if(text = 'new')"),
        [(2 * STORED_ROWS, STORED_ROWS + 10)],
    )
    assert stats["shuffled_bytes"] < STORED_ROWS * digest_bytes / 2
