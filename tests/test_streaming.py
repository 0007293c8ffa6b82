"""Tests that streams produce the same tables regardless of arrival order, batch boundaries and restarts."""

import os
import random
import time
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    Stopped,
    append_rows,
    write_stage_file,
    build_raw_df,
    fail_before_publish,
)
from tests.comparison import assert_matches_sql, assert_rows
from tillhouse.ingest.loader import FeedTables, load_feed
from tillhouse.run import Run
from tillhouse.sources.feeds import (
    CUSTOMERS,
    DEPARTMENT,
    ORDERS,
    STORE_MASTER,
    STORE_METRICS,
)
from tillhouse.sources.raw import RawTables
from tillhouse.sources.stage import FolderStage
from tillhouse.sql_files import read_sql
from tillhouse.streaming import customers, monitor, orders, sales
from tillhouse.streaming.batches import await_all_streams
from tillhouse.streaming.chain import DATE_DETECTING_CSV_FORMAT, run_sales_pipeline
from tillhouse.streaming.loads import load_status, start_loads
from tillhouse.warehouse import by_months


@pytest.fixture
def static(spark, odd_data):
    return RawTables(spark, odd_data)


@pytest.fixture
def stream_with_a_crash(spark, warehouse, odd_data, tmp_path):
    """Stream a table in three randomized batches. The second fails before publishing `failing_table` and is replayed."""

    def run_stream(feed, start_stream, failing_table):
        table = pq.read_table(Path(odd_data, f"{feed.table}.parquet"))
        indices = random.Random(7).sample(range(len(table)), len(table))
        reader = RawTables(spark, str(tmp_path))
        for i, batch_indices in enumerate(
            (
                indices[: len(indices) // 2],
                indices[len(indices) // 2 : -3],
                indices[-3:],
            )
        ):
            append_rows(tmp_path, feed.table, table.take(batch_indices))
            if i == 1:
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    await_all_streams(
                        start_stream(
                            fail_before_publish(warehouse, failing_table),
                            reader.stream(feed),
                        )
                    )
            await_all_streams(start_stream(warehouse, reader.stream(feed)))

    return run_stream


def test_sales_fact(stream_with_a_crash, warehouse, static, odd_data):
    metrics_df = static.read(STORE_METRICS)
    stream_with_a_crash(
        DEPARTMENT,
        lambda target, df: sales.start_sales_fact(target, df, metrics_df),
        sales.LIVE_FACT,
    )
    fact_df = warehouse.read(sales.LIVE_FACT).drop("loaded_at")
    assert_matches_sql(
        fact_df, read_sql("streaming/stream_sales_fact_upsert"), odd_data
    )
    quarantine_sql = (
        "FROM raw_department WHERE store IS NULL OR dept IS NULL OR date IS NULL"
    )
    assert_matches_sql(
        warehouse.read(sales.QUARANTINED_SALES), quarantine_sql, odd_data
    )


def test_store_week_totals(stream_with_a_crash, warehouse, odd_data):
    start_stream = partial(sales.start_store_week_totals, layout=by_months("date", 1))
    stream_with_a_crash(DEPARTMENT, start_stream, sales.STORE_WEEK_TOTALS)
    totals_df = warehouse.read(sales.STORE_WEEK_TOTALS)
    assert_matches_sql(
        totals_df.drop("raw_rows"),
        read_sql("streaming/stream_store_week_totals"),
        odd_data,
    )
    count_sql = "SELECT store, date, count(*) AS raw_rows FROM raw_department WHERE store + dept + year(date) IS NOT NULL"
    assert_matches_sql(
        totals_df.select("store", "date", "raw_rows"),
        f"{count_sql} GROUP BY ALL",
        odd_data,
    )


def test_address_history(stream_with_a_crash, warehouse, odd_data):
    stream_with_a_crash(
        CUSTOMERS, customers.start_address_history, customers.ADDRESS_HISTORY
    )
    history_df = warehouse.read(customers.ADDRESS_HISTORY)
    assert_matches_sql(
        history_df, read_sql("streaming/stream_customer_history"), odd_data
    )
    quarantine_sql = (
        "FROM raw_customers WHERE customer_id IS NULL OR updated_at IS NULL"
    )
    assert_matches_sql(
        warehouse.read(customers.QUARANTINED_ADDRESS_CHANGES), quarantine_sql, odd_data
    )


def test_sales_monitor(stream_with_a_crash, warehouse, static, odd_data):
    stores_df = static.read(STORE_MASTER)
    results_table = monitor.LOAD_DAY_RESULTS
    stream_with_a_crash(
        DEPARTMENT,
        lambda target, df: monitor.start_sales_monitor(target, df, stores_df),
        results_table,
    )
    assert_matches_sql(
        warehouse.read(results_table),
        read_sql("streaming/stream_quality_monitor"),
        odd_data,
    )


@pytest.mark.parametrize("layer", ["load_history", "raw", "load_status"])
def test_replayed_load_creates_no_duplicates_and_ingests_files_of_any_age(
    spark, warehouse, tmp_path, layer
):
    stage = FolderStage(spark, str(tmp_path))
    write_stage_file(tmp_path, "orders/day1/a.csv", "header\no1\n")
    await_all_streams(*start_loads(warehouse, stage, [ORDERS]))
    # The unclosed quote is synthetic malformed input for this test.
    write_stage_file(tmp_path, "orders/day2/b.csv.gz", 'header\no2\no2\n"o3\n')
    os.utime(tmp_path / "orders/day2/b.csv.gz", (1e9, 1e9))
    write_stage_file(tmp_path, "orders/day2/header_only.csv", "header\n")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        await_all_streams(
            *start_loads(
                fail_before_publish(warehouse, f"{layer}.raw_orders"), stage, [ORDERS]
            )
        )
    await_all_streams(*start_loads(warehouse, stage, [ORDERS, CUSTOMERS]))
    tables = FeedTables(warehouse, ORDERS)
    assert_rows(
        tables.raw.read().where("loaded_at IS NOT NULL").select("order_id"),
        zip(["o1", "o2", "o2"]),
    )
    assert_rows(tables.quarantine.read().select("line"), [('"o3',)])
    status_df = load_status(warehouse, [ORDERS, CUSTOMERS]).drop("last_modified_at")
    assert_rows(status_df, [("orders", 3, 3, 1), ("customers", 0, 0, 0)])


def test_stream_with_new_checkpoint_preserves_previously_loaded_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    for order_id in ("o1", "o2"):
        write_stage_file(
            tmp_path / order_id, f"orders/{order_id}.csv", f"header\n{order_id}\n"
        )
        monkeypatch.setattr(
            warehouse, "checkpoint", f"{tmp_path}/{order_id}/progress/{{}}".format
        )
        await_all_streams(
            *start_loads(
                warehouse, FolderStage(spark, str(tmp_path / order_id)), [ORDERS]
            )
        )
    assert_rows(
        FeedTables(warehouse, ORDERS).raw.read().select("order_id"), zip(["o1", "o2"])
    )


def test_running_stream_ingests_new_files_and_skips_backfilled_files(
    spark, warehouse, tmp_path
):
    stage = FolderStage(spark, str(tmp_path))
    write_stage_file(tmp_path, "orders/backfilled.csv", "header\no1\n")
    load_feed(warehouse, stage, ORDERS, Run())
    [stream] = start_loads(warehouse, stage, [ORDERS], every="100 milliseconds")
    try:
        stream.processAllAvailable()
        write_stage_file(tmp_path, "upload.csv", "header\no2\n")
        (tmp_path / "upload.csv").rename(tmp_path / "orders/new.csv")
        deadline = time.monotonic() + 60
        while (
            load_status(warehouse, [ORDERS]).first().rows_loaded < 2
            and time.monotonic() < deadline
        ):
            stream.processAllAvailable()
    finally:
        stream.stop()
    assert_rows(
        FeedTables(warehouse, ORDERS).raw.read().select("order_id"), zip(["o1", "o2"])
    )


def test_stale_order_update_does_not_overwrite_newer_record(spark, warehouse, tmp_path):
    def build_line(order_id, order_date, status, hour):
        return f"{order_id},,,{order_date},,{status},,,,,,2023-01-06 {hour}:00:00\n"

    existing_order = {
        "order_id": "o1",
        "order_status": "shipped",
        "updated_at": datetime(2023, 1, 6, 12),
    }
    orders.merge_orders(
        warehouse, build_raw_df(spark, ORDERS, [existing_order, {"order_id": "o2"}, {}])
    )
    file_contents = (
        build_line("o1", "", "placed", 11)
        + build_line("o2", "2023-01-06", "returned", 15)
        + build_line("", "", "placed", 10),
        build_line("o2", "2022-06-01", "placed", 10)
        + build_line("o3", "2022-06-01", "placed", 10)
        + build_line("o1", "soon", "", 23),
    )
    for i, lines in enumerate(file_contents):
        write_stage_file(tmp_path, f"orders/{i}.csv", f"header\n{lines}")
        await_all_streams(
            orders.start_current_orders(warehouse, FolderStage(spark, str(tmp_path)))
        )
    current_df = warehouse.read(orders.CURRENT_ORDERS).select(
        "order_id", "order_status"
    )
    assert_rows(current_df, [("o1", "shipped"), ("o2", "returned"), ("o3", "placed")])
    assert_rows(
        warehouse.read(orders.QUARANTINED_ORDERS).select("reason"),
        zip(["missing_key", "bad_value"]),
    )


def test_bulk_load_between_triggers_creates_no_duplicates(spark, warehouse, tmp_path):
    """The bulk load reads a mirror of the stage to guarantee it finishes before the running stream discovers the file."""
    stage_dir = tmp_path / "stage"
    mirror_dir = tmp_path / "mirror"
    write_stage_file(stage_dir, "store_master/a.csv", "header\n1\n")
    write_stage_file(mirror_dir, "store_master/b.csv", "header\n2\n")
    [stream] = start_loads(
        warehouse,
        FolderStage(spark, str(stage_dir)),
        [STORE_MASTER],
        every="100 milliseconds",
    )
    try:
        stream.processAllAvailable()
        load_feed(warehouse, FolderStage(spark, str(mirror_dir)), STORE_MASTER, Run())
        (stage_dir / "store_master/b.csv").hardlink_to(
            mirror_dir / "store_master/b.csv"
        )
        deadline = time.monotonic() + 60
        while (
            load_status(warehouse, [STORE_MASTER]).first().files_seen < 2
            and time.monotonic() < deadline
        ):
            stream.processAllAvailable()
    finally:
        stream.stop()
    assert_rows(
        load_status(warehouse, [STORE_MASTER]).select("files_seen", "rows_loaded"),
        [(2, 2)],
    )
    assert_rows(warehouse.read("raw.raw_store_master").select("store"), [(1,), (2,)])


def test_totals_include_files_exactly_once_across_load_modes_failure_and_compaction(
    spark, warehouse, tmp_path
):
    stage = FolderStage(spark, str(tmp_path))

    def write_sales_file(name, lines, modified_at):
        write_stage_file(tmp_path, f"department/{name}.csv", f"header\n{lines}")
        os.utime(tmp_path / f"department/{name}.csv", (modified_at, modified_at))

    run_sales_pipeline(warehouse, stage)
    write_sales_file("corrected", "1,1,2023-1-6,11\n1,2,1/6/2023,20\nbad", 2e9)
    run_sales_pipeline(warehouse, stage)
    write_sales_file("first", "1,1,6-Jan-2023,10\n2,1,1673006818,5", 1e9)
    with pytest.raises(Stopped):
        load_feed(
            fail_before_publish(warehouse, "raw.raw_department"),
            stage,
            DEPARTMENT,
            Run(),
            DATE_DETECTING_CSV_FORMAT,
        )
    load_feed(
        warehouse, stage, DEPARTMENT, Run(), DATE_DETECTING_CSV_FORMAT, file_times=True
    ).raw.compact()
    run_sales_pipeline(warehouse, stage)
    totals_df = warehouse.view(sales.STORE_WEEK_TOTALS).select(
        "store", "raw_rows", "departments", "total_sales"
    )
    assert_rows(totals_df, [(1, 3, 2, 31), (2, 1, 1, 5)])
