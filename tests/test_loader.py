"""Tests for bulk loading from a stage folder. All malformed files here are synthetic test data."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.building import (
    Stopped,
    append_rows,
    write_stage_file,
    build_raw_table,
    fail_before_publish,
)
from tests.comparison import assert_matches_sql, assert_rows, sample_data_dir
from tillhouse.ingest.loader import FeedTables, import_raw_tables, load_feed
from tillhouse.ingest.queries import load_detect_any_date_format
from tillhouse.ingest.reports import file_history, quarantined_lines
from tillhouse.run import Run
from tillhouse.sources.feeds import ORDER_ITEMS, PRODUCTS, STORE_MASTER, SchemaError
from tillhouse.sources.json_format import JsonFormat
from tillhouse.sources.parquet_format import ParquetFormat
from tillhouse.sources.raw import RawTables
from tillhouse.sources.stage import FolderStage
from tillhouse.streaming.batches import await_all_streams
from tillhouse.streaming.loads import start_loads

HEADER = "store,type,size\n"
FIVE_AM = datetime(2023, 2, 1, 5)


@pytest.fixture
def load(spark, warehouse, tmp_path):
    return lambda target=warehouse: load_feed(
        target, FolderStage(spark, str(tmp_path)), STORE_MASTER, Run(FIVE_AM)
    )


def get_loaded_stores(tables):
    return sorted(row.store for row in tables.loaded_rows().collect())


def test_load_populates_raw_quarantine_and_history_tables(load, tmp_path):
    write_stage_file(
        tmp_path,
        "store_master/day=1/a b+c%20.csv",
        f'{HEADER}1,"A, big",100\r\n\r\n  \n{HEADER}2,#\rB',
    )
    write_stage_file(tmp_path, "store_master/zipped.csv.gz", f"{HEADER}3,C,300,extra\n")
    write_stage_file(tmp_path, "store_master/header_only.csv", HEADER)
    write_stage_file(tmp_path, "store_master/broken.csv", f'{HEADER}#4,"D\r\n')
    write_stage_file(tmp_path, "store_master_archive/old.csv", f"{HEADER}5,E,500\n")
    tables = load()
    assert_rows(
        tables.raw.read(),
        [
            (1, "A, big", 100, FIVE_AM),
            (2, "#\rB", None, FIVE_AM),
            (3, "C", 300, FIVE_AM),
        ],
    )
    expected_quarantine = [
        ("store,type,size", "store", "bad_value"),
        ('#4,"D', None, "bad_quoting"),
    ]
    assert_rows(quarantined_lines([tables]).drop("folder", "path"), expected_quarantine)
    expected_history = [
        ("store_master/day=1/a b+c%20.csv", 3, 2, 1, "partially_loaded"),
        ("store_master/zipped.csv.gz", 1, 1, 0, "loaded"),
        ("store_master/header_only.csv", 0, 0, 0, "loaded"),
        ("store_master/broken.csv", 1, 0, 1, "failed"),
    ]
    assert_rows(file_history([tables]).drop("folder"), expected_history)


@pytest.fixture(params=["bulk", "streamed"])
def any_load(request, spark, warehouse, load, tmp_path):
    def run_streaming_load():
        await_all_streams(
            *start_loads(warehouse, FolderStage(spark, str(tmp_path)), [STORE_MASTER])
        )
        return FeedTables(warehouse, STORE_MASTER)

    return load if request.param == "bulk" else run_streaming_load


def test_skips_first_line_as_header_and_accounts_for_remaining_lines(
    any_load, tmp_path
):
    files = {
        "blank_header.csv": ("\n1,A,10\n2,B,20", 2, 0),
        "data_as_header.csv": ("0,looks like data,1\n3,C,3\n", 1, 0),
        "late_header.csv": (f"\n \n{HEADER}4,D,4\n", 1, 1),
        "control.csv": (f"\ufeff{HEADER}\x1a\n5,E,5\n\x00\n", 1, 2),
        "b 2023.01.csv.gz": (f"{HEADER}6,F,6\nbad\n", 1, 1),
        "long.csv": (HEADER + "7,G,7\n" * 200_009 + "bad", 200_009, 1),
    }
    for name, (content, _, _) in files.items():
        write_stage_file(tmp_path, f"store_master/{name}", content)
    tables = any_load()
    expected = [
        (f"store_master/{name}", valid + invalid, valid, invalid)
        for name, (_, valid, invalid) in files.items()
    ]
    assert_rows(file_history([tables]).drop("folder", "status"), expected)
    assert_rows(tables.raw.read().select("store").distinct(), zip(range(1, 8)))


def test_date_format_detection_accounts_for_all_lines_in_feeds_with_dates(spark):
    result_df = load_detect_any_date_format(spark, sample_data_dir("sf0.01"))
    line_count_sql = r"""SELECT split_part(path, '/', 1) AS folder, count(*) AS count
        FROM (FROM stage_csv UNION ALL FROM stage_csv_mixed)
        WHERE line_no <> 1 AND regexp_matches(line, '[^ \t\r]') AND folder NOT IN ('store_master', 'orders_archive')
        GROUP BY folder"""
    assert_matches_sql(
        result_df.groupBy("folder").count(), line_count_sql, sample_data_dir("sf0.01")
    )
    assert result_df.where("reason IS NOT NULL").count() < 0.06 * result_df.count()


def test_file_split_across_partitions_skips_only_the_header(load, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    write_stage_file(
        tmp_path,
        "store_master/large.csv",
        HEADER + "".join(f"{store},A,1\n" for store in range(3000)),
    )
    tables = load()
    assert get_loaded_stores(tables) == list(range(3000))
    assert len(tables.raw.read().inputFiles()) > 1


def test_loads_each_path_once_regardless_of_modification_time(load, tmp_path):
    assert get_loaded_stores(load()) == []
    write_stage_file(tmp_path, "store_master/first.csv", f"{HEADER}1,A,1\n")
    load()
    write_stage_file(tmp_path, "store_master/sent_again.csv", f"{HEADER}1,A,1\n")
    write_stage_file(tmp_path, "store_master/old.csv", f"{HEADER}2,B,2\n")
    os.utime(tmp_path / "store_master/old.csv", (1e9, 1e9))
    after_load, after_rerun = load(), load()
    assert get_loaded_stores(after_rerun) == [1, 1, 2]
    assert after_rerun.raw.version == after_load.raw.version


@pytest.mark.parametrize("layer", ["raw", "quarantine", "load_history"])
def test_retry_after_interrupted_load_creates_no_duplicates(
    load, warehouse, tmp_path, layer
):
    write_stage_file(tmp_path, "store_master/a.csv", f"{HEADER}1,A,1\n")
    load()
    write_stage_file(tmp_path, "store_master/b.csv", f"{HEADER}2,B,2\nbad\n")
    with pytest.raises(Stopped):
        load(fail_before_publish(warehouse, f"{layer}.raw_store_master"))
    write_stage_file(tmp_path, "store_master/c.csv", f"{HEADER}3,C,3\n")
    tables = load()
    assert get_loaded_stores(tables) == [1, 2, 3]
    assert (tables.quarantine.read().count(), tables.history.read().count()) == (1, 3)


def test_later_loads_preserve_imported_and_compacted_rows(
    spark, load, warehouse, tmp_path
):
    append_rows(
        tmp_path, STORE_MASTER.table, build_raw_table(STORE_MASTER, [{"store": 0}])
    )
    import_raw_tables(warehouse, RawTables(spark, str(tmp_path)), [STORE_MASTER])
    for store in (1, 2):
        write_stage_file(
            tmp_path, f"store_master/{store}.csv", f"{HEADER}{store},A,1\n"
        )
        tables = load()
        tables.raw.compact()
        tables.history.compact()
    assert get_loaded_stores(load()) == [0, 1, 2]


def test_loads_plain_and_gzipped_json_and_quarantines_non_utf8(
    spark, warehouse, tmp_path
):
    write_stage_file(
        tmp_path, "products/a.json", '[\n{"product_id": "a"},\n{"product_id": "b"}\n]'
    )
    write_stage_file(tmp_path, "products/c.json.gz", '{"product_id": "c"}')
    write_stage_file(
        tmp_path, "products/latin1.json", '{"product_id": "\u00e9"}'.encode("latin-1")
    )
    tables = load_feed(
        warehouse, FolderStage(spark, str(tmp_path)), PRODUCTS, Run(), JsonFormat()
    )
    assert_rows(tables.raw.read().select("product_id"), zip("abc"))
    assert_rows(
        tables.quarantine.read().select("path", "reason"),
        [("products/latin1.json", "bad_json")],
    )


def test_loads_json_over_variant_size_limit_and_quarantines_truncated_files(
    spark, warehouse, tmp_path
):
    elements = (
        f'{{"product_id": "{product_id}", "notes": "{{, [{"x" * 20_000}"}}'
        for product_id in range(7000)
    )
    content = f"[{','.join(elements)}]"
    assert len(content) > 128 * 2**20
    write_stage_file(tmp_path, "products/whole.json", content)
    write_stage_file(tmp_path, "products/cut.json.gz", content[:5_000_000])
    write_stage_file(tmp_path, "products/more.json", '[{"product_id": "a"}]{')
    tables = load_feed(
        warehouse, FolderStage(spark, str(tmp_path)), PRODUCTS, Run(), JsonFormat()
    )
    assert_rows(tables.raw.read().selectExpr("int(product_id)"), zip(range(7000)))
    expected_quarantine = [
        (f"products/{name}", None, "bad_json") for name in ("cut.json.gz", "more.json")
    ]
    assert_rows(
        tables.quarantine.read().select("path", "line", "reason"), expected_quarantine
    )


def test_parquet_values_load_unchanged_unless_too_long(spark, warehouse, tmp_path):
    source_table = build_raw_table(
        ORDER_ITEMS, [{"order_id": " "}, {"order_id": ""}, {"order_id": "x" * 51}]
    )
    append_rows(
        tmp_path / "order_items",
        "january",
        source_table.select(sorted(source_table.column_names)),
    )
    tables = load_feed(
        warehouse,
        FolderStage(spark, str(tmp_path)),
        ORDER_ITEMS,
        Run(FIVE_AM),
        ParquetFormat(),
    )
    assert_rows(
        tables.raw.read().select("order_id", "loaded_at"),
        [(" ", FIVE_AM), ("", FIVE_AM)],
    )
    assert_rows(
        tables.quarantine.read().select("column_name", "reason"),
        [("order_id", "too_long")],
    )
    [file] = tables.raw.read().inputFiles()
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


@pytest.mark.parametrize("mistyped", [False, True])
def test_schema_mismatch_in_one_parquet_file_fails_the_load(
    spark, warehouse, tmp_path, mistyped
):
    stage = FolderStage(spark, str(tmp_path))
    valid = build_raw_table(ORDER_ITEMS, [{}])
    append_rows(tmp_path / "order_items", "day 1", valid)
    load_feed(warehouse, stage, ORDER_ITEMS, Run(), ParquetFormat())
    missing_quantity = valid.drop_columns("quantity")
    for table in (
        valid,
        (
            missing_quantity.append_column("quantity", [["1"]])
            if mistyped
            else missing_quantity
        ),
        valid,
    ):
        append_rows(tmp_path / "order_items", "day 2", table)
    with pytest.raises(
        SchemaError,
        match="{'order_items/day 2.parquet/part-1.parquet': 'quantity is [a-z]+'}",
    ):
        load_feed(warehouse, stage, ORDER_ITEMS, Run(), ParquetFormat())
    assert warehouse.read("raw.raw_order_items").count() == 1


@pytest.mark.parametrize("file_format", [JsonFormat(), ParquetFormat()])
def test_feed_without_files_creates_empty_table(
    spark, warehouse, tmp_path, file_format
):
    assert (
        load_feed(
            warehouse, FolderStage(spark, str(tmp_path)), PRODUCTS, Run(), file_format
        )
        .raw.read()
        .isEmpty()
    )


def test_stage_listing_returns_file_metadata(spark, tmp_path):
    for path, content in (("orders/2023/a.csv", "12345"), ("products/b.json", "[]")):
        write_stage_file(tmp_path, path, content)
        os.utime(tmp_path / path, (1e9, 1e9))
    mtime = datetime(2001, 9, 9, 1, 46, 40)
    expected = [
        ("csv", "orders/2023/a.csv", "orders", 5, mtime),
        ("json", "products/b.json", "products", 2, mtime),
    ]
    assert_rows(FolderStage(spark, str(tmp_path)).listing(), expected)
