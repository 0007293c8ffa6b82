"""Tests for atomic table writes and the cluster's shared storage folder."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.building import Stopped, frame, fail_before_publish
from tests.comparison import assert_rows
from tillhouse.session import materialize, get_shared_folder
from tillhouse.warehouse import ConcurrentWriteError, Warehouse, by_months

JANUARY = date(2022, 1, 7)
MARCH = date(2022, 3, 31)
APRIL = date(2022, 4, 1)


def build_numbers_df(spark, *values):
    return frame(spark, "n bigint", *zip(values))


def test_self_overwrite_preserves_reader_snapshot(spark, warehouse):
    table = warehouse.table("dim.t")
    table.overwrite(build_numbers_df(spark, 1, 2))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.selectExpr("n * 10 AS n"))
    assert_rows(snapshot_df, [(1,), (2,)])
    assert_rows(warehouse.read("dim.t"), [(10,), (20,)])


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("dim.t")


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, warehouse):
    warehouse.table("dim.t").overwrite(build_numbers_df(spark, 1))
    with pytest.raises(PySparkException):
        warehouse.table("dim.t").overwrite(
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS n")
        )
    with pytest.raises(Stopped):
        fail_before_publish(warehouse, "dim.t").table("dim.t").append(
            build_numbers_df(spark, 2)
        )
    assert_rows(warehouse.read("dim.t"), [(1,)])


def test_append_with_same_batch_id_replaces_the_batch(spark, warehouse):
    for batch, value in (("a", 1), ("b", 2), ("b", 3), (None, 4), (None, 4)):
        warehouse.table("raw.t").append(build_numbers_df(spark, value), batch)
    assert_rows(warehouse.read("raw.t"), zip([1, 3, 4, 4]))


def test_append_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table("raw.t")
    table.append(build_numbers_df(spark, 1))
    with pytest.raises(ValueError, match="columns"):
        table.append(frame(spark, "n string", ("1",)))


def test_append_where_yields_all_rows_then_publishes_matching_rows(spark, warehouse):
    rows = [(1, "good"), (2, "bad"), (3, None)]
    table = warehouse.table("raw.t")
    with table.append_where(
        frame(spark, "n int, v string", *rows), "v = 'good'", ["n"], "a"
    ) as written_df:
        assert_rows(written_df, rows)
        assert not table.exists
    assert_rows(warehouse.view("raw.t"), [(1,)])


def test_sql_queries_see_each_commit_immediately(spark, warehouse):
    table = warehouse.table("dim.t")
    query = f"SELECT * FROM {warehouse.schema_prefix}dim.t"
    table.append(build_numbers_df(spark, 1))
    table.append(build_numbers_df(spark, 2))
    assert_rows(spark.sql(query), [(1,), (2,)])
    table.overwrite(frame(spark, "word string", ("new",)))
    assert_rows(spark.newSession().sql(query), [("new",)])


def test_replacing_a_partition_preserves_files_in_other_partitions(spark, warehouse):
    warehouse.table("fact.t", by_months("d")).overwrite(
        frame(spark, "d date", *zip([JANUARY, MARCH, APRIL, None]))
    )
    table = warehouse.table("fact.t")
    assert table.partitions == {0, 202201, 202204}
    unaffected_files = set(table.read({0, 202204}).inputFiles())
    table.replace({202201}, frame(spark, "d date", (MARCH,)))
    assert_rows(table.read(), zip([MARCH, APRIL, None]))
    assert unaffected_files < set(table.read().inputFiles())


def test_read_appended_returns_rows_once_and_raises_on_overwrite(spark, warehouse):
    table = warehouse.table("raw.t")
    table.overwrite(build_numbers_df(spark, 1))
    for _ in range(2):
        table.append(build_numbers_df(spark, 2), "retried")
    table.compact()
    assert_rows(table.read_appended([1, 2, 3, 4]), [(1,), (2,)])
    table.overwrite(build_numbers_df(spark, 3))
    with pytest.raises(ValueError, match="not only appended"):
        table.read_appended([5])


def test_concurrent_write_is_rejected(spark, warehouse):
    first_writer = warehouse.table("dim.t")
    second_writer = warehouse.table("dim.t")
    first_writer.overwrite(build_numbers_df(spark, 1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.overwrite(build_numbers_df(spark, 2))
    assert_rows(warehouse.read("dim.t"), [(1,)])


def test_compaction_preserves_rows_and_allows_last_batch_retry(spark, warehouse):
    table = warehouse.table("raw.t")
    for value in range(4):
        table.append(build_numbers_df(spark, value), f"batch-{value}")
    table.compact()
    table.append(build_numbers_df(spark, 30), "batch-3")
    assert_rows(table.read(), zip([0, 1, 2, 30]))
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2


def test_empty_partitioned_table_can_be_queried_by_sql(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a folder"), "spaced_")
    warehouse.table("fact.t", by_months("d")).overwrite(frame(spark, "d date"))
    assert_rows(spark.sql("SELECT count(d) FROM spaced_fact.t"), [(0,)])


def test_materialized_rows_are_read_from_the_shared_folder(spark):
    df = materialize(build_numbers_df(spark, 1, None))
    assert_rows(df, [(1,), (None,)])
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )


def test_cluster_never_falls_back_to_a_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
