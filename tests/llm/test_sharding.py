"""Tests for rendezvous hashing: weighted distribution, minimal reassignment and contiguous slots."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.building import frame
from tests.comparison import assert_rows
from tillhouse.llm.sharding import assign_shards, get_shard_id, write_shards


def collect_shard_assignments(spark, *shard_configs):
    return (
        spark.range(20_000)
        .select(*(get_shard_id(col("id"), shards) for shards in shard_configs))
        .collect()
    )


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in sorted(sizes) for n in range(sizes[s])
    ]


def test_selects_shard_with_highest_rendezvous_score(spark):
    weights = {0: 1.0, 3: 2.5, 7: 0.5}

    def compute_score(key, shard):
        hash_value = 42
        for part in bytes(4), str(key).encode(), shard.to_bytes(4, "little"):
            hash_value = xxhash.xxh64_intdigest(part, hash_value)
        return math.log(((hash_value >> 12) + 0.5) / 2**52) / weights[shard]

    assert collect_shard_assignments(spark, weights) == [
        (max(weights, key=lambda s: compute_score(key, s)),) for key in range(20_000)
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(
        shard for (shard,) in collect_shard_assignments(spark, {0: 1, 1: 3, 2: 0, 3: 6})
    )
    assert sizes == pytest.approx({0: 2000, 1: 6000, 3: 12_000}, rel=0.06)


def test_records_move_only_to_or_from_changed_shard(spark):
    equal_weights = dict.fromkeys(range(9), 1)
    rows = collect_shard_assignments(
        spark, 9, 10, equal_weights | {4: 2}, equal_weights | {4: 0}
    )
    assert Counter(new for old, new, _, _ in rows if old != new) == pytest.approx(
        {9: 2000}, rel=0.06
    )
    assert {new for old, _, new, _ in rows if old != new} == {4}
    assert {old for old, _, _, new in rows if old != new} == {4}


def test_slots_do_not_depend_on_partitioning(spark, configure):
    df = spark.range(5000)
    baseline_rows = assign_shards(df, "id", 7).collect()
    configure({"spark.sql.shuffle.partitions": "70"})
    assert set(assign_shards(df.repartition(3), "id", 7).collect()) == set(
        baseline_rows
    )
    assert_contiguous_slots(baseline_rows)


def test_handles_null_and_duplicate_keys_long_text_and_conflicting_columns(spark):
    rows = [
        (None, None),
        (None, "x"),
        ("a", ""),
        ("a", ""),
        ("a", "y" * 3_000_000),
        ("k" * 100_000, "z"),
    ]
    conflicting_columns = dict.fromkeys(
        ["slot", "record", "range", "start", "a.b"], lit("own")
    )
    sharded_rows = assign_shards(
        frame(spark, "key string, text string", *rows).withColumns(conflicting_columns),
        "key",
        3,
    ).collect()
    assert_contiguous_slots(sharded_rows)
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert len({(row.key, row.shard) for row in sharded_rows}) == 3
    assert {(row.record, row.range, row.start, row["a.b"]) for row in sharded_rows} == {
        ("own",) * 4
    }


def test_written_shards_match_assignments(spark, tmp_path):
    write_shards(spark.range(300), str(tmp_path / "shards"), "id", 3, rows_per_file=40)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(
        written_df.select("id", "shard", "slot"),
        assign_shards(spark.range(300), "id", 3).collect(),
    )
    assert (
        written_df.groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0]
        <= 40
    )


def test_empty_table_and_invalid_weights(spark):
    assert assign_shards(spark.range(0), "id", 3).collect() == []
    for shards in 0, {0: 0}, {0: 1, 1: -1}, {0: math.nan}:
        with pytest.raises(ValueError, match="Weights"):
            get_shard_id(col("id"), shards)


@pytest.mark.parametrize(
    "hot_row",
    ["7 AS key, id AS value", "NULL AS key, id AS value", "7 AS key, 0 AS value"],
)
def test_hot_key_is_split_across_tasks_and_matches_single_partition_result(
    spark, configure, hot_row
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids_df = spark.range(100, 10_100, numPartitions=16)
    skewed_df = ids_df.selectExpr("id AS key", "id AS value").union(
        ids_df.selectExpr(*hot_row.split(", "))
    )
    sharded_df = assign_shards(skewed_df, "key", 5)
    assert (
        max(pq.read_metadata(file).num_rows for file in sharded_df.inputFiles()) < 5_000
    )
    configure({"spark.sql.shuffle.partitions": "1"})
    single_partition_df = assign_shards(skewed_df, "key", 5)
    assert (
        sharded_df.orderBy("shard", "slot").collect()
        == single_partition_df.orderBy("shard", "slot").collect()
    )
