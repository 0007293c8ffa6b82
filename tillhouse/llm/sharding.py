"""Assign records to weighted shards with rendezvous hashing, using only built-in Spark functions.

Each (key, shard) pair is hashed to a score, and the key goes to the highest-scoring shard. Scores are independent of
the other shards, so adding a shard or increasing its weight only moves records into that shard, and removing a shard
only reassigns its own records.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zip_with,
)

from tillhouse.llm.frames import column, uniform
from tillhouse.session import materialize

# Either a count of equally weighted shards, numbered from 0, or a mapping from shard ID to weight.
ShardSpec = int | Mapping[int, float]

RANGES_PER_TASK = 16


def get_shard_id(key: Column, shards: ShardSpec, seed: int = 0) -> Column:
    """Return the shard ID for a key. Shards receive keys in proportion to their weight, so zero-weight shards get none.

    The key is hashed as a string, so widening its type does not change assignments. Null is treated as a regular key.
    """
    weights = _get_shard_weights(shards)

    def score_shard(shard: Column, weight: Column) -> Column:
        return struct(
            log(uniform(lit(seed), key.cast("string"), shard)) / weight,
            shard.alias("shard"),
        )

    scores = zip_with(lit(list(weights)), lit(list(weights.values())), score_shard)
    # The result is never null. Mark it non-nullable, or Spark would recompute the scores to filter nulls before a join.
    return coalesce(array_max(scores)["shard"].cast("int"), lit(0))


def assign_shards(
    records: DataFrame, key_col: str, shards: ShardSpec, seed: int = 0
) -> DataFrame:
    """Add each record's `shard` and `slot`, a contiguous zero-based index within the shard.

    Existing columns with these names are overwritten. Slots are ordered by key hash, so each shard is in pseudorandom
    order and records keep their relative order when others are added or removed. Rows with the same key (including
    null) get the same shard and adjacent slots. Empty input produces empty output.

    To avoid skew, no single task has to number an entire shard or hot key. Records are materialized in sorted, evenly
    sized range partitions, each offset by the row count of the preceding ones. Partition boundaries do not affect
    the result.
    """
    sharded_df = records.select(
        struct("*").alias("record"),
        get_shard_id(column(key_col), shards, seed).alias("shard"),
        uniform(lit(seed), column(key_col).cast("string"), lit("slot")).alias(
            "position"
        ),
        # Salt with the partition ID to spread even exact duplicates, whose relative order does not affect the output.
        spark_partition_id().alias("salt"),
    ).withColumn("content", xxhash64(to_json("record")))
    sort_cols = "shard", "position", "content"
    sorted_df = sharded_df.repartitionByRange(*sort_cols, "salt").sortWithinPartitions(
        *sort_cols
    )
    id_cols = spark_partition_id().alias("piece"), monotonically_increasing_id().alias(
        "number"
    )
    indexed_df = materialize(sorted_df.select("record", "shard", *id_cols))

    # Partitions are ordered by shard, so this aggregate has fewer rows than the shard count plus the partition count.
    counts_df = indexed_df.groupBy("shard", "piece").agg(
        count("*").alias("rows"), F.max("number").alias("last")
    )
    last_slot = F.sum("rows").over(Window.partitionBy("shard").orderBy("piece")) - 1
    offsets_df = broadcast(
        counts_df.select("shard", "piece", (last_slot - col("last")).alias("shift"))
    )
    record = (
        col("record")
        .withField("shard", col("shard"))
        .withField("slot", expr("number + shift"))
    )
    return (
        indexed_df.join(offsets_df, ["shard", "piece"])
        .select(record.alias("record"))
        .select("record.*")
    )


def write_shards(
    records: DataFrame,
    path: str,
    key_col: str,
    shards: ShardSpec,
    rows_per_file: int = 100_000,
) -> None:
    """Write records as Parquet to new `shard=N` directories. Each file has up to `rows_per_file` rows in slot order."""
    sharded_df = assign_shards(records, key_col, shards)
    sorted_df = sharded_df.repartition(
        "shard", floor(col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def _get_shard_weights(shards: ShardSpec) -> dict[int, float]:
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "Weights must be finite and not negative, and at least one shard needs some."
        )
    return {shard: float(weight) for shard, weight in weights.items() if weight}
