"""Data skew handling: prevent a hot key, such as the web shop or a best seller, from overloading one task.

Hot keys are detected by sampling and processed separately. Both paths produce the same rows, so sampling affects
only performance. The sample also estimates the row count, which sets the partition count for the remaining keys.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tillhouse.functions.keys import Keys, normalize_keys, all_not_null
from tillhouse.session import parallelism

Transform = Callable[[DataFrame], DataFrame]

HOT_KEY_ROWS_SETTING = "spark.tillhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
SAMPLED_ROWS_PER_HOT_KEY = 100
ROWS_PER_TASK_SETTING = "spark.tillhouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
SALT_COLUMN = "_salt"


class _SkewEstimate(NamedTuple):
    """A DataFrame's hot key predicate (see `build_hot_key_filter`) and estimated row count."""

    is_hot: Column | None
    n_rows: int


def build_hot_key_filter(df: DataFrame, keys: Keys) -> Column | None:
    """Return a predicate matching the hot keys in `df`, or None if there are none.

    A key is hot if it has more than `spark.tillhouse.hotKeyRows` rows and more than one task's share of all
    rows. There are therefore fewer hot keys than tasks, and only key hashes are collected to the driver.
    """
    return build_hot_key_filters(df, [keys])[0]


def build_hot_key_filters(
    df: DataFrame, key_sets: Sequence[Keys]
) -> list[Column | None]:
    """Build a hot key predicate for each key set in a single pass. See `build_hot_key_filter`."""
    return [estimate.is_hot for estimate in _estimate_skew(df, key_sets)]


def _estimate_skew(df: DataFrame, key_sets: Sequence[Keys]) -> list[_SkewEstimate]:
    min_hot_rows = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / min_hot_rows)
    n_tasks = parallelism(df.sparkSession)
    hash_exprs = [
        f"xxhash64({', '.join(f'`{key}`' for key in normalize_keys(keys))})"
        for keys in key_sets
    ]
    indexed_hashes = ", ".join(
        f"struct({index}, {hash_expr})" for index, hash_expr in enumerate(hash_exprs)
    )
    sample_df = df.sample(fraction=fraction, seed=0).selectExpr(
        f"explode(array({indexed_hashes})) AS key"
    )
    key_counts = dict(
        sample_df.rollup("key")
        .count()
        .orderBy(desc("count"))
        .take(n_tasks * len(hash_exprs))
    )
    sample_size = key_counts.pop(None, 0) / len(hash_exprs)
    threshold = max(min_hot_rows * fraction, sample_size / n_tasks)
    hot_hashes = [[] for _ in hash_exprs]
    for (index, hash_value), count in key_counts.items():
        if count > threshold:
            hot_hashes[index].append(f"{hash_value}L")
    return [
        _SkewEstimate(
            expr(f"{hash_expr} IN ({', '.join(values)})") if values else None,
            round(sample_size / fraction),
        )
        for hash_expr, values in zip(hash_exprs, hot_hashes)
    ]


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows a task should hold in memory."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def lookup_join(
    left_df: DataFrame, right_df: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Equi-join on non-null keys in a way that lets Spark split skewed partitions of `left_df`.

    Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle. A side
    just aggregated by the join key does not, because Spark reuses its partitioning. Null-safe equality hashes
    differently, which forces another shuffle of `right_df` after aggregation has reduced it. Spark then also
    knows its actual size, and broadcasts it only if it is small enough.
    """
    keys = normalize_keys(keys)
    aliases = {key: f"_other_{key}" for key in keys}
    right_df = right_df.where(all_not_null(*keys)).withColumnsRenamed(aliases)
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left_df.join(right_df, join_condition, how).drop(*aliases.values())


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Keys,
    how: str = "left",
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup_join` that salts the hot keys of `left_df` and replicates matching `right_df` rows per salt.

    Spark only splits a skewed key on its own once it reaches hundreds of megabytes. If provided, `sampled` is
    used for hot key detection; it should have the same skew as `left_df` and be cheaper to read.
    """
    return salted_join_with_hot_keys(
        left_df,
        right_df,
        keys,
        build_hot_key_filter(left_df if sampled is None else sampled, keys),
        how,
    )


def salted_join_with_hot_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Keys,
    is_hot: Column | None,
    how: str = "left",
) -> DataFrame:
    """Run a `salted_join` with a precomputed hot key predicate."""
    if is_hot is None:
        return lookup_join(left_df, right_df, keys, how)
    return lookup_join(
        _add_salt(left_df, is_hot),
        _replicate_per_salt(right_df, is_hot),
        [*normalize_keys(keys), SALT_COLUMN],
        how,
    ).drop(SALT_COLUMN)


def two_sided_salted_join(
    left_df: DataFrame, right_df: DataFrame, keys: Keys
) -> DataFrame:
    """Run a left `salted_join` that also salts hot keys in `right_df`, replicating the matching `left_df` rows."""
    keys = normalize_keys(keys)
    is_hot = build_hot_key_filter(right_df.where(all_not_null(*keys)), keys)
    if is_hot is None:
        return salted_join(left_df, right_df, keys)
    hot_left_df = left_df.where(is_hot)
    hot_right_df = right_df.where(is_hot)
    matched_df = lookup_join(
        _replicate_per_salt(hot_left_df, is_hot),
        _add_salt(hot_right_df, is_hot),
        [*keys, SALT_COLUMN],
        "inner",
    ).drop(SALT_COLUMN)
    unmatched_df = lookup_join(
        hot_left_df, hot_right_df.select(*keys).distinct(), keys, "left_anti"
    )
    non_hot_df = salted_join(left_df.where(~is_hot), right_df.where(~is_hot), keys)
    return non_hot_df.unionByName(matched_df).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def transform_by_key_size(
    df: DataFrame, keys: Sequence[str], ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply one step to the rows of ordinary keys, and to those of hot keys another that gives the same result.

    The ordinary rows come shuffled by key, in tasks of about `spark.tillhouse.rowsPerTask` rows at most.
    """
    [(is_hot, n_rows)] = _estimate_skew(df, [keys])
    return _route_hot_keys(
        df,
        is_hot,
        lambda non_hot_df: ordinary(_repartition_by_key(non_hot_df, keys, n_rows)),
        hot,
    )


def aggregate_within_keys(
    df: DataFrame, keys: Sequence[str], transform: Transform
) -> DataFrame:
    """Apply a multi-stage aggregation within `keys`, whose first stage must reduce each key to few rows.

    Non-hot keys are shuffled once for all stages. Hot keys rely on Spark's partial aggregation before the shuffle.
    """
    return transform_by_key_size(df, keys, transform, transform)


def reduce_and_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    reduce_left: Transform,
    reduce_right: Transform,
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Reduce each side with a transform that groups within `keys`, then run a left `salted_join`.

    Non-hot keys are co-partitioned, so one shuffle per side serves both the aggregation and the join.
    """
    [left_skew], [right_skew] = _estimate_skew(
        left_df if sampled is None else sampled, [keys]
    ), _estimate_skew(right_df, [keys])
    hot_filters = [
        estimate.is_hot
        for estimate in (left_skew, right_skew)
        if estimate.is_hot is not None
    ]

    def join_copartitioned(*dfs: DataFrame) -> DataFrame:
        left, right = (
            _repartition_by_key(df, keys, left_skew.n_rows + right_skew.n_rows)
            for df in dfs
        )
        return reduce_left(left).join(reduce_right(right), list(keys), "left")

    if not hot_filters:
        return join_copartitioned(left_df, right_df)
    is_hot = reduce(or_, hot_filters)
    salted_df = salted_join_with_hot_keys(
        reduce_left(left_df.where(is_hot)),
        reduce_right(right_df.where(is_hot)),
        keys,
        left_skew.is_hot,
    )
    return join_copartitioned(
        left_df.where(~is_hot), right_df.where(~is_hot)
    ).unionByName(salted_df)


def _route_hot_keys(
    df: DataFrame, is_hot: Column | None, ordinary: Transform, hot: Transform
) -> DataFrame:
    return (
        ordinary(df)
        if is_hot is None
        else ordinary(df.where(~is_hot)).unionByName(hot(df.where(is_hot)))
    )


def _repartition_by_key(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by key into enough partitions for `n_rows`, rounded up to a multiple of the core count.

    By default Spark sizes partitions by compressed bytes, but narrow rows take 15 to 30 times that in memory.
    """
    n_tasks = n_rows / get_rows_per_task(df.sparkSession)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores * math.ceil(n_tasks / n_cores), *keys)
        if n_tasks > 1
        else df.repartition(*keys)
    )


def _add_salt(df: DataFrame, is_hot: Column) -> DataFrame:
    # Salting by partition ID spreads even exact duplicates and is deterministic across task retries.
    salt = spark_partition_id() % parallelism(df.sparkSession)
    return df.withColumn(SALT_COLUMN, when(is_hot, salt).otherwise(0))


def _replicate_per_salt(df: DataFrame, is_hot: Column) -> DataFrame:
    max_salt = when(is_hot, parallelism(df.sparkSession) - 1).otherwise(0)
    return df.withColumn(SALT_COLUMN, explode(sequence(lit(0), max_salt)))
