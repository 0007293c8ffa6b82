"""Deduplicate records by key and report duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.functions.keys import Keys, normalize_keys, all_not_null, record

RECENCY_COLUMNS = ("updated_at", "loaded_at")


def get_latest_records(
    df: DataFrame,
    keys: Keys,
    columns: Sequence[str] | None = None,
    *,
    by: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest record per non-null key, ordering on `by` and breaking ties on other columns left to right.

    `by` defaults to whichever of `updated_at` and `loaded_at` are present. Nulls sort lowest and strings
    compare by code point, so the result is independent of row order. The output has the keys and `columns`,
    or all columns by default. `count_as` adds a column with the key's row count before deduplication.

    This uses an aggregate rather than a window, so partial aggregation emits one candidate per key from each
    input task, regardless of how many duplicates it reads.
    """
    keys = normalize_keys(keys)
    by = [name for name in RECENCY_COLUMNS if name in df.columns] if by is None else by
    output_columns = df.columns if columns is None else [*keys, *columns]
    sort_columns = [
        name for name in dict.fromkeys([*by, *df.columns]) if name not in keys
    ]
    # Prune sort columns after the last output column, since they cannot affect the result.
    while sort_columns and sort_columns[-1] not in output_columns:
        sort_columns.pop()
    latest_df = (
        df.where(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.max(record(sort_columns)).alias("_winner"), count("*").alias("_copies"))
    )
    select_exprs = [
        f"`{name}`" if name in keys else f"_winner.`{name}`" for name in output_columns
    ]
    return latest_df.selectExpr(
        *select_exprs, *([f"_copies AS `{count_as}`"] if count_as else [])
    )


def get_latest_keeping_null_keys(df: DataFrame, keys: Keys) -> DataFrame:
    """Return the latest record per key plus all null-key rows, which are never treated as duplicates."""
    return get_latest_records(df, keys).unionByName(
        df.where(~all_not_null(*normalize_keys(keys)))
    )


def find_duplicate_keys(df: DataFrame, keys: Keys) -> DataFrame:
    """Return the non-null keys that occur more than once, with their row count as `n_records`."""
    keys = normalize_keys(keys)
    return (
        df.where(all_not_null(*keys))
        .groupBy(*keys)
        .agg(count("*").alias("n_records"))
        .where("n_records > 1")
    )


def count_duplicate_key_versions(df: DataFrame, keys: Keys) -> DataFrame:
    """Like `find_duplicate_keys`, but also return each key's distinct row count as `n_versions`."""
    keys = normalize_keys(keys)
    versions_df = (
        df.where(all_not_null(*keys))
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
    )
    return (
        versions_df.groupBy(*keys)
        .agg(F.sum("_copies").alias("n_records"), count("*").alias("n_versions"))
        .where("n_records > 1")
    )
