"""Merge source rows into a target table by key.

Each merge reads and rewrites only the partitions that may contain a source key, and commits its result
atomically. The source keys are scanned before the write, so the source must be deterministic and return the same
rows on every read.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from tillhouse.functions.keys import Keys, normalize_keys, all_not_null, record
from tillhouse.operators.latest import (
    get_latest_records,
    find_duplicate_keys,
    count_duplicate_key_versions,
)
from tillhouse.operators.skew import get_rows_per_task
from tillhouse.session import materialize
from tillhouse.warehouse import Table

DEFAULT_HIGH_WATER_MARK = date(1900, 1, 1)
MAX_KEYS_IN_ERROR = 3


class DuplicateKeyError(ValueError):
    """Raised when a merge source has duplicate keys, which would make the result depend on row order."""


def validate_unique_keys(source_df: DataFrame, keys: Keys) -> None:
    """Raise `DuplicateKeyError` if any non-null key occurs more than once."""
    if (
        duplicates := find_duplicate_keys(source_df, keys)
        .orderBy(desc("n_records"))
        .take(MAX_KEYS_IN_ERROR)
    ):
        raise DuplicateKeyError(
            f"The merge source repeats keys, such as {[row.asDict() for row in duplicates]}."
        )


def find_ambiguous_matches(
    target_df: DataFrame, source_df: DataFrame, keys: Keys
) -> DataFrame:
    """Diagnose a rejected merge: return target keys matching multiple source rows, and whether those rows are identical."""
    keys = normalize_keys(keys)
    return (
        count_duplicate_key_versions(source_df, keys)
        .join(target_df, keys, "left_semi")
        .select(
            *keys,
            col("n_records").alias("source_rows"),
            col("n_versions").alias("distinct_rows"),
            (col("n_versions") == 1).alias("fixed_by_distinct"),
        )
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Keys,
    update_columns: Sequence[str] | None = None,
    insert_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the result of a SQL MERGE of `source_df` into `target_df`. Source keys must be unique.

    Matched rows take `update_columns` from the source, including nulls. Unmatched source rows are inserted with
    their `insert_columns` and nulls elsewhere. Both default to all columns. Null keys never match, so those rows
    bypass the joins, which avoids null-key skew.
    """
    keys = normalize_keys(keys)
    has_key = all_not_null(*keys)
    non_null_key_df = target_df.where(has_key)
    null_key_df = target_df.where(~has_key)
    if update_columns is None and insert_columns is None:
        return null_key_df.unionByName(
            _get_unmatched_target_rows(non_null_key_df, source_df, keys)
        ).unionByName(source_df)

    value_columns = [
        name
        for name in (target_df.columns if update_columns is None else update_columns)
        if name not in keys
    ]
    changes_df = source_df.select(
        *keys, record([*keys, *value_columns]).alias("_change")
    )
    updated_df = non_null_key_df.join(changes_df, keys, "left").withColumns(
        {
            name: expr(f"if(_change IS NULL, `{name}`, _change.`{name}`)")
            for name in value_columns
        }
    )
    unmatched_df = source_df.where(~has_key).unionByName(
        source_df.where(has_key).join(non_null_key_df.select(*keys), keys, "left_anti")
    )
    inserts_df = _nullify_non_insert_columns(unmatched_df, insert_columns)
    return null_key_df.unionByName(updated_df.drop("_change")).unionByName(
        inserts_df, allowMissingColumns=True
    )


def merge_into(
    table: Table,
    source_df: DataFrame,
    keys: Keys,
    update_columns: Sequence[str] | None = None,
    insert_columns: Sequence[str] | None = None,
    batch: str | None = None,
    check_keys: bool = True,
) -> None:
    """Upsert `source_df` into a table, creating the table if needed.

    A source with duplicate keys is rejected; callers that have already deduplicated it can disable `check_keys`.
    If `batch` equals the table's last batch, as on a retry or a further source in the same run, the merge still
    runs, but null-key rows already in the table are not inserted again.
    """
    if batch is not None and batch == table.last_batch:
        has_key = all_not_null(*normalize_keys(keys))
        null_key_df = _nullify_non_insert_columns(
            source_df.where(~has_key), insert_columns
        )
        source_df = source_df.where(has_key).union(
            null_key_df.exceptAll(
                table.read().where(~has_key).select(*source_df.columns)
            )
        )
    if table.exists:
        # Materializing gives Spark the source's size, so it can broadcast a small source and not shuffle the target.
        source_df = materialize(source_df)
    if check_keys:
        validate_unique_keys(source_df, keys)
    if table.exists:
        affected_partitions = find_affected_partitions(table, source_df, keys)
        table.replace(
            affected_partitions,
            upsert(
                table.read(affected_partitions),
                source_df,
                keys,
                update_columns,
                insert_columns,
            ),
            batch,
        )
    else:
        table.overwrite(_nullify_non_insert_columns(source_df, insert_columns), batch)


def merge_groups(
    table: Table, source_df: DataFrame, keys: Keys, within: Column | None = None
) -> None:
    """Merge on a non-unique key using delete+insert: a key's source rows replace all of its target rows.

    Key comparison is null-safe, so the merge is idempotent. `within` is a predicate on the keys that all source
    rows must satisfy; partitions with no target row satisfying it are only appended to.
    """
    keys = normalize_keys(keys)
    affected_partitions = table.partitions
    if affected_partitions and _key_determines_partition(table, keys):
        affected_partitions &= table.partitions_of(source_df)
    if affected_partitions and within is not None:
        affected_partitions = table.partitions_of(
            table.read(affected_partitions).where(within)
        )
    if affected_partitions:
        source_keys_df = source_df.select(record(keys).alias("_key")).distinct()
        unmatched_df = table.read(affected_partitions).join(
            source_keys_df, record(keys) == col("_key"), "left_anti"
        )
        source_df = unmatched_df.unionByName(source_df)
    table.replace(affected_partitions, source_df)


def merge_with_reducer(
    table: Table,
    source_df: DataFrame,
    keys: Keys,
    reducer: Callable[[DataFrame], DataFrame],
    batch: str | None = None,
) -> None:
    """Merge to one row per key using `reducer`, which must accept both unreduced rows and its own output.

    The source is reduced first, then reduced again with only the matching target rows. Unmatched rows in the
    affected partitions are copied, and other partitions are not rewritten.
    """
    if not table.exists:
        table.overwrite(reducer(source_df), batch)
        return
    keys, source_df = normalize_keys(keys), materialize(reducer(source_df))
    affected_partitions = find_affected_partitions(table, source_df, keys)
    target_df = table.read(affected_partitions)
    matched_df, unmatched_df = (
        target_df.join(source_df.select(*keys), keys, how)
        for how in ("left_semi", "left_anti")
    )
    table.replace(
        affected_partitions,
        reducer(matched_df.unionByName(source_df)),
        batch,
        copied=unmatched_df,
    )


def merge_latest(table: Table, source_df: DataFrame, keys: Keys) -> None:
    """Keep the latest record per key across target and source, as selected by `get_latest_records`.

    An older record never replaces a newer one, so the merge is idempotent and batches can arrive out of order.
    """
    merge_with_reducer(table, source_df, keys, lambda df: get_latest_records(df, keys))


def find_affected_partitions(
    table: Table, source_df: DataFrame, keys: Keys
) -> set[int]:
    """Return the partitions that may contain a source key.

    If the table is partitioned by a key column, they are derived from the source alone. Otherwise the target is
    scanned within the source's key range, which skips older files when IDs increase over time.
    """
    keys = normalize_keys(keys)
    if _key_determines_partition(table, keys):
        return table.partitions_of(source_df)
    target_df = table.read()
    if table.schema[keys[0]].dataType.simpleString() in ("string", "bigint", "int"):
        target_df = target_df.where(
            col(keys[0]).between(*source_df.agg(F.min(keys[0]), F.max(keys[0])).first())
        )
    return table.partitions_of(
        target_df.join(source_df.select(*keys), keys, "left_semi")
    )


def get_high_water_mark(table: Table, column: str) -> Column:
    """Return the maximum date or timestamp in `column` (default 1900-01-01) as a literal, allowing data skipping."""
    partitioning = table.partitioning
    partitions_to_scan = (
        sorted(table.partitions)[-1:]
        if partitioning and partitioning.ordered and partitioning.column == column
        else None
    )
    max_value = (
        table.read(partitions_to_scan).agg(F.max(column).cast("string")).first()[0]
    )
    return lit(max_value or DEFAULT_HIGH_WATER_MARK.isoformat()).cast(
        table.schema[column].dataType
    )


def _get_unmatched_target_rows(
    target_df: DataFrame, source_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the target rows whose key is not in the source.

    Even a large source usually contains mostly new keys. Matches are therefore found first using only the key
    columns, and full target rows are shuffled only if there are many matches.
    """
    matched_keys_df = materialize(
        target_df.select(*keys).join(source_df.select(*keys), keys, "left_semi")
    )
    # Check the row count: keys compress so well that Spark would broadcast millions of them based on file size.
    too_large_to_broadcast = matched_keys_df.count() > get_rows_per_task(
        target_df.sparkSession
    )
    return target_df.join(
        matched_keys_df.hint("merge") if too_large_to_broadcast else matched_keys_df,
        keys,
        "left_anti",
    )


def _key_determines_partition(table: Table, keys: Sequence[str]) -> bool:
    return table.partitioning is None or table.partitioning.column in keys


def _nullify_non_insert_columns(
    source_df: DataFrame, insert_columns: Sequence[str] | None
) -> DataFrame:
    if insert_columns is None:
        return source_df
    excluded_fields = [
        field for field in source_df.schema if field.name not in insert_columns
    ]
    return source_df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in excluded_fields}
    )
