"""Helpers for business keys, surrogate keys and change detection hashes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, md5

Keys = str | Sequence[str]

# Separators and null placeholders used in hashing. Changing them invalidates stored hashes.
KEY_SEPARATOR = "-"
KEY_NULL_TEXT = "_dbt_utils_surrogate_key_null_"
CHANGE_SEPARATOR = "||"
CHANGE_NULL_TEXT = ""


def normalize_keys(keys: Keys) -> list[str]:
    """Return one or more key column names as a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this predicate is pushed down to Parquet scans."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def record(columns: Sequence[str]) -> Column:
    """Combine the columns into a struct, which compares fields left to right with nulls first."""
    return expr(f"struct({', '.join(f'`{name}`' for name in columns)})")


def surrogate_key(*columns: str) -> Column:
    """Return a stable, non-null MD5 key of the columns cast to strings. Nulls and empty strings hash differently."""
    return _md5_concat(columns, KEY_SEPARATOR, KEY_NULL_TEXT)


def change_hash(*columns: str) -> Column:
    """Return an MD5 hash of the tracked columns for downstream change detection.

    Nulls and empty strings hash identically, and the separator is not escaped. This library's merges
    therefore compare the column values directly.
    """
    return _md5_concat(columns, CHANGE_SEPARATOR, CHANGE_NULL_TEXT)


def _md5_concat(
    columns: Sequence[str], separator: str, null_placeholder: str
) -> Column:
    string_cols = [
        coalesce(col(name).cast("string"), lit(null_placeholder)) for name in columns
    ]
    return md5(concat_ws(separator, *string_cols))
