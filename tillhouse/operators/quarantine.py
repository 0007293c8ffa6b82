"""Quarantine rows with null keys so they are not silently dropped."""

from pyspark.sql import DataFrame

from tillhouse.functions.keys import Keys, normalize_keys, all_not_null
from tillhouse.warehouse import Table


def quarantine_null_keys(
    df: DataFrame, keys: Keys, quarantine_table: Table, batch: str
) -> DataFrame:
    """Append rows with a null in any key column to the quarantine table, and return the valid rows.

    If `batch` equals the table's last batch, only rows not already quarantined are added. This makes retries
    idempotent while still capturing rows from further sources in the same run.
    """
    has_key = all_not_null(*normalize_keys(keys))
    if batch == quarantine_table.last_batch:
        quarantine_table.replace(
            (),
            df.where(~has_key).exceptAll(quarantine_table.read().select(*df.columns)),
            batch,
        )
    else:
        quarantine_table.append(df.where(~has_key), batch)
    return df.where(has_key)
