"""Type 1 slowly changing dimensions (SCD1): changes overwrite existing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.keys import Keys, normalize_keys
from tillhouse.operators.latest import get_latest_records
from tillhouse.operators.merge import get_high_water_mark, merge_into
from tillhouse.run import Run, with_audit_times
from tillhouse.warehouse import Table


def scd1_merge(
    table: Table,
    source_df: DataFrame,
    keys: Keys,
    update_columns: Sequence[str],
    insert_columns: Sequence[str],
    run: Run,
) -> None:
    """Upsert the source: update `update_columns` for existing keys and insert new keys with `insert_columns`.

    `updated_at` is set to the run time on every matched or inserted row, `created_at` on inserted rows only.
    """
    key_and_insert_columns = [*normalize_keys(keys), *insert_columns]
    timestamped_df = with_audit_times(
        source_df.select(*dict.fromkeys([*key_and_insert_columns, *update_columns])),
        run,
    )
    merge_into(
        table,
        timestamped_df,
        keys,
        update_columns=[*update_columns, "updated_at"],
        insert_columns=[*key_and_insert_columns, "created_at", "updated_at"],
        batch=run.batch,
    )


def refresh_scd1_dimension(
    table: Table, change_log_df: DataFrame, keys: Keys, columns: Sequence[str]
) -> None:
    """Incrementally refresh a dimension from change log rows newer than its high-water mark.

    The dimension stores the source's `updated_at` and uses it as the high-water mark. Late-arriving rows with
    older timestamps are skipped; use `merge_latest` if they must be included.
    """
    if table.exists:
        change_log_df = change_log_df.where(
            col("updated_at") > get_high_water_mark(table, "updated_at")
        )
    merge_into(
        table,
        get_latest_records(change_log_df, keys, [*columns, "updated_at"]),
        keys,
        check_keys=False,
    )
