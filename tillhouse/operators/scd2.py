"""Type 2 slowly changing dimensions (SCD2): a change expires the current version and inserts a new one.

A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    inline,
    lit,
    raise_error,
    when,
)

from tillhouse.functions.dates import time_literal
from tillhouse.functions.keys import (
    Keys,
    normalize_keys,
    all_not_null,
    record,
    surrogate_key,
)
from tillhouse.operators.merge import validate_unique_keys
from tillhouse.run import Run
from tillhouse.warehouse import Table, by_flag

END_OF_TIME = datetime(9999, 12, 31)
VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current", "created_at", "updated_at")

# With this partitioning, a merge rewrites only the current versions; expired versions are append-only.
IS_CURRENT_PARTITIONING = by_flag("is_current")


@dataclass(frozen=True)
class Scd2Spec:
    """Configuration for an SCD2 dimension: its business key and the columns tracked for changes."""

    keys: Keys
    tracked: Sequence[str]
    key_column: str = "dim_key"
    open_end: datetime = END_OF_TIME

    def merge(
        self, table: Table, source_df: DataFrame, run: Run, check_keys: bool = True
    ) -> None:
        """Atomically expire and insert versions in the target table, creating it if needed.

        Keys missing from the source stay current. A source with null or duplicate keys is rejected; callers that
        have already deduplicated it can disable `check_keys`. A run can merge several sources, or the same one again,
        replacing any version it created itself. Out-of-order runs are rejected because they would corrupt history.
        """
        if table.last_batch and table.last_batch > run.batch:
            raise ValueError(
                f"{table.path} already holds {table.last_batch}, which is later than {run.batch}."
            )
        if check_keys:
            validate_unique_keys(source_df, self.keys)
        if table.exists:
            current_partitions = (
                {1}
                if table.partitioning == IS_CURRENT_PARTITIONING
                else table.partitions
            )
            table.replace(
                current_partitions,
                self.apply(table.read(current_partitions), source_df, run),
                run.batch,
            )
        else:
            table.overwrite(self.first_versions(source_df, run), run.batch)

    def first_versions(self, source_df: DataFrame, run: Run) -> DataFrame:
        """Convert each source row to a current version valid from the run time. A null key fails the job."""
        keys = normalize_keys(self.keys)
        valid_from = when(all_not_null(*keys), run.timestamp).otherwise(
            raise_error(f"A merge source has null in {keys}.")
        )
        validity_values = (
            valid_from,
            time_literal(self.open_end),
            lit(True),
            run.timestamp,
            run.timestamp,
        )
        return source_df.withColumns(
            dict(zip(VALIDITY_COLUMNS, validity_values))
        ).select(
            surrogate_key(*keys, "valid_from").alias(self.key_column),
            *self.tracked,
            *keys,
            *VALIDITY_COLUMNS,
        )

    def apply(self, target_df: DataFrame, source_df: DataFrame, run: Run) -> DataFrame:
        """Return the target with source changes applied, using a single join against its current versions."""
        keys = normalize_keys(self.keys)
        version_struct = record(target_df.columns)
        incoming_df = self.first_versions(source_df, run).to(target_df.schema)
        joined_df = (
            target_df.where("is_current")
            .select(*keys, version_struct.alias("_old"))
            .join(incoming_df.select(*keys, version_struct.alias("_new")), keys, "full")
        )
        old, new = col("_old"), col("_new")
        is_unchanged = expr(
            " AND ".join(f"_old.`{name}` <=> _new.`{name}`" for name in self.tracked)
        )
        expired_version = (
            old.withField("valid_to", run.timestamp)
            .withField("is_current", lit(False))
            .withField("updated_at", run.timestamp)
        )
        output_versions = (
            when(old.isNull(), array(new))
            .when(new.isNull() | is_unchanged, array(old))
            .when(old["valid_from"] == run.timestamp, array(new))
            .otherwise(array(expired_version, new))
        )
        return joined_df.select(inline(output_versions)).unionByName(
            target_df.where("NOT is_current")
        )

    def preview(self, current_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Return the `change_type` and `changed_columns` that a merge would detect for each key."""
        keys = normalize_keys(self.keys)
        tracked_struct = record(self.tracked)
        joined_df = current_df.select(*keys, tracked_struct.alias("_old")).join(
            source_df.select(*keys, tracked_struct.alias("_new")), keys, "full"
        )
        old, new = col("_old"), col("_new")
        changed_columns = concat_ws(
            ",",
            *(when(~old[name].eqNullSafe(new[name]), name) for name in self.tracked),
        )
        change_type = (
            when(old.isNull(), "new")
            .when(new.isNull(), "missing")
            .when(changed_columns == "", "unchanged")
            .otherwise("changed")
        )
        return joined_df.select(
            *keys,
            change_type.alias("change_type"),
            when(change_type == "changed", changed_columns).alias("changed_columns"),
        )
