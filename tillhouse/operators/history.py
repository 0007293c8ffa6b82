"""Event-time operations on change logs: SCD Type 2 history, point-in-time snapshots and as-of joins.

A change log has one row per change to a record, timestamped by `updated_at`. Rows with a null key or timestamp
are dropped, and rows with the same key and timestamp are deduplicated with `get_latest_records`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lead,
    lit,
    size,
    struct,
    zeroifnull,
)

from tillhouse.functions.dates import time_literal
from tillhouse.functions.keys import Keys, normalize_keys, all_not_null
from tillhouse.operators.latest import get_latest_records
from tillhouse.operators.running import (
    SLICE_COLUMN,
    max_before,
    min_after,
    sum_before,
    with_quantile_slices,
    with_running_aggregates,
)
from tillhouse.operators.scd2 import END_OF_TIME
from tillhouse.operators.skew import (
    transform_by_key_size,
    build_hot_key_filter,
    salted_join,
)


def build_scd2_from_log(
    change_log_df: DataFrame, keys: Keys, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build a gap-free SCD Type 2 dimension from a full change log, adding a version whenever tracked values change."""
    keys = normalize_keys(keys)

    def deduplicate_changes(df: DataFrame) -> DataFrame:
        return get_latest_records(df, [*keys, "updated_at"], tracked_columns)

    return transform_by_key_size(
        change_log_df.where(all_not_null(*keys, "updated_at")),
        keys,
        ordinary=lambda df: _build_versions(
            deduplicate_changes(df), keys, tracked_columns
        ),
        hot=lambda df: _build_versions(
            with_quantile_slices(deduplicate_changes(df), "updated_at"),
            keys,
            tracked_columns,
        ),
    )


def build_snapshots(
    change_log_df: DataFrame,
    keys: Keys,
    columns: Sequence[str],
    snapshot_times: Sequence[datetime],
) -> DataFrame:
    """Return the state of each record at each snapshot time, with that time in the `as_of` column.

    The log is first reduced to the last change per snapshot interval, so a window has at most one row per snapshot.
    """
    keys = normalize_keys(keys)
    snapshot_times = sorted(set(snapshot_times))
    times_array = array(*map(time_literal, snapshot_times))
    in_range_df = change_log_df.where(
        col("updated_at") <= time_literal(snapshot_times[-1])
    )
    indexed_df = in_range_df.withColumn(
        "_first", size(F.filter(times_array, lambda ts: ts < col("updated_at")))
    )
    end_index = lead("_first", default=len(snapshot_times)).over(
        Window.partitionBy(*keys).orderBy("_first")
    )
    return (
        get_latest_records(indexed_df, [*keys, "_first"], columns)
        .withColumn("_span", end_index - col("_first"))
        .select(
            explode(F.slice(times_array, col("_first") + 1, col("_span"))).alias(
                "as_of"
            ),
            *keys,
            *columns,
        )
    )


def as_of_join(
    events_df: DataFrame,
    change_log_df: DataFrame,
    keys: Keys,
    time_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add a `version` struct with `updated_at` and `columns` from the latest change at or before each event's time.

    Each event is returned exactly once, with a null `version` if no change matches. Events and changes are
    sorted into one timeline per key, so the work is linear in both. For hot keys, event times are deduplicated
    and the timeline is split into quantile slices.
    """
    keys = normalize_keys(keys)
    changes_df = get_latest_records(
        change_log_df, [*keys, "updated_at"], columns
    ).select(
        *keys,
        col("updated_at").alias(time_column),
        struct("updated_at", *columns).alias("_change"),
    )

    def build_timeline(df: DataFrame) -> DataFrame:
        combined_df = df.unionByName(changes_df, allowMissingColumns=True)
        return combined_df.withColumn("_is_event", col("_change").isNull())

    def forward_fill_versions(timeline_df: DataFrame) -> DataFrame:
        filled_df = with_running_aggregates(
            timeline_df, keys, [time_column, "_is_event"], version=max_before("_change")
        )
        return filled_df.where("_is_event").drop("_change", "_is_event", SLICE_COLUMN)

    is_hot = build_hot_key_filter(
        events_df.select(*keys).union(change_log_df.select(*keys)), keys
    )
    if is_hot is None:
        return forward_fill_versions(build_timeline(events_df))
    event_times_df = events_df.select(*keys, time_column).dropna().distinct()
    hot_versions_df = forward_fill_versions(
        with_quantile_slices(build_timeline(event_times_df).where(is_hot), time_column)
    )
    hot_events_df = salted_join(
        events_df.where(is_hot), hot_versions_df, [*keys, time_column]
    )
    return forward_fill_versions(build_timeline(events_df).where(~is_hot)).unionByName(
        hot_events_df
    )


def _build_versions(
    changes_df: DataFrame, keys: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    tracked_values = struct(*tracked_columns)
    previous_change = max_before(struct("updated_at", tracked_values.alias("tracked")))
    version_starts_df = (
        with_running_aggregates(
            changes_df, keys, ["updated_at"], _previous=previous_change
        )
        .where(~tracked_values.eqNullSafe(col("_previous.tracked")))
        .drop("_previous")
    )
    versions_df = with_running_aggregates(
        version_starts_df,
        keys,
        ["updated_at"],
        _older=sum_before(lit(1)),
        _end=min_after("updated_at"),
    )
    return versions_df.select(
        *keys,
        (zeroifnull("_older") + 1).cast("int").alias("version_no"),
        *tracked_columns,
        col("updated_at").alias("valid_from"),
        coalesce("_end", time_literal(END_OF_TIME)).alias("valid_to"),
        col("_end").isNull().alias("is_current"),
    )
