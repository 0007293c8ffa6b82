"""The common schema for validated records that every file format passes to the loader.

Validated records contain the feed's typed columns plus these metadata columns:

- `_path` and `_modified_at`: the source file's path and modification time.
- `_is_record`: false for rows that only indicate that a file exists, such as headers and blank lines.
- `_reason`, `_column` and `_text`: the rejection reason, invalid column and raw text; null for valid records.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tillhouse.sources.feeds import Feed
from tillhouse.sources.values import case_when

VALID_ROW_CONDITION = "_is_record AND _reason IS NULL"


def with_validation_result(
    records: DataFrame,
    feed: Feed,
    raw_text: str,
    has_value: Mapping[str, str],
    malformed_reason: str = "NULL",
    required_columns: Sequence[str] = (),
    is_text: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add validation columns to parsed records, in which unparseable values are null.

    `raw_text`, `malformed_reason` and the mapping values are SQL expressions. `raw_text` is the original record as
    text and is evaluated only for rejected records. `has_value` maps each column to a condition that its source
    value was present, and `is_text`, for formats with multiple value types, to a condition that it was a string.

    A non-null `malformed_reason` rejects the whole record and takes precedence. Otherwise the leftmost invalid
    column is reported or, if there is none, the first null column in `required_columns`.
    """
    error_cases = {
        "NOT _is_record": "NULL",
        f"{malformed_reason} IS NOT NULL": f"array({malformed_reason}, NULL)",
    }
    for name, column_type in feed.columns.items():
        too_long = (
            "false"
            if column_type.max_length is None
            else (is_text or {}).get(name, "true")
        )
        error_cases[f"{has_value[name]} AND `{name}` IS NULL"] = (
            f"array(if({too_long}, 'too_long', 'bad_value'), '{name}')"
        )
    for name in required_columns:
        error_cases[f"`{name}` IS NULL"] = f"array('missing_key', '{name}')"
    return records.withColumn("_fault", expr(case_when(error_cases))).selectExpr(
        *(f"`{name}`" for name in feed.columns),
        "_path",
        "_modified_at",
        "_is_record",
        "_fault[0] AS _reason",
        "_fault[1] AS _column",
        f"if(_fault IS NULL, NULL, {raw_text}) AS _text",
    )


def get_valid_rows(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the records that passed validation."""
    return validated_df.where(VALID_ROW_CONDITION).select(*feed.columns)


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return rejected records with their source file, invalid column and rejection reason."""
    return validated_df.where("_reason IS NOT NULL").selectExpr(
        "_path AS path", "_text AS line", "_column AS column_name", "_reason AS reason"
    )


def count_records_per_file(validated_df: DataFrame) -> DataFrame:
    """Return each file's modification time and counts of records read, loaded and rejected."""
    return validated_df.groupBy(col("_path").alias("path")).agg(
        F.max("_modified_at").alias("modified_at"),
        count_if("_is_record").alias("rows_read"),
        (count_if("_is_record") - count("_reason")).alias("rows_loaded"),
        count("_reason").alias("rows_rejected"),
    )
