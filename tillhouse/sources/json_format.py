"""Parse and validate JSON source files: an array of objects or a single object, keyed by the feed's column names.

A whole file is rejected if it is not strict UTF-8 JSON or has duplicate keys within an object. A type mismatch
rejects only the affected element. Spark's JSON source would accept duplicate keys and coerce numbers to strings,
so elements are parsed as variants, which preserve each value's type. Files of any size are streamed through
`json_elements`. For rejected files, the path and rejection reason are retained but the content is not.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.operators.skew import lookup_join
from tillhouse.session import materialize
from tillhouse.sources.checked import with_validation_result
from tillhouse.sources.feeds import BOOLEAN, DATE, INTEGER, TIMESTAMP, ColumnType, Feed
from tillhouse.sources.json_elements import ELEMENT_SCHEMA, split_files
from tillhouse.sources.stage import Stage
from tillhouse.sources.values import case_when, matches, parse_value

# The only date and timestamp formats accepted in JSON files.
DATETIME_PATTERNS_BY_TYPE = {
    DATE: r"\d{4}-\d\d-\d\d",
    TIMESTAMP: r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d",
}


@dataclass(frozen=True)
class JsonFormat:
    """JSON reader. Missing keys and JSON nulls are read as null, and unknown keys are ignored."""

    def read(
        self, stage: Stage, folder: str, feed: Feed, skip_paths: DataFrame | None = None
    ) -> DataFrame:
        """Read and validate the records in a stage folder."""
        return self.check(stage.json_pieces(folder, skip_paths), feed)

    def check(self, chunks: DataFrame, feed: Feed) -> DataFrame:
        """Validate elements, returning one record per element or a single error record per rejected file."""
        records = materialize(self._check_elements(chunks, feed))
        rejected_files = records.where("_reason = 'bad_json'").select(
            "_path", "_modified_at", "_is_record", "_reason"
        )
        remaining_records = lookup_join(
            records, rejected_files.select("_path").distinct(), "_path", "left_anti"
        )
        return remaining_records.unionByName(
            rejected_files.distinct(), allowMissingColumns=True
        )

    def _check_elements(self, chunks: DataFrame, feed: Feed) -> DataFrame:
        field_exprs = {name: f"_members.`{name}`" for name in feed.columns}
        json_types = {name: f"`_kind_{name}`" for name in feed.columns}
        variant_schema = ", ".join(f"`{name}`: variant" for name in feed.columns)
        records = (
            _parse_elements(chunks)
            .selectExpr(
                "*", f"try_cast(_element AS struct<{variant_schema}>) AS _members"
            )
            .selectExpr(
                "*",
                *(
                    f"schema_of_variant({field_exprs[name]}) AS {json_types[name]}"
                    for name in feed.columns
                ),
            )
            .selectExpr(
                "*",
                *(
                    f"{_value(field_exprs[name], json_types[name], dtype)} AS `{name}`"
                    for name, dtype in feed.columns.items()
                ),
            )
        )
        parse_error = case_when(
            {
                "_element IS NULL": "nvl(_unread, 'bad_json')",
                "_members IS NULL": "'not_an_object'",
            }
        )
        is_present = {
            name: f"{json_type} != 'VOID'" for name, json_type in json_types.items()
        }
        is_text = {
            name: f"{json_type} = 'STRING'" for name, json_type in json_types.items()
        }
        return with_validation_result(
            records, feed, "to_json(_element)", is_present, parse_error, is_text=is_text
        )


def _parse_elements(chunks: DataFrame) -> DataFrame:
    # The parser stops after the first value, so wrap the element in an array with a sentinel to detect trailing data.
    parse_expr = """if(is_valid_utf8(text), try_parse_json(concat('[', text, ',"', md5(text), '"]')), NULL)"""
    return (
        chunks.mapInArrow(
            split_files, from_arrow_schema(ELEMENT_SCHEMA, prefer_timestamp_ntz=True)
        )
        .withColumn("text", col("element").cast("string"))
        .withColumn("framed", expr(parse_expr))
        .selectExpr(
            "path AS _path",
            "modified_at AS _modified_at",
            "if(try_variant_get(framed, '$[1]', 'string') = md5(text), variant_get(framed, '$[0]'), NULL) AS _element",
            "fault AS _unread",
            "element IS NOT NULL OR fault IS NOT NULL AS _is_record",
        )
    )


def _value(field_expr: str, json_type: str, dtype: ColumnType) -> str:
    cast_expr = f"try_cast({field_expr} AS {dtype.sql})"
    if dtype == BOOLEAN:
        return f"CASE WHEN {json_type} = 'BOOLEAN' THEN {cast_expr} END"
    string_expr = f"try_cast({field_expr} AS string)"
    cases = {f"{json_type} = 'STRING'": parse_value(string_expr, dtype)}
    if dtype in DATETIME_PATTERNS_BY_TYPE:
        cases = {
            f"{json_type} = 'STRING' AND {matches(string_expr, DATETIME_PATTERNS_BY_TYPE[dtype])}": parse_value(
                string_expr, dtype
            )
        }
    elif dtype == INTEGER:
        cases[f"{json_type} = 'BIGINT'"] = cast_expr
    elif dtype.sql.startswith("decimal"):
        cases[f"{json_type} IN ('BIGINT', 'DOUBLE') OR {json_type} LIKE 'DECIMAL%'"] = (
            cast_expr
        )
    return case_when(cases)
