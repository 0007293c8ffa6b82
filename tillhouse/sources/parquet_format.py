"""Read Parquet source files. They are already typed, so only schemas and string lengths need validation."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.sources.checked import with_validation_result
from tillhouse.sources.feeds import Feed, SchemaError
from tillhouse.sources.stage import FolderStage
from tillhouse.sources.task_files import open_in_task
from tillhouse.sources.values import parse_value

MAX_FILES_IN_ERROR_MESSAGE = 3


@dataclass(frozen=True)
class ParquetFormat:
    """Parquet reader. Columns are matched by name, values are unchanged and undeclared columns are ignored."""

    def read(
        self,
        stage: FolderStage,
        folder: str,
        feed: Feed,
        skip_paths: DataFrame | None = None,
    ) -> DataFrame:
        """Read and validate a stage folder. Raise `SchemaError` if any new file does not match the feed's schema."""
        source_df = stage.parquet_rows(folder, feed, skip_paths)
        # List files for validation after the data scan has listed its own, so no newly arrived file is read unchecked.
        if (
            mismatches := _find_schema_mismatches(
                stage.parquet_files(folder, skip_paths), feed
            )
            .orderBy("path")
            .take(MAX_FILES_IN_ERROR_MESSAGE)
        ):
            raise SchemaError(
                f"Some files do not fit {feed.table}: {dict(mismatches)}."
            )
        value_exprs = {
            name: (
                parse_value(f"record.`{name}`", dtype)
                if dtype.max_length
                else f"record.`{name}`"
            )
            for name, dtype in feed.columns.items()
        }
        records = source_df.selectExpr(
            "path AS _path",
            "modified_at AS _modified_at",
            "true AS _is_record",
            "record AS _record",
            *(f"{expr} AS `{name}`" for name, expr in value_exprs.items()),
        )
        is_present = {name: f"_record.`{name}` IS NOT NULL" for name in feed.columns}
        return with_validation_result(records, feed, "to_json(_record)", is_present)


def _find_schema_mismatches(files: DataFrame, feed: Feed) -> DataFrame:
    """Return files where a declared column is missing or has the wrong type. Footers are read on the executors."""
    expected_types = {name: dtype.sql for name, dtype in feed.columns.items()}

    def get_stored_type(schema: pa.Schema, name: str) -> str:
        if name not in schema.names:
            return "missing"
        arrow_type = schema.field(name).type
        try:
            spark_type = from_arrow_type(
                arrow_type, prefer_timestamp_ntz=True
            ).simpleString()
        except TypeError:
            return str(arrow_type)
        return str(arrow_type) if arrow_type == pa.timestamp("ns") else spark_type

    def check_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            with open_in_task(file["uri"]) as handle:
                schema = pq.read_schema(handle)
            actual_types = {
                name: get_stored_type(schema, name) for name in expected_types
            }
            if errors := [
                f"{name} is {dtype}"
                for name, dtype in actual_types.items()
                if dtype != expected_types[name]
            ]:
                yield pa.record_batch(
                    {"path": [file["path"]], "faults": [", ".join(errors)]}
                )

    return files.select("path", "uri").mapInArrow(
        check_schemas, "path string, faults string"
    )
