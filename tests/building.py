"""Helpers for building small test inputs and injecting job failures."""

import gzip
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.feeds import Feed
from tillhouse.warehouse import Warehouse

LOADED_AT = datetime(2022, 1, 1, 5)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Stopped(Exception):
    """Raised to simulate a job failure."""


def frame(spark: SparkSession, ddl: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def build_raw_table(feed: Feed, records: Iterable[Mapping[str, object]]) -> pa.Table:
    """Build a feed's raw Arrow table, filling missing columns with nulls. Decimal columns accept any numeric type."""
    records = [{"loaded_at": LOADED_AT, **record} for record in records]
    columns = {}
    for name, sql_type in [
        *((name, column_type.sql) for name, column_type in feed.columns.items()),
        ("loaded_at", "timestamp_ntz"),
    ]:
        values = [record.get(name) for record in records]
        if sql_type.startswith("decimal"):
            precision, scale = map(
                int, sql_type.removeprefix("decimal(").removesuffix(")").split(",")
            )
            strings = pa.array(
                [None if value is None else f"{value:.{scale}f}" for value in values],
                pa.string(),
            )
            columns[name] = strings.cast(pa.decimal128(precision, scale))
        else:
            columns[name] = pa.array(values, ARROW_TYPES.get(sql_type, pa.string()))
    return pa.table(columns)


def build_raw_df(
    spark: SparkSession, feed: Feed, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Return the result of `build_raw_table` as a DataFrame."""
    return spark.createDataFrame(build_raw_table(feed, records), feed.table_schema)


def append_rows(data_dir: Path, table_name: str, rows: pa.Table) -> None:
    """Append rows to `<data_dir>/<table_name>.parquet` as a new part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_stage_file(stage_dir: Path, path: str, content: str | bytes) -> None:
    """Write a file to a stage directory, gzip-compressed if its name ends in .gz."""
    data = content.encode() if isinstance(content, str) else content
    (stage_dir / path).parent.mkdir(parents=True, exist_ok=True)
    (stage_dir / path).write_bytes(
        gzip.compress(data) if path.endswith(".gz") else data
    )


def fail_before_publish(warehouse: Warehouse, table_name: str) -> Warehouse:
    """Return a copy of the warehouse that raises `Stopped` just before publishing the given table."""

    def inject_failure(name: str) -> None:
        if name == table_name:
            raise Stopped(name)

    return replace(warehouse, before_publish=inject_failure)
