"""Batch and streaming readers for the raw tables used by a run."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.feeds import Feed, SchemaError
from tillhouse.warehouse import Table, Warehouse
from tillhouse.warehouse.files import FileSystem

# Cap the micro-batch size and lift the age limit: by default Spark ignores files over a week older than the newest.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": 256 * 2**30, "maxFileAge": "100000d"}


class RowStream(NamedTuple):
    """A streaming DataFrame and a function that resolves each micro-batch to its new rows."""

    arrivals: DataFrame
    rows_of: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RawTables:
    """Reads raw tables with their declared schemas, optionally filtered by load time.

    `root` is either a warehouse with a populated raw layer or a folder with a `<table>.parquet` for each table.
    """

    spark: SparkSession
    root: str
    condition: str = "true"

    def loaded_before(self, cutoff: datetime) -> Self:
        """Return a reader limited to rows loaded before `cutoff`."""
        return replace(
            self, condition=f"{self.condition} AND loaded_at < TIMESTAMP_NTZ '{cutoff}'"
        )

    def loaded_since(self, cutoff: datetime) -> Self:
        """Return a reader limited to rows loaded at or after `cutoff`."""
        return replace(
            self,
            condition=f"{self.condition} AND loaded_at >= TIMESTAMP_NTZ '{cutoff}'",
        )

    def read(self, feed: Feed) -> DataFrame:
        """Read a feed's raw table."""
        table = self._loaded(feed)
        df = (
            table.read()
            if table.exists
            else self.spark.read.schema(feed.table_schema).parquet(self._files(feed))
        )
        return df.where(self.condition)

    def stream(self, feed: Feed) -> RowStream:
        """Stream a raw table's rows, either from new `<table>.parquet` files or from each warehouse load."""
        table = self._loaded(feed)
        if table.exists or not FileSystem(self.spark, self.root).exists(
            self._files(feed)
        ):
            versions, read_appended = stream_appended_rows(table)
            return RowStream(
                versions, lambda batch: read_appended(batch).where(self.condition)
            )
        stream_df = read_file_stream(
            self.spark, self._files(feed), format="parquet", schema=feed.table_schema
        )
        return RowStream(stream_df, lambda batch: batch.where(self.condition))

    def select_sql(self, feed: Feed, select_list: str, warehouse: Warehouse) -> str:
        """Build a query over the same rows as `read`, for use in a warehouse view.

        The view reflects later loads into that warehouse and new `<table>.parquet` files. A raw table in another
        warehouse has no catalog name here, so the view is pinned to its current snapshot.
        """
        table = self._loaded(feed)
        table_name = f"raw.{feed.table}"
        if (
            table.exists
            and FileSystem(self.spark, self.root).qualified(self.root) == warehouse.root
        ):
            warehouse.expose(table_name)
            source = f"{warehouse.schema_prefix}{table_name}"
        else:
            source = (
                f"parquet.`{table.location if table.exists else self._files(feed)}`"
            )
        return f"SELECT {select_list} FROM {source} WHERE {self.condition}"

    def verify(self, feed: Feed) -> None:
        """Raise `SchemaError` if the table lacks a declared column, which `read` would fill with nulls."""
        schema = (
            self._loaded(feed).schema
            or self.spark.read.parquet(self._files(feed)).schema
        )
        if missing := [
            name for name in feed.columns if name not in map(str.lower, schema.names)
        ]:
            raise SchemaError(f"{feed.table} lacks the declared columns {missing}.")

    def _loaded(self, feed: Feed) -> Table:
        return Table(self.spark, f"{self.root}/raw/{feed.table}")

    def _files(self, feed: Feed) -> str:
        return f"{self.root}/{feed.table}.parquet"


def read_raw(spark: SparkSession, root: str, *feeds: Feed) -> list[DataFrame]:
    """Read the full raw table for each of the given feeds."""
    return list(map(RawTables(spark, root).read, feeds))


def read_file_stream(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Stream files from a path. It is passed as a glob, so it can be one file or a folder that doesn't exist yet."""
    parent, slash, name = path.rpartition("/")
    return spark.readStream.load(
        f"{parent}{slash}{{{name}}}", **FILE_STREAM_OPTIONS, **options
    )


def stream_appended_rows(table: Table) -> RowStream:
    """Stream each row appended to a table once, after it is committed. The table need not exist yet.

    Spark watches the table's version files, so data files from aborted writes and compactions are never picked up.
    """

    def read_appended(batch: DataFrame) -> DataFrame:
        return Table(table.spark, table.path).read_appended(
            version for (version,) in batch.collect()
        )

    versions = read_file_stream(
        table.spark, f"{table.path}/_versions", format="json", schema="version long"
    )
    return RowStream(versions, read_appended)
