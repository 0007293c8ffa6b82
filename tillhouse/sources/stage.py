"""Stages: landing areas for source files, with one folder per feed.

Both stage types return the same schemas, so loaders can use them interchangeably:

- CSV lines: `path`, `modified_at` and `line`. Header rows have a null `line`, so that header-only files are
  still tracked.
- JSON chunks: `path`, `modified_at` and `piece`. A file's chunks are contiguous and ordered within one partition,
  and concatenate to its original bytes.

Paths are relative to the stage root. `skip_paths` is a DataFrame of paths that have already been loaded.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    row_number,
    struct,
    substring_index,
    when,
)

from tillhouse.functions.dates import time_literal
from tillhouse.operators.skew import lookup_join
from tillhouse.session import materialize, union_all
from tillhouse.sources.feeds import Feed
from tillhouse.sources.raw import read_file_stream
from tillhouse.warehouse.files import FileSystem

STAGE_ROOT = ""

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
ARCHIVED_LINE_SCHEMA = (
    "path string, line_no bigint, line string, modified_at timestamp_ntz"
)
ARCHIVED_DOCUMENT_SCHEMA = "path string, content string, modified_at timestamp_ntz"

BINARY_FILE_OPTIONS = {"format": "binaryFile", "schema": FILE_SCHEMA}
LINE_DELIMITED_OPTIONS = {"format": "text", "lineSep": "\n"}
BRACE_DELIMITED_OPTIONS = {"format": "text", "lineSep": "{"}


@dataclass(frozen=True)
class FolderStage:
    """A stage of source files, optionally compressed, at any depth under `root` on a Hadoop file system.

    Spark's file discovery rules apply: empty files and names starting with `.` or `_` are skipped. A file must be
    fully written before it appears under its final name.
    """

    spark: SparkSession
    root: str

    def listing(self) -> DataFrame:
        """List each file's format, folder, stored size and modification time without reading its content."""
        files = self._read(
            STAGE_ROOT, BINARY_FILE_OPTIONS, col("length").alias("size_bytes")
        )
        return _to_file_listing(
            files, regexp_extract("path", r"\.(csv|json|parquet)(\.\w+)?$", 1)
        )

    def csv_lines(self, folder: str, skip_paths: DataFrame | None = None) -> DataFrame:
        """Read the lines of a folder's files. Uncompressed files are split across tasks by size."""
        lines = self._read(
            folder,
            LINE_DELIMITED_OPTIONS | self._recent_files(folder, skip_paths),
            "value",
            _block_start(),
        )
        return exclude_paths(_nullify_header_lines(lines), skip_paths)

    def stream_csv_lines(self, feed: Feed) -> DataFrame:
        """Stream lines from a feed's files as they arrive."""
        files = read_file_stream(
            self.spark,
            f"{self.root}/{feed.name}",
            recursiveFileLookup=True,
            **LINE_DELIMITED_OPTIONS,
        )
        return _nullify_header_lines(
            files.select(*self._origin(), "value", _block_start())
        )

    def json_pieces(
        self, folder: str, skip_paths: DataFrame | None = None
    ) -> DataFrame:
        """Read a folder's files in chunks, split before each opening brace to keep them small for any file size."""
        position_columns = (
            _block_start(),
            monotonically_increasing_id().alias("number"),
            "_metadata.file_size",
        )
        chunks = self._read(
            folder,
            BRACE_DELIMITED_OPTIONS | self._recent_files(folder, skip_paths),
            "value",
            *position_columns,
        )
        running_window = (
            Window.partitionBy("path")
            .orderBy("block_start", "number")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        leading_brace = when(row_number().over(running_window) > 1, "{")
        # The reader also drops a `{` in the final byte. For uncompressed files, detect this from the file size.
        ends_with_brace = F.sum(octet_length("value") + 1).over(running_window) == col(
            "file_size"
        )
        trailing_brace = when(ends_with_brace & col("path").endswith(".json"), "{")
        chunk = concat_ws("", leading_brace, "value", trailing_brace).cast("binary")
        return exclude_paths(chunks, skip_paths).select(
            "path", "modified_at", chunk.alias("piece")
        )

    def parquet_files(
        self, folder: str, skip_paths: DataFrame | None = None
    ) -> DataFrame:
        """List the `path` and encoded `uri` of a folder's files."""
        return exclude_paths(
            self._read(
                folder, BINARY_FILE_OPTIONS, col("_metadata.file_path").alias("uri")
            ),
            skip_paths,
        )

    def parquet_rows(
        self, folder: str, feed: Feed, skip_paths: DataFrame | None = None
    ) -> DataFrame:
        """Read the feed's declared columns from a folder into a `record` struct."""
        options = {
            "format": "parquet",
            "schema": feed.table_schema,
        } | self._recent_files(folder, skip_paths)
        return exclude_paths(
            self._read(folder, options, struct(*feed.columns).alias("record")),
            skip_paths,
        )

    def path_column(self) -> Column:
        """Return each row's source file path, relative to the stage root."""
        root = FileSystem(self.spark, self.root).qualified(self.root).rstrip("/")
        path = "url_decode(replace(replace(_metadata.file_path, ':///', ':/'), '+', '%2B'))"
        return expr(f"substr({path}, {len(root) + 2})")

    def _read(self, folder: str, options: dict, *columns: Column | str) -> DataFrame:
        location = f"{self.root}/{folder}"
        locations = (
            [location] if FileSystem(self.spark, self.root).exists(location) else []
        )
        return self.spark.read.load(
            locations, recursiveFileLookup=True, **options
        ).select(*self._origin(), *columns)

    def _recent_files(
        self, folder: str, skip_paths: DataFrame | None
    ) -> dict[str, str]:
        """Return reader options that prune files older than the oldest file not yet loaded."""
        if skip_paths is None:
            return {}
        loaded_paths = skip_paths.select("path", lit(True).alias("taken"))
        files = self._read(folder, BINARY_FILE_OPTIONS).join(
            loaded_paths, "path", "left"
        )
        oldest_pending_time = F.min(when(col("taken").isNull(), col("modified_at")))
        cutoff = files.agg(coalesce(oldest_pending_time, F.max("modified_at"))).first()[
            0
        ]
        if cutoff is None:
            return {}
        return {
            "modifiedAfter": (cutoff - timedelta(seconds=1)).isoformat(
                timespec="seconds"
            ),
            "timeZone": "UTC",
        }

    def _origin(self) -> list[Column]:
        modified_at_utc = "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), TIMESTAMP_NTZ '1970-01-01')"
        return [
            self.path_column().alias("path"),
            expr(f"{modified_at_utc} AS modified_at"),
        ]


@dataclass(frozen=True)
class ArchivedStage:
    """A stage archived as Parquet under `root`, with a row per line in `csv_tables` and per file in `stage_json`.

    `undelivered` holds the paths of CSV files that should not yet be visible to bulk loads.
    """

    spark: SparkSession
    root: str
    csv_tables: tuple[str, ...] = ("stage_csv",)
    undelivered: DataFrame | None = None

    def as_of(self, cutoff: datetime) -> Self:
        """Return a copy of the stage that excludes CSV files with any line modified at or after `cutoff`."""
        later_lines = self.lines().where(col("modified_at") >= time_literal(cutoff))
        return replace(
            self, undelivered=materialize(later_lines.select("path").distinct())
        )

    def lines(self) -> DataFrame:
        """Read the delivered CSV lines as stored, including `line_no`."""
        lines = self.spark.read.schema(ARCHIVED_LINE_SCHEMA).parquet(*self._csv_paths())
        return exclude_paths(lines, self.undelivered)

    def documents(self) -> DataFrame:
        """Read the archived JSON files."""
        return self.spark.read.schema(ARCHIVED_DOCUMENT_SCHEMA).parquet(
            f"{self.root}/stage_json.parquet"
        )

    def listing(self) -> DataFrame:
        """List each file's format, folder, uncompressed size and modification time."""
        csv_files = (
            self.lines()
            .groupBy("path")
            .agg(
                F.sum(octet_length("line") + 1).alias("size_bytes"),
                F.max("modified_at").alias("modified_at"),
            )
        )
        json_files = self.documents().withColumn(
            "size_bytes", octet_length("content").cast("bigint")
        )
        return _to_file_listing(csv_files, lit("csv")).unionByName(
            _to_file_listing(json_files, lit("json"))
        )

    def csv_lines(self, folder: str, skip_paths: DataFrame | None = None) -> DataFrame:
        """Read the lines of a folder's files."""
        return exclude_paths(
            _nullify_archived_header_lines(self.lines(), folder), skip_paths
        )

    def stream_csv_lines(self, feed: Feed) -> DataFrame:
        """Stream a feed's lines as they are added to the archive."""
        options = {"format": "parquet", "schema": ARCHIVED_LINE_SCHEMA}
        lines = union_all(
            read_file_stream(self.spark, path, **options) for path in self._csv_paths()
        )
        return _nullify_archived_header_lines(lines, feed.name)

    def json_pieces(
        self, folder: str, skip_paths: DataFrame | None = None
    ) -> DataFrame:
        """Read each file in a folder as a single chunk, rebalanced across tasks by size."""
        files = exclude_paths(
            self.documents().where(_in_folder(folder)), skip_paths
        ).hint("rebalance")
        return files.select(
            "path", "modified_at", col("content").cast("binary").alias("piece")
        )

    def _csv_paths(self) -> list[str]:
        return [f"{self.root}/{table}.parquet" for table in self.csv_tables]


Stage = FolderStage | ArchivedStage


def exclude_paths(df: DataFrame, skip_paths: DataFrame | None) -> DataFrame:
    """Filter out rows whose `path` is in `skip_paths`."""
    return (
        df
        if skip_paths is None
        else lookup_join(df, skip_paths.select("path"), "path", "left_anti")
    )


def _block_start() -> Column:
    return col("_metadata.file_block_start").alias("block_start")


def _nullify_header_lines(lines: DataFrame) -> DataFrame:
    """Set each file's first line (the first row read from its first block) to null, regardless of content.

    Spark's CSV reader cannot do this, because it drops lines it considers blank before looking for the header.
    """

    def nullify_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_path = ""
        for batch in filter(len, batches):
            first_block_paths = pc.if_else(
                pc.equal(batch["block_start"], 0), batch["path"], ""
            )
            lagged_paths = pa.concat_arrays(
                [
                    pa.array([previous_path], first_block_paths.type),
                    first_block_paths[:-1],
                ]
            )
            is_header = pc.and_(
                pc.not_equal(first_block_paths, ""),
                pc.not_equal(first_block_paths, lagged_paths),
            )
            line = pc.if_else(is_header, None, batch["value"])
            previous_path = first_block_paths[-1].as_py()
            yield batch.select(["path", "modified_at"]).append_column("line", line)

    return lines.mapInArrow(
        nullify_headers, "path string, modified_at timestamp_ntz, line string"
    )


def _in_folder(folder: str) -> Column:
    return lit(True) if folder == STAGE_ROOT else col("path").startswith(f"{folder}/")


def _nullify_archived_header_lines(archived_lines: DataFrame, folder: str) -> DataFrame:
    folder_lines = archived_lines.where(_in_folder(folder))
    return folder_lines.select(
        "path", "modified_at", when(col("line_no") != 1, col("line")).alias("line")
    )


def _to_file_listing(files: DataFrame, file_format: Column) -> DataFrame:
    folder = substring_index("path", "/", 1)
    return files.select(
        file_format.alias("format"),
        "path",
        folder.alias("folder"),
        "size_bytes",
        "modified_at",
    )
