"""Load staged files: valid records go to the raw table, rejected records to quarantine, and counts to load history.

All three appends share a batch ID. The raw table commits last, so its views and streams never see rolled-back rows.
A file counts as loaded after that commit, and the next load rolls back the partial writes of an interrupted one.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.operators.skew import lookup_join
from tillhouse.run import Run
from tillhouse.session import run_concurrently, materialize, create_summary_df
from tillhouse.sources.checked import (
    VALID_ROW_CONDITION,
    count_records_per_file,
    get_rejected_rows,
)
from tillhouse.sources.csv_format import CsvFormat
from tillhouse.sources.feeds import Feed
from tillhouse.sources.json_format import JsonFormat
from tillhouse.sources.parquet_format import ParquetFormat
from tillhouse.sources.raw import RawTables
from tillhouse.sources.stage import Stage
from tillhouse.warehouse import Warehouse

FileFormat = CsvFormat | JsonFormat | ParquetFormat
DEFAULT_CSV_FORMAT = CsvFormat()

# Prefix shared by all load batch IDs.
LOAD_BATCH_PREFIX = "load_"


class FeedTables:
    """The raw, quarantine and load history tables for a feed."""

    def __init__(self, warehouse: Warehouse, feed: Feed) -> None:
        self.feed = feed
        self.raw = warehouse.table(f"raw.{feed.table}")
        self.quarantine = warehouse.table(f"quarantine.{feed.table}")
        self.history = warehouse.table(f"load_history.{feed.table}")

    def loaded_rows(self) -> DataFrame:
        """Read the raw table, or return an empty DataFrame before the first load."""
        return (
            self.raw.read()
            if self.raw.exists
            else create_summary_df(self.raw.spark, [], self.feed.table_schema)
        )

    def loaded_files(self) -> DataFrame | None:
        """Roll back any load not committed to the raw table, then return the history of committed loads, if any."""
        committed_batch_id = next(
            (
                batch_id
                for batch_id in self.raw.batches()
                if batch_id.startswith(LOAD_BATCH_PREFIX)
            ),
            None,
        )
        for table in (self.quarantine, self.history):
            if table.last_batch not in (None, committed_batch_id):
                if self.raw.exists:
                    # Bump the raw table's version so the uncommitted load fails if it is still running.
                    self.raw.discard(table.last_batch)
                table.discard(table.last_batch)
        return self.history.read() if committed_batch_id else None

    def store(
        self,
        validated_df: DataFrame,
        run: Run,
        origin: str = "bulk",
        file_times: bool = False,
    ) -> None:
        """Write validated records, reading and parsing them only once. `origin` fills the history's `batch` column.

        `loaded_at` is the run timestamp, or the source file's modification time if `file_times` is set.
        """
        batch_id = f"{LOAD_BATCH_PREFIX}{uuid.uuid4().hex}"
        audit_cols = {"loaded_at": run.timestamp}
        records_df = (
            _with_file_times(validated_df)
            if file_times
            else validated_df.withColumns(audit_cols)
        )
        with self.raw.append_where(
            records_df, VALID_ROW_CONDITION, [*self.feed.columns, *audit_cols], batch_id
        ) as written_df:
            self.quarantine.append(
                get_rejected_rows(written_df).withColumns(audit_cols), batch_id
            )
            lineage_cols = {"batch": lit(origin), "run_id": lit(run.id)}
            self.history.append(
                count_records_per_file(written_df).withColumns(
                    lineage_cols | audit_cols
                ),
                batch_id,
            )


def load_feed(
    warehouse: Warehouse,
    stage: Stage,
    feed: Feed,
    run: Run,
    file_format: FileFormat = DEFAULT_CSV_FORMAT,
    folder: str | None = None,
    file_times: bool = False,
) -> FeedTables:
    """Load files from `folder` (default: the feed's), skipping paths already ingested by a bulk or streaming load."""
    tables = FeedTables(warehouse, feed)
    loaded_files_df = tables.loaded_files()
    validated_df = file_format.read(
        stage, feed.name if folder is None else folder, feed, loaded_files_df
    )
    if loaded_files_df is None or not validated_df.isEmpty():
        tables.store(validated_df, run, file_times=file_times)
    return tables


def import_raw_tables(
    warehouse: Warehouse, raw: RawTables, feeds: Iterable[Feed]
) -> None:
    """Bootstrap the raw layer from external tables. Re-importing replaces the previous import."""

    def import_feed(feed: Feed) -> None:
        raw.verify(feed)
        FeedTables(warehouse, feed).raw.append(raw.read(feed), "import")

    run_concurrently(warehouse.spark, import_feed, feeds)


def load_feeds(
    warehouse: Warehouse,
    stage: Stage,
    feeds: Iterable[Feed],
    run: Run,
    file_format: FileFormat = DEFAULT_CSV_FORMAT,
) -> list[FeedTables]:
    """Load multiple feeds concurrently."""
    return run_concurrently(
        warehouse.spark,
        lambda feed: load_feed(warehouse, stage, feed, run, file_format),
        feeds,
    )


def _with_file_times(validated_df: DataFrame) -> DataFrame:
    records_df = materialize(validated_df)
    return lookup_join(
        records_df,
        records_df.groupBy("_path").agg(F.max("_modified_at").alias("loaded_at")),
        "_path",
    )
