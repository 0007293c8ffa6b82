"""Streaming ingestion that loads each CSV file into its raw table once, as it arrives."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillhouse.ingest.loader import LOAD_BATCH_PREFIX, DEFAULT_CSV_FORMAT, FeedTables
from tillhouse.ingest.reports import feed_status
from tillhouse.run import Run
from tillhouse.session import union_all
from tillhouse.sources.csv_format import CsvFormat
from tillhouse.sources.feeds import ENTITY_FEEDS, Feed
from tillhouse.sources.stage import Stage, exclude_paths
from tillhouse.streaming.batches import start_foreach_batch
from tillhouse.warehouse import Table, Warehouse


def start_loads(
    warehouse: Warehouse,
    stage: Stage,
    feeds: Iterable[Feed] = ENTITY_FEEDS,
    file_format: CsvFormat = DEFAULT_CSV_FORMAT,
    every: str | None = None,
    file_times: bool = False,
) -> list[StreamingQuery]:
    """Start one query per feed. Each batch writes to the same tables as a bulk load, then updates the feed's status.

    Each batch checks the load history and skips files ingested by other loads or, on replay, by its own earlier
    attempt. With `file_times`, `loaded_at` is the source file's timestamp instead of the ingestion time.
    """

    def start_feed_load(feed: Feed) -> StreamingQuery:
        def load_batch(lines_df: DataFrame, batch_id: str) -> None:
            tables = FeedTables(warehouse, feed)
            if (loaded_files_df := tables.loaded_files()) is not None:
                # A file from an archive can span several batches, so ignore this query's other batches in the history.
                is_same_query = col("batch").startswith(batch_id.rpartition("-")[0])
                lines_df = exclude_paths(
                    lines_df,
                    loaded_files_df.where(~is_same_query | (col("batch") == batch_id)),
                )
            tables.store(file_format.check(lines_df, feed), Run(), batch_id, file_times)
            _status_table(warehouse, feed).overwrite(feed_status(tables))

        return start_foreach_batch(
            stage.stream_csv_lines(feed),
            warehouse,
            f"{LOAD_BATCH_PREFIX}{feed.name}",
            load_batch,
            every,
        )

    return list(map(start_feed_load, feeds))


def load_status(
    warehouse: Warehouse, feeds: Iterable[Feed] = ENTITY_FEEDS
) -> DataFrame:
    """Return each feed's file count, loaded and rejected row counts, and latest file time as of its last batch."""
    status_tables = {feed: _status_table(warehouse, feed) for feed in feeds}
    return union_all(
        table.read() if table.exists else feed_status(FeedTables(warehouse, feed))
        for feed, table in status_tables.items()
    )


def _status_table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.table(f"load_status.{feed.table}")
