"""Helpers to start and await streaming queries that write micro-batches to warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.raw import RowStream
from tillhouse.warehouse import Warehouse

POLL_SECONDS = 1

# A streaming DataFrame, or the result of `RawTables.stream`.
Stream = DataFrame | RowStream


def start_foreach_batch(
    source: Stream,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and a batch ID that is stable across replays.

    With a trigger interval such as `every="1 minute"`, the query runs indefinitely. Without one, it processes the
    available data and stops. In both cases, a restart resumes from the checkpoint in the warehouse.
    """
    stream_df, extract_rows = (
        source if isinstance(source, RowStream) else (source, lambda batch_df: batch_df)
    )

    def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a query with a new checkpoint cannot overwrite older batches.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(extract_rows(batch_df), f"{name}-{query_id}-{epoch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(write_batch).trigger(**trigger)
    return writer.start(checkpointLocation=warehouse.checkpoint(name))


def await_all_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
