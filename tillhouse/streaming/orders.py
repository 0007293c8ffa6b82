"""Streaming upserts that maintain the current state of each order directly from incoming CSV files."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.ingest.loader import DEFAULT_CSV_FORMAT
from tillhouse.operators.merge import merge_latest
from tillhouse.session import cached
from tillhouse.sources.checked import get_valid_rows, get_rejected_rows
from tillhouse.sources.csv_format import CsvFormat
from tillhouse.sources.feeds import ORDERS
from tillhouse.sources.stage import Stage
from tillhouse.streaming.batches import start_foreach_batch
from tillhouse.warehouse import Warehouse, by_weeks

CURRENT_ORDERS = "fact.current_orders"
QUARANTINED_ORDERS = "quarantine.current_orders"


def merge_orders(warehouse: Warehouse, orders_df: DataFrame) -> None:
    """Upsert into the current orders table, keeping the most recently updated row for each order."""
    table = warehouse.table(CURRENT_ORDERS, by_weeks("order_date"))
    merge_latest(table, orders_df.select(*ORDERS.columns), "order_id")


def start_current_orders(
    warehouse: Warehouse,
    stage: Stage,
    file_format: CsvFormat = DEFAULT_CSV_FORMAT,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that merges incoming order files, quarantining invalid rows and rows without an order ID."""

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            warehouse.table(QUARANTINED_ORDERS).append(
                get_rejected_rows(batch_df), batch_id
            )
            merge_orders(warehouse, get_valid_rows(batch_df, ORDERS))

    orders_format = replace(file_format, required=(*file_format.required, "order_id"))
    checked_df = orders_format.check(stage.stream_csv_lines(ORDERS), ORDERS)
    return start_foreach_batch(
        checked_df, warehouse, "current_orders", upsert_batch, every
    )
