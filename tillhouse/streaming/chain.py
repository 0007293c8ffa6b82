"""End-to-end streaming pipeline from sales files to the raw table to weekly store totals."""

from tillhouse.sources.csv_format import CsvFormat
from tillhouse.sources.feeds import DEPARTMENT
from tillhouse.sources.raw import RawTables
from tillhouse.sources.stage import Stage
from tillhouse.streaming.batches import await_all_streams
from tillhouse.streaming.loads import start_loads
from tillhouse.streaming.sales import start_store_week_totals
from tillhouse.warehouse import Warehouse

DATE_DETECTING_CSV_FORMAT = CsvFormat(detect_dates=True)


def run_sales_pipeline(
    warehouse: Warehouse,
    stage: Stage,
    file_format: CsvFormat = DATE_DETECTING_CSV_FORMAT,
    every: str | None = None,
) -> None:
    """Ingest and aggregate the available sales files, or run indefinitely if `every` sets a trigger interval.

    The totals stream from the raw table, so they also include imports and bulk loads. Rows use their source file's
    timestamp, so the newer file takes precedence regardless of load order. The next call resumes from the checkpoints.
    """
    load_queries = start_loads(
        warehouse, stage, [DEPARTMENT], file_format, every, file_times=True
    )
    if every is None:
        await_all_streams(*load_queries)
    sales = RawTables(warehouse.spark, warehouse.root).stream(DEPARTMENT)
    await_all_streams(
        *load_queries, start_store_week_totals(warehouse, sales, every=every)
    )
