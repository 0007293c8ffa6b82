"""The command line: `tillhouse load | watch | build | test | compact | report`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tillhouse.functions.dates import COMPANY_CALENDAR, Calendar
from tillhouse.ingest.loader import load_feeds
from tillhouse.ingest.reports import run_summary
from tillhouse.learning import queries as fits
from tillhouse.plans.daily import DailyJob
from tillhouse.quality import queries as audits
from tillhouse.quality.checks import CheckReport, select_checks
from tillhouse.quality.suite import STAR_SCHEMA_CHECKS
from tillhouse.reports import queries as reports
from tillhouse.run import Run
from tillhouse.session import get_session, union_all
from tillhouse.sources.csv_format import CsvFormat
from tillhouse.sources.feeds import ALL_FEEDS, ENTITY_FEEDS, Feed
from tillhouse.sources.json_format import JsonFormat
from tillhouse.sources.parquet_format import ParquetFormat
from tillhouse.sources.raw import RawTables
from tillhouse.sources.stage import FolderStage
from tillhouse.streaming.batches import await_all_streams
from tillhouse.streaming.loads import load_status, start_loads
from tillhouse.warehouse import Warehouse

Command = Callable[[SparkSession, argparse.Namespace], CheckReport | None]

# Views name their folders by a glob, in which Spark would seek a file sink's log and print a stack trace.
IGNORE_SINK_METADATA_CONF = {
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"
}

FEEDS = {feed.name: feed for feed in ALL_FEEDS}
REPORTS = {
    name: function
    for module in (reports, fits, audits)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a data test did not pass."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = get_session(options.master, IGNORE_SINK_METADATA_CONF)
    tested = options.command(spark, options)
    if tested is None:
        return 0
    tested.to_frame(spark).show(len(tested.failures), truncate=False)
    return 0 if tested.passed else 1


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the stage's new files into the raw layer."""
    formats = {
        "csv": CsvFormat(detect_dates=options.detect_dates),
        "json": JsonFormat(),
        "parquet": ParquetFormat(),
    }
    stage = FolderStage(spark, options.stage)
    run = Run()
    loads = load_feeds(
        _create_warehouse(spark, options),
        stage,
        _get_selected_feeds(options),
        run,
        formats[options.format],
    )
    union_all(run_summary(tables, run) for tables in loads).show(truncate=False)


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load CSV files continuously as they arrive."""
    warehouse = _create_warehouse(spark, options)
    stage = FolderStage(spark, options.stage)
    feeds = _get_selected_feeds(options)
    await_all_streams(
        *start_loads(
            warehouse,
            stage,
            feeds,
            CsvFormat(detect_dates=options.detect_dates),
            options.every,
        )
    )
    load_status(warehouse, feeds).show(truncate=False)


def build(spark: SparkSession, options: argparse.Namespace) -> CheckReport:
    """Build and test the star schema."""
    calendar = Calendar(
        options.first_day, options.last_day, True, options.fiscal_start_month
    )
    warehouse = _create_warehouse(spark, options)
    job = DailyJob(
        warehouse,
        _create_raw_tables(warehouse, options),
        Run(),
        calendar,
        options.full_refresh,
        options.lookback_days,
    )
    return job.execute(options.select)


def test(spark: SparkSession, options: argparse.Namespace) -> CheckReport:
    """Run the declared data tests."""
    warehouse = _create_warehouse(spark, options)
    checks = select_checks(STAR_SCHEMA_CHECKS, options.models, options.tests)
    return DailyJob(warehouse, _create_raw_tables(warehouse, options)).check(
        checks, options.store_failures
    )


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Gather the many small folders of often appended tables."""
    for name in options.tables:
        _create_warehouse(spark, options).table(name).compact()


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report, a fitted model or an audit over raw tables."""
    job = REPORTS[options.name]
    dated = (
        {"as_of": options.as_of} if "as_of" in inspect.signature(job).parameters else {}
    )
    result = job(spark, options.raw, **dated)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.schema_prefix)


def _create_raw_tables(warehouse: Warehouse, options: argparse.Namespace) -> RawTables:
    return RawTables(warehouse.spark, options.raw or warehouse.root)


def _get_selected_feeds(options: argparse.Namespace) -> list[Feed]:
    return [FEEDS[name] for name in dict.fromkeys(options.feeds)]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail data warehouse on PySpark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if Spark's own settings do not name it"
    )
    commands = parser.add_subparsers(required=True)

    def add(command: Command, uses_warehouse: bool = True) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        if uses_warehouse:
            options.add_argument(
                "--warehouse", required=True, help="the warehouse's root folder"
            )
            options.add_argument(
                "--schema-prefix",
                default="",
                help="keeps warehouses apart in one catalog",
            )
        return options

    loading = add(load)
    watching = add(watch)
    building = add(build)
    testing = add(test)
    for options, feeds in ((loading, ALL_FEEDS), (watching, ENTITY_FEEDS)):
        options.add_argument(
            "--stage",
            required=True,
            help="the folder with one subfolder of deliveries per feed",
        )
        options.add_argument(
            "--feeds", nargs="+", choices=FEEDS, default=[feed.name for feed in feeds]
        )
        options.add_argument(
            "--detect-dates",
            action="store_true",
            help="accept zones, epochs and more layouts",
        )
    loading.add_argument("--format", choices=("csv", "json", "parquet"), default="csv")
    watching.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute'; else catch up and end",
    )

    for options in (building, testing):
        options.add_argument(
            "--raw",
            help="a folder of raw tables to read in place of the warehouse's raw layer",
        )
    building.add_argument(
        "--select",
        nargs="+",
        help="models, or the folders staging, marts, dim and fact",
    )
    building.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the tables from all source rows",
    )
    building.add_argument(
        "--lookback-days",
        type=int,
        default=0,
        help="read again this many days of stored sales",
    )
    building.add_argument(
        "--first-day", type=date.fromisoformat, default=COMPANY_CALENDAR.start
    )
    building.add_argument(
        "--last-day", type=date.fromisoformat, default=COMPANY_CALENDAR.last_day
    )
    building.add_argument(
        "--fiscal-start-month", type=int, default=COMPANY_CALENDAR.fiscal_start_month
    )
    testing.add_argument(
        "--models",
        nargs="+",
        choices=sorted({check.model for check in STAR_SCHEMA_CHECKS}),
    )
    testing.add_argument(
        "--tests",
        nargs="+",
        choices=sorted({check.test for check in STAR_SCHEMA_CHECKS}),
    )
    testing.add_argument(
        "--store-failures", action="store_true", help="keep the failing rows in tables"
    )

    add(compact).add_argument("tables", nargs="+", help="names such as raw.raw_orders")
    reporting = add(report, uses_warehouse=False)
    reporting.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    reporting.add_argument(
        "--raw", required=True, help="a warehouse, or a folder of raw tables"
    )
    day_help = "the day that freshness, forecasts and the catalogue's history refer to; by default today"
    reporting.add_argument(
        "--as-of", type=date.fromisoformat, default=Run().time.date(), help=day_help
    )
    reporting.add_argument(
        "--output",
        help="a new folder for the whole result; else its first rows are shown",
    )
    return parser
