"""Daily job: stage the weekly sources, build the dimensions and the sales fact, then run data quality checks.

Each model updates its table atomically and derives its state from that table, so an interrupted job can be
completed by rerunning it.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.functions.dates import COMPANY_CALENDAR, Calendar
from tillhouse.models.dim_date import dim_date
from tillhouse.models.dim_store import refresh_dim_store
from tillhouse.models.fact_sales import SALES_DATE_PARTITIONING, refresh_fact_sales
from tillhouse.models.staging import STAGING_VIEWS, StagingView
from tillhouse.quality.checks import (
    Check,
    CheckReport,
    run_checks,
    select_checks,
    store_failures,
)
from tillhouse.quality.suite import STAR_SCHEMA_CHECKS
from tillhouse.run import Run
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import (
    DEPARTMENT,
    STORE_MASTER,
    STORE_METRICS,
    WEEKLY_FEEDS,
    Feed,
)
from tillhouse.sources.raw import RawTables
from tillhouse.warehouse import Warehouse

TEST_RESULTS_TABLE = "audit.test_results"


@dataclass(frozen=True)
class DailyJob:
    """A single run of the daily job.

    `full_refresh` rebuilds the existing dimension and fact tables from scratch. `lookback_days` makes an
    incremental run reprocess that many days before the fact table's latest date.
    """

    warehouse: Warehouse
    raw: RawTables
    run: Run = field(default_factory=Run)
    calendar: Calendar = COMPANY_CALENDAR
    full_refresh: bool = False
    lookback_days: int = 0

    def execute(
        self,
        select: Collection[str] | None = None,
        checks: Sequence[Check] = STAR_SCHEMA_CHECKS,
    ) -> CheckReport:
        """Build the selected models, then check them and their staged sources. Failed checks cause no rollback."""
        built_models = self.build(select)
        staged = {
            feed.table: model.name
            for model in built_models
            if model.layer == "staging"
            for feed in model.feeds
        }
        return self.check(
            select_checks(checks, [*staged, *(model.name for model in built_models)]),
            staged=staged,
        )

    def build(self, select: Collection[str] | None = None) -> list["Model"]:
        """Build all models, or only those matching the model or folder names in `select`."""
        spark = self.warehouse.spark
        selected_models = select_models(select)
        run_concurrently(
            spark,
            self.raw.verify,
            {feed for model in selected_models for feed in model.feeds},
        )
        for step in BUILD_ORDER:
            step_models = [model for model in step if model in selected_models]
            run_concurrently(
                spark, lambda model: model.build(self, model.table), step_models
            )
        return selected_models

    def check(
        self,
        checks: Sequence[Check] = STAR_SCHEMA_CHECKS,
        keep_failures: bool = False,
        staged: Mapping[str, str] | None = None,
    ) -> CheckReport:
        """Run checks and append their results to `audit.test_results`, optionally storing the failing rows.

        `staged` maps source tables to their newly built staging views. A check defined on both is evaluated once.
        """
        view_checks = {
            check: replace(check, model=(staged or {}).get(check.model))
            for check in checks
        }
        resolved_checks = {
            check: view_check if view_check in checks else check
            for check, view_check in view_checks.items()
        }
        models = self._read_models(
            {model for check in checks for model, _ in check.inputs}
        )
        failure_counts = run_checks(
            list(dict.fromkeys(resolved_checks.values())), models
        ).failures
        report = CheckReport(
            {check: failure_counts[resolved_checks[check]] for check in checks}
        )
        results_df = report.to_frame(self.warehouse.spark).coalesce(1)
        audit_df = results_df.withColumns(
            {"run_id": lit(self.run.id), "checked_at": self.run.timestamp}
        )
        self.warehouse.table(TEST_RESULTS_TABLE).append(audit_df)
        if keep_failures:
            store_failures(self.warehouse, checks, models)
        return report

    def _read_models(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Read the named sources and models. Staging views missing from the catalog are computed from raw data."""
        dfs_by_name = {
            feed.table: self.raw.read(feed)
            for feed in WEEKLY_FEEDS
            if feed.table in names
        }
        for view, model in zip(STAGING_VIEWS, STAGING_MODELS):
            if view.name in names:
                is_published = self.warehouse.has_view(model.table)
                df = (
                    self.warehouse.view(model.table)
                    if is_published
                    else view.of(self.raw.read(view.feed))
                )
                dfs_by_name[view.name] = df.toDF(*map(str.lower, df.columns))
        tables = {
            model.name: self.warehouse.table(model.table)
            for model in MART_MODELS
            if model.name in names
        }
        return dfs_by_name | {
            name: table.read() for name, table in tables.items() if table.exists
        }


class Model(NamedTuple):
    """A star schema view or table, with its input feeds and build function."""

    layer: str
    name: str
    feeds: tuple[Feed, ...]
    build: Callable[[DailyJob, str], None]

    @property
    def table(self) -> str:
        """The model's qualified name in the warehouse."""
        return f"{self.layer}.{self.name}"

    @property
    def selectors(self) -> set[str]:
        """The selectors that match this model: its own name and its folder names."""
        mart_selectors = (
            set() if self.layer == "staging" else {"marts", f"marts.{self.layer}"}
        )
        return {self.name, self.layer, *mart_selectors}


def _make_staging_model(view: StagingView) -> Model:
    return Model(
        "staging",
        view.name,
        (view.feed,),
        lambda job, _: view.publish(job.warehouse, job.raw),
    )


def _build_dim_date(job: DailyJob, name: str) -> None:
    job.warehouse.table(name).overwrite(
        dim_date(job.warehouse.spark, job.run, job.calendar)
    )


def _build_dim_store(job: DailyJob, name: str) -> None:
    refresh_dim_store(job.warehouse.table(name), job.raw, job.run, job.full_refresh)


def _build_fact_sales(job: DailyJob, name: str) -> None:
    table = job.warehouse.table(name, SALES_DATE_PARTITIONING)
    refresh_fact_sales(
        table, job.raw, job.run, job.calendar, job.full_refresh, job.lookback_days
    )


STAGING_MODELS = tuple(map(_make_staging_model, STAGING_VIEWS))
DIM_DATE = Model("dim", "dim_date", (), _build_dim_date)
DIM_STORE = Model("dim", "dim_store", (DEPARTMENT, STORE_MASTER), _build_dim_store)
FACT_SALES = Model("fact", "fact_sales", (DEPARTMENT, STORE_METRICS), _build_fact_sales)
MART_MODELS = (DIM_DATE, DIM_STORE, FACT_SALES)
MODELS = (*STAGING_MODELS, *MART_MODELS)

# Models in the same step are independent and are built concurrently.
BUILD_ORDER = ((*STAGING_MODELS, DIM_DATE), (DIM_STORE, FACT_SALES))


def select_models(select: Collection[str] | None) -> list[Model]:
    """Return the models matching the given model names or folders (staging, marts, dim or fact)."""
    if select is None:
        return list(MODELS)
    if unknown := set(select).difference(*(model.selectors for model in MODELS)):
        raise ValueError(f"There is no model or folder named {sorted(unknown)}.")
    return [model for model in MODELS if model.selectors.intersection(select)]
