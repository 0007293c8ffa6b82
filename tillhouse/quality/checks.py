"""Declarative column-level data quality checks, evaluated together in a single Spark query."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.keys import all_not_null
from tillhouse.operators.latest import find_duplicate_keys
from tillhouse.session import run_concurrently, create_summary_df, union_all
from tillhouse.warehouse import Warehouse

logger = logging.getLogger(__name__)

Models = Mapping[str, DataFrame]
RESULT_SCHEMA = (
    "model string, column_name string, test string, failures bigint, status string"
)


@dataclass(frozen=True)
class Check(ABC):
    """A validation rule for one column of a model. Each failing row counts as `failures_per_row` failures."""

    test: ClassVar[str]
    failures_per_row: ClassVar[str] = "n_records"
    model: str
    column: str

    @property
    def name(self) -> str:
        """The identifier used in logs and as the name of the check's failures table."""
        return f"{self.test}_{self.model}_{self.column}"

    @property
    def inputs(self) -> list[tuple[str, str]]:
        """The (model, column) pairs that the check reads."""
        return [(self.model, self.column)]

    @abstractmethod
    def failing_rows(self, models: Models) -> DataFrame:
        """Return the rule's violations, with `n_records` giving the number of model rows each one represents."""


@dataclass(frozen=True)
class NotNull(Check):
    """Fails for each row in which the column is null."""

    test = "not_null"

    def failing_rows(self, models: Models) -> DataFrame:
        nulls_df = models[self.model].where(col(self.column).isNull())
        return nulls_df.withColumn("n_records", lit(1).cast("bigint"))


@dataclass(frozen=True)
class Unique(Check):
    """Fails once for each duplicated value. Nulls are ignored."""

    test = "unique"
    failures_per_row = "1"

    def failing_rows(self, models: Models) -> DataFrame:
        return find_duplicate_keys(models[self.model], self.column)


@dataclass(frozen=True)
class Relationship(Check):
    """Referential integrity check: fails for each row with no match in the parent column. Nulls are ignored."""

    test = "relationships"
    parent: str
    parent_column: str

    @property
    def inputs(self) -> list[tuple[str, str]]:
        return [(self.model, self.column), (self.parent, self.parent_column)]

    def failing_rows(self, models: Models) -> DataFrame:
        child_df = models[self.model].where(col(self.column).isNotNull())
        key_counts_df = child_df.groupBy(self.column).agg(
            F.count("*").alias("n_records")
        )
        parent_keys_df = (
            models[self.parent]
            .select(col(self.parent_column).alias(self.column))
            .distinct()
        )
        return key_counts_df.join(parent_keys_df, self.column, "left_anti")


@dataclass(frozen=True)
class CheckReport:
    """Failure counts per check. The count is None if the check's model or column is missing."""

    failures: Mapping[Check, int | None]

    @property
    def failed(self) -> list[Check]:
        """The checks that did not pass."""
        return [check for check, count in self.failures.items() if count != 0]

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return not self.failed

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per check, with a status of pass, fail or error."""
        records = [
            {
                "model": check.model,
                "column_name": check.column,
                "test": check.test,
                "failures": count,
                "status": {0: "pass", None: "error"}.get(count, "fail"),
            }
            for check, count in self.failures.items()
        ]
        return create_summary_df(spark, records, RESULT_SCHEMA)


def select_checks(
    checks: Iterable[Check],
    models: Collection[str] | None = None,
    tests: Collection[str] | None = None,
) -> list[Check]:
    """Filter checks by model, test type, or both."""
    return [
        check
        for check in checks
        if (models is None or check.model in models)
        and (tests is None or check.test in tests)
    ]


def run_checks(checks: Sequence[Check], models: Models) -> CheckReport:
    """Count failures for every check without failing fast. A model's not-null checks share one scan."""
    check_ids = {
        check: check_id
        for check_id, check in enumerate(checks)
        if _is_runnable(check, models)
    }
    null_checks = [check for check in check_ids if isinstance(check, NotNull)]
    failure_dfs = [
        _select_failures(check, check_ids[check], models)
        for check in check_ids
        if check not in null_checks
    ]
    for model in dict.fromkeys(check.model for check in null_checks):
        columns_by_check_id = {
            check_ids[check]: check.column
            for check in select_checks(null_checks, [model])
        }
        failure_dfs.append(_select_null_failures(models[model], columns_by_check_id))
    failure_counts = (
        dict(union_all(failure_dfs).groupBy("number").sum("failures").collect())
        if failure_dfs
        else {}
    )
    report = CheckReport(
        {
            check: (
                failure_counts.get(check_ids[check], 0) if check in check_ids else None
            )
            for check in checks
        }
    )
    if not report.passed:
        failed_names = ", ".join(check.name for check in report.failed)
        logger.warning(
            "%d of %d checks did not pass: %s",
            len(report.failed),
            len(checks),
            failed_names,
        )
    return report


def store_failures(
    warehouse: Warehouse, checks: Sequence[Check], models: Models
) -> None:
    """Write each check's failing rows to `failures.<check name>`, overwriting results from earlier runs."""

    def write_failures(check: Check) -> None:
        warehouse.table(f"failures.{check.name}").overwrite(check.failing_rows(models))

    run_concurrently(
        warehouse.spark,
        write_failures,
        [check for check in checks if _is_runnable(check, models)],
    )


def _is_runnable(check: Check, models: Models) -> bool:
    return all(
        model in models and column in models[model].columns
        for model, column in check.inputs
    )


def _select_failures(check: Check, check_id: int, models: Models) -> DataFrame:
    return check.failing_rows(models).selectExpr(
        f"{check_id} AS number", f"{check.failures_per_row} AS failures"
    )


def _select_null_failures(
    df: DataFrame, columns_by_check_id: Mapping[int, str]
) -> DataFrame:
    stack_args = ", ".join(
        f"{check_id}, int(`{column}` IS NULL)"
        for check_id, column in columns_by_check_id.items()
    )
    # Predicate pushdown lets the scan skip row groups whose statistics show no nulls.
    nulls_df = df.where(~all_not_null(*columns_by_check_id.values()))
    return nulls_df.selectExpr(
        f"stack({len(columns_by_check_id)}, {stack_args}) AS (number, failures)"
    )
