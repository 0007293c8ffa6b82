"""Job run context and audit columns."""

import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tillhouse.functions.dates import time_literal


@dataclass(frozen=True)
class Run:
    """The timestamp and ID shared by all writes in a run, keeping its tables consistent.

    All warehouse timestamps are timezone-naive. The run time defaults to the current time in UTC.
    """

    time: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )
    id: str = field(default_factory=lambda: str(uuid.uuid4()))

    @property
    def timestamp(self) -> Column:
        """The run time as a column."""
        return time_literal(self.time)

    @property
    def batch(self) -> str:
        """The batch name that tables record for this run. Batch names sort by run time."""
        return f"run-{self.time.isoformat(timespec='microseconds')}"


def with_audit_times(df: DataFrame, run: Run) -> DataFrame:
    """Set `created_at` and `updated_at` to the run time."""
    return df.withColumns({"created_at": run.timestamp, "updated_at": run.timestamp})


def with_audit_columns(df: DataFrame, run: Run) -> DataFrame:
    """Add the audit timestamps and `run_id` for the given run."""
    return with_audit_times(df, run).withColumn("run_id", lit(run.id))
