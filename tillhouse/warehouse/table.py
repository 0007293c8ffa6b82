"""A versioned Parquet table with atomic commits.

Spark cannot overwrite a directory that it is reading, and an interrupted overwrite destroys the existing
data. Each change is therefore written to a new directory, then published through a small manifest that
lists the directories in the new version. Readers always see a consistent snapshot. Files are never
deleted, so in-flight reads and recomputed tasks remain valid.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillhouse.warehouse.files import FileSystem

PARTITION_COLUMN = "table_partition"
# Maximum partition count at which it is acceptable for every task to write a file to each partition.
SMALL_PARTITION_COUNT = 16


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has modified the table since it was opened."""


class Partitioning(NamedTuple):
    """A partition spec that derives an integer partition value from one column. Cardinality must be low.

    `ordered` means the value is monotonically non-decreasing in the column. `fine` means there are too many partitions
    for every task to write a file to each; only then is it worth shuffling by partition before a write.
    """

    column: str
    expression: str
    ordered: bool = False
    fine: bool = False


def by_months(column: str, months: int = 3) -> Partitioning:
    """Partition a date column into periods of `months`, keyed by first month (e.g. 202210), or 0 for nulls."""
    first_month = f"month(`{column}`) - (month(`{column}`) - 1) % {months}"
    return Partitioning(
        column,
        f"coalesce(year(`{column}`) * 100 + {first_month}, 0)",
        ordered=True,
        fine=months < 3,
    )


def by_weeks(column: str) -> Partitioning:
    """Partition a date column by week, keyed by its Monday (e.g. 20221003), or 0 for nulls."""
    week_start = f"trunc(`{column}`, 'week')"
    partition_expr = f"coalesce(year({week_start}) * 10000L + month({week_start}) * 100 + day({week_start}), 0)"
    return Partitioning(column, partition_expr, ordered=True, fine=True)


def by_flag(column: str) -> Partitioning:
    """Partition by a boolean column: 1 if true, otherwise 0."""
    return Partitioning(column, f"if(`{column}`, 1, 0)")


class PartitionDirectory(NamedTuple):
    """A directory of Parquet files added to one partition by a single write."""

    path: str
    partition: int
    batch: str | None


class Table:
    """A snapshot of a table as of when it was opened, plus the changes made through this instance.

    Only one writer at a time is supported. `before_publish` runs between writing and publishing, and aborts
    the commit if it raises. `after_publish` is called with the table after each commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        before_publish: Callable[[], None] | None = None,
        after_publish: Callable[["Table"], None] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self.version = 0
        self.schema: StructType | None = None
        self.last_batch: str | None = None
        self._folders: list[PartitionDirectory] = []
        self._before_publish = before_publish
        self._after_publish = after_publish
        self._files = FileSystem(spark, path)
        if latest_manifest_name := self._files.last_name(f"{path}/_versions/*.json"):
            self._adopt(self._state(int(latest_manifest_name.removesuffix(".json"))))

    @property
    def exists(self) -> bool:
        """Whether any version has been published."""
        return self.version > 0

    @property
    def partitions(self) -> set[int]:
        """The stored partition values. An unpartitioned table keeps all rows in partition 0."""
        return {directory.partition for directory in self._folders}

    @property
    def location(self) -> str:
        """A path or glob matching exactly the published directories, for readers that accept a single path."""
        self._require()
        paths = ",".join(directory.path for directory in self._folders)
        return (
            f"{self.path}/{paths}"
            if len(self._folders) == 1
            else f"{self.path}/{{{paths}}}"
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits do not affect the result."""
        return self._read(
            directory
            for directory in self._folders
            if partitions is None or directory.partition in partitions
        )

    def read_appended(self, versions: Iterable[int]) -> DataFrame:
        """Read the rows appended by the given versions. Compactions and retried batches contribute no rows.

        Raise `ValueError` if a version updated or deleted rows, since an append-only consumer would miss the change.
        """
        appended = {
            version: self._state(version).get("appended") for version in versions
        }
        if non_append_versions := [
            version for version, directories in appended.items() if directories is None
        ]:
            raise ValueError(
                f"{self.path} was not only appended to in its versions {sorted(non_append_versions)}."
            )
        return self._read(
            PartitionDirectory(*directory)
            for directories in appended.values()
            for directory in directories
        )

    def batches(self) -> Iterator[str]:
        """Return the batch ID of each version that has one, newest first."""
        return filter(
            None,
            (
                self._state(version)["last_batch"]
                for version in range(self.version, 0, -1)
            ),
        )

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of the rows in `df`."""
        if self.partitioning is None:
            return {0}
        return {
            row[0]
            for row in df.selectExpr(self.partitioning.expression).distinct().collect()
        }

    def belongs_in(self, partitions: Collection[int]) -> Column:
        """Return a predicate matching rows that map to one of the given partitions."""
        return expr(self.partitioning.expression if self.partitioning else "0").isin(
            *partitions
        )

    def overwrite(self, df: DataFrame, batch: str | None = None) -> None:
        """Replace all rows, allowing the schema to change."""
        self._publish(df.schema, self._write(df, batch), batch)

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append rows, replacing any earlier append of the same `batch` so that retries are idempotent."""
        df = self._conformed(df)
        self._publish_append(df.schema, self._write(df, batch), batch)

    @contextmanager
    def append_where(
        self, df: DataFrame, condition: str, columns: Iterable[str], batch: str
    ) -> Iterator[DataFrame]:
        """Append the given columns of the rows matching `condition` to an unpartitioned table.

        All rows and columns are written in one pass, then read back from disk and yielded, so callers can reuse an
        expensive result without recomputing or caching it. The append is published when the `with` block exits.
        """
        if self.partitioning is not None:
            raise ValueError(f"{self.path} is partitioned.")
        schema = self._conformed(df.select(*columns)).schema
        dir_name = self._new_folder_name()
        target_path = f"{self.path}/{dir_name}"
        partitioned_df = df.withColumn(PARTITION_COLUMN, expr(f"if({condition}, 0, 1)"))
        partitioned_df.write.parquet(
            target_path, partitionBy=PARTITION_COLUMN, compression="snappy"
        )
        added_dirs = [
            PartitionDirectory(f"{dir_name}/{subdir}", 0, batch)
            for subdir in self._files.names(f"{target_path}/{PARTITION_COLUMN}=0")
        ]
        yield self.spark.read.schema(df.schema).parquet(target_path).drop(
            PARTITION_COLUMN
        )
        self._publish_append(schema, added_dirs, batch)

    def replace(
        self,
        partitions: Collection[int],
        df: DataFrame,
        batch: str | None = None,
        copied: DataFrame | None = None,
    ) -> None:
        """Atomically drop the given partitions and add the rows of `df`, which may belong to any partition.

        `copied` holds the rows to retain from those partitions. They are not shuffled if the partition count is small.
        """
        df = self._conformed(df)
        copied = copied and self._conformed(copied)
        if copied and len(partitions) > SMALL_PARTITION_COUNT:
            df, copied = df.union(copied), None
        retained_dirs = [
            directory
            for directory in self._folders
            if directory.partition not in partitions
        ]
        self._publish(
            df.schema, retained_dirs + self._write(df, batch, copied=copied), batch
        )

    def discard(self, batch: str) -> None:
        """Roll back an appended batch."""
        retained_dirs = self._other_batches(batch)
        self._publish(
            self.schema,
            retained_dirs,
            None,
            appended=() if retained_dirs == self._folders else None,
        )

    def compact(self) -> None:
        """Compact many small writes into one, excluding the last batch because it may still be retried."""
        older_dirs = self._other_batches(self.last_batch)
        last_batch_dirs = [
            directory
            for directory in self._folders
            if self.last_batch and directory.batch == self.last_batch
        ]
        compacted_dirs = self._write(self._read(older_dirs), None, rebalance=True)
        self._publish(
            self.schema, compacted_dirs + last_batch_dirs, self.last_batch, appended=()
        )

    def _read(self, directories: Iterable[PartitionDirectory]) -> DataFrame:
        self._require()
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{directory.path}" for directory in directories)
        )

    def _require(self) -> None:
        if not self.exists:
            raise FileNotFoundError(f"No table has been published at {self.path}.")

    def _conformed(self, df: DataFrame) -> DataFrame:
        if not self.exists:
            return df
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"The rows have columns {dict(df.dtypes)}, but {self.path} has {expected_dtypes}."
            )
        return (
            df if df.columns == list(expected_dtypes) else df.select(*expected_dtypes)
        )

    def _other_batches(self, batch: str | None) -> list[PartitionDirectory]:
        return [
            directory
            for directory in self._folders
            if batch is None or directory.batch != batch
        ]

    def _new_folder_name(self) -> str:
        return f"v{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def _publish_append(
        self,
        schema: StructType,
        added_dirs: list[PartitionDirectory],
        batch: str | None,
    ) -> None:
        retained_dirs = self._other_batches(batch)
        self._publish(
            schema,
            retained_dirs + added_dirs,
            batch,
            appended=added_dirs if retained_dirs == self._folders else (),
        )

    def _publish(
        self,
        schema: StructType,
        directories: list[PartitionDirectory],
        batch: str | None,
        appended: Collection[PartitionDirectory] | None = None,
    ) -> None:
        manifest = {
            "version": self.version + 1,
            "schema": schema.jsonValue(),
            "partitioning": self.partitioning,
            "last_batch": batch,
            "folders": directories or [self._write_schema(schema)],
            "appended": appended if self.exists else directories,
        }
        if self._before_publish:
            self._before_publish()
        manifest_name = f"{manifest['version']:012d}.json"
        if not self._files.create_whole(
            f"{self.path}/_versions", manifest_name, json.dumps(manifest)
        ):
            raise ConcurrentWriteError(
                f"{self.path} has changed since version {self.version}; run again."
            )
        self._adopt(manifest)
        if self._after_publish:
            self._after_publish(self)

    def _write(
        self,
        df: DataFrame,
        batch: str | None,
        rebalance: bool = False,
        copied: DataFrame | None = None,
    ) -> list[PartitionDirectory]:
        """Write to a new directory. Rebalancing coalesces small partitions and splits large ones across tasks."""
        dir_name = self._new_folder_name()
        target_path = f"{self.path}/{dir_name}"
        if self.partitioning is None:
            df = df.union(copied) if copied else df
            (df.hint("rebalance") if rebalance else df).write.parquet(
                target_path, compression="snappy"
            )
            return [PartitionDirectory(dir_name, 0, batch)]
        partitioned_df = df.withColumn(
            PARTITION_COLUMN, expr(self.partitioning.expression)
        )
        if rebalance or self.partitioning.fine:
            partitioned_df = partitioned_df.hint("rebalance", PARTITION_COLUMN)
        if copied:
            partitioned_df = partitioned_df.union(
                copied.withColumn(PARTITION_COLUMN, expr(self.partitioning.expression))
            )
        partitioned_df.write.parquet(
            target_path, partitionBy=PARTITION_COLUMN, compression="snappy"
        )
        subdirs = self._files.names(f"{target_path}/{PARTITION_COLUMN}=*")
        return [
            PartitionDirectory(f"{dir_name}/{subdir}", int(subdir.split("=")[1]), batch)
            for subdir in subdirs
        ]

    def _write_schema(self, schema: StructType) -> PartitionDirectory:
        """Write a schema-only Parquet directory so that `location` is readable even for an empty table."""
        dir_name = self._new_folder_name()
        self.spark.read.schema(schema).parquet().write.parquet(
            f"{self.path}/{dir_name}"
        )
        return PartitionDirectory(dir_name, 0, None)

    def _state(self, version: int) -> dict:
        return json.loads(
            self._files.read_text(f"{self.path}/_versions/{version:012d}.json")
        )

    def _adopt(self, manifest: dict) -> None:
        self.version = manifest["version"]
        self.schema = StructType.fromJson(manifest["schema"])
        self.partitioning = (
            Partitioning(*manifest["partitioning"])
            if manifest["partitioning"]
            else None
        )
        self.last_batch = manifest["last_batch"]
        self._folders = [
            PartitionDirectory(*directory) for directory in manifest["folders"]
        ]
