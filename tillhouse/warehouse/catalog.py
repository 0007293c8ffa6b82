"""Mapping of warehouse layers to storage directories and Spark catalog schemas."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import make_scratch_path
from tillhouse.warehouse.files import FileSystem
from tillhouse.warehouse.table import Partitioning, Table


@dataclass
class Warehouse:
    """Tables and views named `layer.name`, such as `fact.fact_sales`, under one root folder.

    Every table answers SQL under its name, which shows each change as soon as it is published. Only the `state` layer,
    the streams' own memory, is left out. `schema_prefix` keeps warehouses apart in one catalog (`dev_fact`).
    `before_publish` is given the name of each table whose new files are complete; by raising, it stops
    the job and leaves that table as it was.
    """

    spark: SparkSession
    root: str
    schema_prefix: str = ""
    before_publish: Callable[[str], None] | None = None

    def __post_init__(self) -> None:
        self.root = FileSystem(self.spark, self.root).qualified(self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse with a unique schema prefix in the session's shared directory."""
        return cls(
            spark,
            make_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        """Open a table. `partitioning` applies only if the table does not exist yet."""
        before_publish = (
            partial(self.before_publish, name) if self.before_publish else None
        )
        after_publish = (
            None if name.startswith("state.") else partial(self._point_name_at, name)
        )
        return Table(
            self.spark,
            f"{self.root}/{name.replace('.', '/')}",
            partitioning,
            before_publish,
            after_publish,
        )

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored alongside the tables it writes."""
        return f"{self.root}/streams/{stream_name}"

    def create_view(self, name: str, query: str) -> None:
        """Create a view in its layer's schema, or alter it atomically so that readers never find it missing."""
        if self.has_view(name):
            self.spark.sql(f"ALTER VIEW {self.schema_prefix}{name} AS {query}")
            return
        layer = name.split(".")[0]
        location = f"{self.root}/{layer}".replace("'", r"\'")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema_prefix}{layer} LOCATION '{location}'"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.schema_prefix}{name} AS {query}")

    def has_view(self, name: str) -> bool:
        """Return whether the view or table exists in the catalog."""
        return self.spark.catalog.tableExists(f"{self.schema_prefix}{name}")

    def view(self, name: str) -> DataFrame:
        """Read a view or table through the catalog, as a SQL user would."""
        return self.spark.table(f"{self.schema_prefix}{name}")

    def expose(self, name: str) -> None:
        """Register a table in this session's catalog. Needed if its last writer used a different catalog."""
        self._point_name_at(name, self.table(name))

    def _point_name_at(self, name: str, table: Table) -> None:
        location = table.location
        columns = ", ".join(f"`{column}`" for column in table.schema.names)
        self.create_view(name, f"SELECT {columns} FROM parquet.`{location}`")
