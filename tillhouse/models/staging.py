"""Staging views that give the weekly sources business column names without changing any rows or values."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillhouse.sources.feeds import DEPARTMENT, STORE_MASTER, STORE_METRICS, Feed
from tillhouse.sources.raw import RawTables
from tillhouse.warehouse import Warehouse


@dataclass(frozen=True)
class StagingView:
    """A view that selects a feed's declared columns and optionally renames them."""

    name: str
    feed: Feed
    renames: Mapping[str, str] = field(default_factory=dict)

    def of(self, raw_df: DataFrame) -> DataFrame:
        """Apply the view's column selection and renames to `raw_df`."""
        return raw_df.select(*self.feed.columns).withColumnsRenamed(dict(self.renames))

    def publish(self, warehouse: Warehouse, reader: RawTables) -> None:
        """Create the view in the staging schema, with the upper-case column names that BI tools expect."""
        select_list = ", ".join(
            f"`{name}` AS `{self.renames.get(name, name).upper()}`"
            for name in self.feed.columns
        )
        warehouse.create_view(
            f"staging.{self.name}", reader.select_sql(self.feed, select_list, warehouse)
        )


STG_DEPARTMENT = StagingView("stg_department", DEPARTMENT)
STG_STORES = StagingView(
    "stg_stores", STORE_MASTER, {"type": "store_type", "size": "store_size"}
)
STG_FACT = StagingView("stg_fact", STORE_METRICS)
STAGING_VIEWS = (STG_DEPARTMENT, STG_STORES, STG_FACT)
