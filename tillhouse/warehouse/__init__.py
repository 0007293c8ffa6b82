"""Warehouse storage: Parquet tables with atomic commits, grouped into layers."""

from tillhouse.warehouse.catalog import Warehouse
from tillhouse.warehouse.table import (
    ConcurrentWriteError,
    Partitioning,
    Table,
    by_flag,
    by_months,
    by_weeks,
)

__all__ = [
    "ConcurrentWriteError",
    "Partitioning",
    "Table",
    "Warehouse",
    "by_flag",
    "by_months",
    "by_weeks",
]
