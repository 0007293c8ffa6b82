"""Feed schemas. Each feed maps a stage folder to the raw table it is loaded into."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple


class ColumnType(NamedTuple):
    """A Spark SQL type and, for strings, the maximum length in code points accepted on load."""

    sql: str
    max_length: int | None = None


def text(max_length: int | None = None) -> ColumnType:
    """Return a string type with an optional length limit."""
    return ColumnType("string", max_length)


def decimal(precision: int, scale: int) -> ColumnType:
    """Return a decimal type with the given precision and scale."""
    return ColumnType(f"decimal({precision},{scale})")


INTEGER = ColumnType("bigint")
BOOLEAN = ColumnType("boolean")
DATE = ColumnType("date")
TIMESTAMP = ColumnType("timestamp_ntz")
MONEY = decimal(18, 2)


@dataclass(frozen=True, eq=False)
class Feed:
    """A source dataset, with its columns in file order. Its raw table adds `loaded_at`."""

    name: str
    columns: Mapping[str, ColumnType]

    @property
    def table(self) -> str:
        """The name of the raw table."""
        return f"raw_{self.name}"

    @property
    def id_column(self) -> str:
        """The first column, which is the record key for entity feeds."""
        return next(iter(self.columns))

    @property
    def table_schema(self) -> str:
        """The raw table's schema as a DDL string."""
        columns = {**self.columns, "loaded_at": TIMESTAMP}
        return ", ".join(f"`{name}` {dtype.sql}" for name, dtype in columns.items())


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


# Source file schemas: column names, types and string length limits.
DEPARTMENT = Feed(
    "department",
    {
        "store": INTEGER,
        "dept": INTEGER,
        "date": DATE,
        "weekly_sales": MONEY,
        "isholiday": BOOLEAN,
    },
)
# Weekly sales for departments that take part in promotions. This feed has a raw table but no staged files.
PROMO_DEPARTMENT = Feed("promo_department", DEPARTMENT.columns)
STORE_MASTER = Feed("store_master", {"store": INTEGER, "type": text(), "size": INTEGER})
MARKDOWNS = tuple(f"markdown{number}" for number in range(1, 6))
ECONOMIC_FACTORS = ("cpi", "unemployment", "fuel_price", "temperature")
STORE_METRICS = Feed(
    "store_metrics",
    {
        "store": INTEGER,
        "date": DATE,
        "temperature": decimal(5, 2),
        "fuel_price": decimal(5, 3),
        **dict.fromkeys(MARKDOWNS, decimal(10, 2)),
        "cpi": decimal(10, 6),
        "unemployment": decimal(5, 3),
        "isholiday": BOOLEAN,
    },
)
CUSTOMERS = Feed(
    "customers",
    {
        "customer_id": text(50),
        "first_name": text(100),
        "last_name": text(100),
        "email": text(255),
        "phone": text(50),
        "address": text(500),
        "city": text(100),
        "state": text(50),
        "zip_code": text(20),
        "country": text(100),
        "created_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
)
PRODUCTS = Feed(
    "products",
    {
        "product_id": text(50),
        "product_name": text(255),
        "description": text(2000),
        "category": text(100),
        "subcategory": text(100),
        "brand": text(100),
        "unit_price": MONEY,
        "cost": MONEY,
        "supplier_id": text(50),
        "is_active": BOOLEAN,
        "created_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
)
STORES = Feed(
    "stores",
    {
        "store_id": text(50),
        "store_name": text(255),
        "store_type": text(100),
        "address": text(500),
        "city": text(100),
        "state": text(50),
        "zip_code": text(20),
        "country": text(100),
        "region": text(100),
        "district": text(100),
        "manager_name": text(200),
        "open_date": DATE,
        "square_footage": INTEGER,
        "is_active": BOOLEAN,
        "created_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
)
ORDERS = Feed(
    "orders",
    {
        "order_id": text(50),
        "customer_id": text(50),
        "store_id": text(50),
        "order_date": DATE,
        "order_timestamp": TIMESTAMP,
        "order_status": text(50),
        "payment_method": text(50),
        "total_amount": MONEY,
        "discount_amount": MONEY,
        "tax_amount": MONEY,
        "created_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
)
ORDER_ITEMS = Feed(
    "order_items",
    {
        "order_item_id": text(50),
        "order_id": text(50),
        "product_id": text(50),
        "quantity": INTEGER,
        "unit_price": MONEY,
        "discount_percent": decimal(5, 2),
        "line_total": MONEY,
        "created_at": TIMESTAMP,
    },
)
SUPPLIERS = Feed(
    "suppliers",
    {
        "supplier_id": text(50),
        "supplier_name": text(255),
        "contact_name": text(200),
        "contact_email": text(255),
        "contact_phone": text(50),
        "address": text(500),
        "city": text(100),
        "state": text(50),
        "country": text(100),
        "is_active": BOOLEAN,
        "created_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
)

WEEKLY_FEEDS = (DEPARTMENT, STORE_MASTER, STORE_METRICS)
ENTITY_FEEDS = (CUSTOMERS, PRODUCTS, STORES, ORDERS, ORDER_ITEMS, SUPPLIERS)
ALL_FEEDS = (*WEEKLY_FEEDS, *ENTITY_FEEDS)

STORE_WEEK_KEY = ("store", "date")
SERIES_KEY = ("store", "dept")
SALES_KEY = ("store", "dept", "date")
