"""The order line fact table: order lines enriched with the current attributes of their related entities."""

from pyspark.sql import DataFrame

from tillhouse.functions.dates import COMPANY_CALENDAR, Calendar
from tillhouse.operators.latest import get_latest_records
from tillhouse.operators.skew import build_hot_key_filters, salted_join_with_hot_keys
from tillhouse.quality.checks import CheckReport, NotNull, Unique, run_checks
from tillhouse.sources.feeds import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    SUPPLIERS,
    Feed,
)
from tillhouse.sources.raw import RawTables
from tillhouse.warehouse import Warehouse, by_weeks

MODEL = "fact_order_lines"
TABLE = f"fact.{MODEL}"
CHECKS = (NotNull(MODEL, "order_item_id"), Unique(MODEL, "order_item_id"))


def fact_order_lines(
    reader: RawTables, calendar: Calendar = COMPANY_CALENDAR
) -> DataFrame:
    """Return one row per order line. Lines with a null or unmatched foreign key are kept with null attributes.

    Orders and products are enriched first, so order lines, by far the largest table, are joined only twice.
    """

    def read_latest_with_lookups(
        feed: Feed, *columns: str, **lookups: DataFrame
    ) -> DataFrame:
        """Select `columns` from the latest record per ID and join each lookup on its foreign key."""
        change_log_df = reader.read(feed)
        latest_df = get_latest_records(
            change_log_df, feed.id_column, [*columns, *lookups]
        )
        for join_key, is_hot in zip(
            lookups,
            build_hot_key_filters(change_log_df, list(lookups)) if lookups else (),
        ):
            latest_df = salted_join_with_hot_keys(
                latest_df, lookups[join_key], join_key, is_hot
            )
        return latest_df

    customers_df = read_latest_with_lookups(CUSTOMERS, "state").withColumnRenamed(
        "state", "customer_state"
    )
    orders_df = read_latest_with_lookups(
        ORDERS,
        "order_date",
        "order_status",
        customer_id=customers_df,
        store_id=read_latest_with_lookups(STORES, "region"),
    )
    products_df = read_latest_with_lookups(
        PRODUCTS,
        "category",
        supplier_id=read_latest_with_lookups(SUPPLIERS, "supplier_name"),
    )
    return read_latest_with_lookups(
        ORDER_ITEMS,
        "quantity",
        "line_total",
        order_id=orders_df,
        product_id=products_df,
    ).select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "line_total",
        "order_date",
        calendar.date_key("order_date").alias("date_key"),
        "order_status",
        "customer_id",
        "store_id",
        "customer_state",
        "region",
        "category",
        "supplier_name",
    )


def build_fact_order_lines(
    warehouse: Warehouse, reader: RawTables, calendar: Calendar = COMPANY_CALENDAR
) -> CheckReport:
    """Rebuild `fact.fact_order_lines` and check that its primary key is non-null and unique."""
    table = warehouse.table(TABLE, by_weeks("order_date"))
    table.overwrite(fact_order_lines(reader, calendar))
    return run_checks(CHECKS, {MODEL: table.read()})
