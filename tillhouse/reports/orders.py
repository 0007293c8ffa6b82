"""Reports on orders, order lines and the product catalog."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date

from tillhouse.functions.dates import COMPANY_CALENDAR, Calendar, is_weekend
from tillhouse.functions.keys import all_not_null
from tillhouse.functions.numbers import (
    mean_from_total,
    money_sum,
    percentage,
    safe_divide,
)
from tillhouse.operators.history import build_snapshots
from tillhouse.operators.latest import get_latest_records


def compare_weekend_and_weekday_orders(
    orders: DataFrame, calendar: Calendar = COMPANY_CALENDAR
) -> DataFrame:
    """Compare each store's weekend and weekday orders, using the latest record per order regardless of status."""
    store_order_count = F.sum("n_orders").over(Window.partitionBy("store_id"))
    return (
        get_latest_records(
            orders, "order_id", ("store_id", "order_date", "total_amount")
        )
        .where(calendar.covers("order_date"))
        .groupBy("store_id", is_weekend("order_date").alias("is_weekend"))
        .agg(
            count("*").alias("n_orders"),
            money_sum("total_amount").alias("total_amount"),
            mean_from_total(F.sum("total_amount"), count("total_amount")).alias(
                "avg_amount"
            ),
        )
        .withColumn("order_share_pct", percentage("n_orders", store_order_count))
    )


def compute_line_ratios(order_items: DataFrame) -> DataFrame:
    """Compute each order line's net unit price, price ratio and discount. Zero or null denominators do not raise."""
    gross_amount = col("quantity") * col("unit_price")
    return order_items.select(
        "order_item_id",
        safe_divide("line_total", "quantity").alias("net_unit_price"),
        safe_divide("line_total", gross_amount, default=1.0).alias("price_ratio"),
        percentage(gross_amount - col("line_total"), gross_amount).alias(
            "discount_pct"
        ),
    )


def compute_supplier_margins(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue, cost and margin per supplier and category, using each product's current cost.

    Lines are pre-aggregated to one row per product, so best sellers do not skew the join.
    """
    product_sales = (
        order_items.where(all_not_null("quantity", "line_total"))
        .groupBy("product_id")
        .agg(
            count("*").alias("n_lines"),
            F.sum("line_total").alias("revenue"),
            F.sum(col("quantity").cast("decimal(19,0)")).alias("units"),
        )
    )
    product_costs = get_latest_records(
        products, "product_id", ("supplier_id", "category", "cost")
    ).where(all_not_null("cost"))
    return (
        product_sales.join(product_costs, "product_id")
        .groupBy("supplier_id", "category")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            money_sum("revenue").alias("revenue"),
            F.sum(col("units") * col("cost")).alias("cost_of_goods"),
        )
        .withColumn(
            "margin_pct", percentage(col("revenue") - col("cost_of_goods"), "revenue")
        )
    )


def summarize_catalog_by_category(
    products: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return product counts and the average list price per category, as of the start of each snapshot date."""
    snapshot_times = [datetime.combine(day, time()) for day in snapshot_dates]
    return (
        build_snapshots(
            products,
            "product_id",
            ("category", "unit_price", "is_active"),
            snapshot_times,
        )
        .groupBy(to_date("as_of").alias("as_of"), "category")
        .agg(
            count("*").alias("products"),
            count_if("is_active").alias("active_products"),
            mean_from_total(F.sum("unit_price"), count("unit_price")).alias(
                "avg_unit_price"
            ),
        )
    )
