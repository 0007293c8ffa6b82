"""Data quality check definitions for the warehouse."""

from tillhouse.quality.checks import NotNull, Relationship, Unique


def _build_not_null_checks(model: str, *columns: str) -> list[NotNull]:
    return [NotNull(model, column) for column in columns]


SOURCE_CHECKS = (
    *_build_not_null_checks("raw_department", "store", "dept", "date"),
    *_build_not_null_checks("raw_store_master", "store"),
    Unique("raw_store_master", "store"),
    *_build_not_null_checks("raw_store_metrics", "store", "date"),
)

MODEL_CHECKS = (
    *_build_not_null_checks("stg_department", "store", "dept", "date"),
    *_build_not_null_checks("stg_stores", "store"),
    Unique("stg_stores", "store"),
    *_build_not_null_checks("stg_fact", "store", "date"),
    *_build_not_null_checks("dim_date", "date_key"),
    Unique("dim_date", "date_key"),
    *_build_not_null_checks("dim_store", "store_key", "store_id", "dept_id"),
    *_build_not_null_checks("fact_sales", "store", "dept", "date"),
    Relationship("fact_sales", "date_key", "dim_date", "date_key"),
)

STAR_SCHEMA_CHECKS = (*SOURCE_CHECKS, *MODEL_CHECKS)

# Merges reject duplicate keys, so this check is only needed after a non-merge load.
STORE_KEY_UNIQUE_CHECK = Unique("dim_store", "store_key")

ENTITY_RELATIONSHIPS = (
    Relationship("raw_orders", "customer_id", "raw_customers", "customer_id"),
    Relationship("raw_orders", "store_id", "raw_stores", "store_id"),
    Relationship("raw_order_items", "order_id", "raw_orders", "order_id"),
    Relationship("raw_order_items", "product_id", "raw_products", "product_id"),
    Relationship("raw_products", "supplier_id", "raw_suppliers", "supplier_id"),
)
