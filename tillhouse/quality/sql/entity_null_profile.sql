WITH filled AS (
    SELECT 'raw_customers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_customers
    UNION ALL BY NAME SELECT 'raw_products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_products
    UNION ALL BY NAME SELECT 'raw_stores' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_stores
    UNION ALL BY NAME SELECT 'raw_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_orders
    UNION ALL BY NAME
    SELECT 'raw_order_items' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_order_items
    UNION ALL BY NAME SELECT 'raw_suppliers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_suppliers
)
SELECT table_name, column_name, row_count, row_count - present AS null_count,
    CASE WHEN row_count = 0 THEN 0 ELSE 100 * null_count / row_count END AS null_pct,
    CASE WHEN null_count = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present)
