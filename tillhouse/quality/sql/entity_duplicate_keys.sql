WITH counted(table_name, key_value, n_records, n_versions) AS (
    SELECT 'raw_customers', customer_id, count(*), count(DISTINCT r)
    FROM (SELECT * EXCLUDE (loaded_at) FROM raw_customers) r GROUP BY ALL
    UNION ALL SELECT 'raw_products', product_id, count(*), count(DISTINCT r)
    FROM (SELECT * EXCLUDE (loaded_at) FROM raw_products) r GROUP BY ALL
    UNION ALL SELECT 'raw_stores', store_id, count(*), count(DISTINCT r)
    FROM (SELECT * EXCLUDE (loaded_at) FROM raw_stores) r GROUP BY ALL
    UNION ALL SELECT 'raw_orders', order_id, count(*), count(DISTINCT r)
    FROM (SELECT * EXCLUDE (loaded_at) FROM raw_orders) r GROUP BY ALL
    UNION ALL SELECT 'raw_order_items', order_item_id, count(*), count(DISTINCT r)
    FROM (SELECT * EXCLUDE (loaded_at) FROM raw_order_items) r GROUP BY ALL
    UNION ALL SELECT 'raw_suppliers', supplier_id, count(*), count(DISTINCT r)
    FROM (SELECT * EXCLUDE (loaded_at) FROM raw_suppliers) r GROUP BY ALL
)
SELECT * FROM counted WHERE key_value IS NOT NULL AND n_records > 1
