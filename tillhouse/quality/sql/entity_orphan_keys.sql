WITH orphans(child_table, column_name, key_value) AS (
    SELECT 'raw_orders', 'customer_id', customer_id FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'raw_orders', 'store_id', store_id FROM raw_orders ANTI JOIN raw_stores USING (store_id)
    UNION ALL SELECT 'raw_order_items', 'order_id', order_id FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'raw_order_items', 'product_id', product_id
    FROM raw_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'raw_products', 'supplier_id', supplier_id
    FROM raw_products ANTI JOIN raw_suppliers USING (supplier_id)
)
SELECT *, count(*) AS n_records FROM orphans WHERE key_value IS NOT NULL GROUP BY ALL
