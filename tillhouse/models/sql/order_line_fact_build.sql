WITH customers AS (
    FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {{sources/customer_recency}}) = 1
),
stores AS (
    FROM raw_stores QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY {{sources/store_recency}}) = 1
),
suppliers AS (
    FROM raw_suppliers QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY {{sources/supplier_recency}}) = 1
)
SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.line_total, o.order_date,
    CASE WHEN o.order_date {{functions/in_calendar}} THEN o.order_date END AS date_key,
    o.order_status, o.customer_id, o.store_id, c.state AS customer_state, st.region, p.category, su.supplier_name
FROM ({{sources/latest_order_items}}) i
LEFT JOIN ({{sources/latest_orders}}) o ON o.order_id = i.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN stores st ON st.store_id = o.store_id
LEFT JOIN ({{sources/latest_products}}) p ON p.product_id = i.product_id
LEFT JOIN suppliers su ON su.supplier_id = p.supplier_id
