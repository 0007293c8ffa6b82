SELECT *
FROM raw_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {{sources/order_recency}}) = 1
