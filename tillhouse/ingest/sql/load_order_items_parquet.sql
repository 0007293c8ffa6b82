SELECT * REPLACE (TIMESTAMP '2023-02-01 05:00:00' AS loaded_at)
FROM raw_order_items
WHERE greatest(length(order_item_id), length(order_id), length(product_id), 0) <= 50
