SELECT *
FROM raw_products
WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY {{sources/product_recency}}) = 1
