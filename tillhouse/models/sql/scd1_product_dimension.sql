WITH products AS (FROM raw_products WHERE product_id IS NOT NULL),
first_run AS (FROM products WHERE loaded_at < TIMESTAMP '2022-07-01 06:00:00'),
taken AS (
    SELECT *, 1 AS run FROM first_run
    UNION ALL
    SELECT *, 2 FROM products
    WHERE updated_at > (SELECT coalesce(max(updated_at), TIMESTAMP '1900-01-01') FROM first_run)
)
SELECT product_id, product_name, category, subcategory, brand, unit_price, cost, supplier_id, is_active, updated_at
FROM taken
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY run DESC, {{sources/product_recency}}) = 1
