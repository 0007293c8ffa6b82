SELECT product_id, updated_at, loaded_at,
    md5(concat(product_name, '||', description, '||', category, '||', unit_price, '||', is_active)) AS change_hash
FROM raw_products
