SELECT store, type AS store_type, size AS store_size
FROM raw_store_master
WHERE store IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store ORDER BY loaded_at DESC, type DESC, size DESC) = 1
