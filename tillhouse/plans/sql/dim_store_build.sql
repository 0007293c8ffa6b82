SELECT {{functions/store_key}} AS store_key, store AS store_id, dept AS dept_id, store_type, store_size,
    TIMESTAMP '2023-01-01 06:00:00' AS created_at, TIMESTAMP '2023-01-01 06:00:00' AS updated_at
FROM (SELECT DISTINCT store, dept FROM raw_department)
LEFT JOIN ({{sources/latest_store_master}}) USING (store)
