SELECT {{functions/store_key}} AS store_key, store AS store_id, dept AS dept_id, store_type, store_size,
    created_at, TIMESTAMP '2023-01-01 06:00:00' AS updated_at
FROM (SELECT store, dept, min({{models/first_run_to_see}}) AS created_at FROM raw_department GROUP BY store, dept)
LEFT JOIN ({{sources/latest_store_master}}) USING (store)
