WITH tested AS (
    SELECT 'raw_department' AS table_name, unnest(['store', 'dept', 'date']) AS column_name,
        store, dept, date, loaded_at
    FROM raw_department
    UNION ALL SELECT 'raw_store_master', 'store', store, NULL, NULL, loaded_at FROM raw_store_master
    UNION ALL SELECT 'raw_store_metrics', unnest(['store', 'date']), store, NULL, date, loaded_at FROM raw_store_metrics
)
SELECT table_name, column_name, 'not_null' AS test, store, dept, date, loaded_at, 1::BIGINT AS n_records
FROM tested
WHERE CASE column_name WHEN 'store' THEN store IS NULL WHEN 'dept' THEN dept IS NULL ELSE date IS NULL END
UNION ALL
SELECT 'raw_store_master', 'store', 'unique', store, NULL, NULL, NULL, count(*)
FROM raw_store_master
GROUP BY store
HAVING count(store) > 1
