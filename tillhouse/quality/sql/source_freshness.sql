WITH sources AS (
    SELECT 'raw_department' AS table_name, store, loaded_at FROM raw_department
    UNION ALL SELECT 'raw_store_master', store, loaded_at FROM raw_store_master
    UNION ALL SELECT 'raw_store_metrics', store, loaded_at FROM raw_store_metrics
)
SELECT table_name, count(loaded_at) AS row_count, max(loaded_at) AS last_loaded_at,
    date_diff('microsecond', max(loaded_at), TIMESTAMP '2023-01-01 06:00:00') / 3600e6 AS age_hours,
    count(*) FILTER (WHERE is_last) AS rows_last_load,
    count(DISTINCT store) FILTER (WHERE is_last) AS stores_last_load
FROM (SELECT unnest(['raw_department', 'raw_store_master', 'raw_store_metrics']) AS table_name)
LEFT JOIN (
    SELECT *, loaded_at = max(loaded_at) OVER (PARTITION BY table_name) AS is_last FROM sources
) USING (table_name)
GROUP BY table_name
