WITH files AS (
    SELECT path, if(max(modified_at) < TIMESTAMP '2023-01-16', 1, 2) AS since FROM stage_csv GROUP BY path
), all_rows AS (
    SELECT 'department' AS folder, 0 AS since, store, weekly_sales::DECIMAL(38, 2) AS measure FROM raw_department
    UNION ALL SELECT 'store_master', 0, store, size FROM raw_store_master
    UNION ALL SELECT 'store_metrics', 0, store, markdown1 FROM raw_store_metrics
    UNION ALL
    SELECT folder, since, try_cast(v[1] AS BIGINT),
        try_cast(v[CASE folder WHEN 'store_master' THEN 3 WHEN 'department' THEN 4 ELSE 5 END] AS DECIMAL(38, 2))
    FROM ({{sources/checked_csv_lines}}) JOIN files USING (path)
    WHERE reason IS NULL
)
SELECT load_no::INTEGER AS load_no, view_name, count(since) AS row_count, count(DISTINCT store) AS stores,
    sum(measure) AS total
FROM range(3) loads(load_no)
CROSS JOIN (VALUES ('stg_department', 'department'), ('stg_stores', 'store_master'), ('stg_fact', 'store_metrics'))
    views(view_name, source)
LEFT JOIN all_rows ON folder = source AND since <= load_no
GROUP BY ALL
