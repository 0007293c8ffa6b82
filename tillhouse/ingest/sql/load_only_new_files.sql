WITH files AS (
    SELECT folder, rows_loaded AS good, CASE WHEN modified_at < TIMESTAMP '2023-01-16' THEN 1 ELSE 2 END AS taken_by
    FROM ({{sources/csv_file_counts}})
)
SELECT run_no, folder,
    count(*) FILTER (WHERE taken_by = run_no) AS files_loaded,
    coalesce(sum(good) FILTER (WHERE taken_by = run_no), 0)::BIGINT AS rows_loaded,
    coalesce(sum(good) FILTER (WHERE taken_by <= run_no), 0)::BIGINT AS table_rows
FROM (SELECT folder, unnest([1, 2, 3]) AS run_no FROM ({{sources/entity_folders}}))
LEFT JOIN files USING (folder)
GROUP BY run_no, folder
