SELECT path, split_part(path, '/', 1) AS folder, modified_at, coalesce(good + bad, 0) AS rows_read,
    coalesce(good, 0) AS rows_loaded, coalesce(bad, 0) AS rows_rejected
FROM (SELECT path, max(modified_at) AS modified_at FROM stage_csv GROUP BY path)
LEFT JOIN (
    SELECT path, count(*) - count(reason) AS good, count(reason) AS bad
    FROM ({{sources/checked_csv_lines}})
    GROUP BY path
) USING (path)
WHERE folder IN (SELECT folder FROM ({{sources/csv_columns}}))
