SELECT path, folder, rows_read, rows_loaded, rows_rejected,
    CASE WHEN rows_rejected = 0 THEN 'loaded' WHEN rows_loaded = 0 THEN 'failed' ELSE 'partially_loaded' END AS status
FROM ({{sources/csv_file_counts}})
