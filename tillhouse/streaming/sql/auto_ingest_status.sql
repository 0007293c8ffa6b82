SELECT folder AS entity, count(path) AS files_seen, coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
    coalesce(sum(rows_rejected), 0)::BIGINT AS rows_rejected, max(modified_at) AS last_modified_at
FROM ({{sources/entity_folders}}) LEFT JOIN ({{sources/csv_file_counts}}) USING (folder)
GROUP BY folder
