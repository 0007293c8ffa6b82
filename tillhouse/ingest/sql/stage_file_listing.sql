SELECT 'csv' AS format, path, split_part(path, '/', 1) AS folder, sum(strlen(line) + 1)::BIGINT AS size_bytes,
    max(modified_at) AS modified_at
FROM stage_csv
GROUP BY path
UNION ALL
SELECT 'json', path, split_part(path, '/', 1), strlen(content), modified_at
FROM stage_json
