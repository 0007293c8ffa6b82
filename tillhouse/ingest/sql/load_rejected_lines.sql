SELECT folder, path, line, column_name, reason
FROM ({{sources/checked_csv_lines}})
WHERE reason IS NOT NULL
