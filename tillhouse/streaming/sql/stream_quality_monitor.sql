WITH flagged AS (
    SELECT loaded_at::DATE AS load_date, store IS NULL OR dept IS NULL OR date IS NULL AS null_key,
        row_number() OVER (PARTITION BY store, dept, date ORDER BY loaded_at) = 1 AS is_first,
        store IS NOT NULL AND NOT EXISTS (FROM raw_store_master m WHERE m.store = s.store) AS unknown_store
    FROM raw_department s
)
SELECT load_date, count(*) AS rows_read, count(*) FILTER (WHERE null_key) AS null_key_rows,
    count(*) FILTER (WHERE NOT null_key AND is_first) AS new_keys,
    count(*) FILTER (WHERE NOT null_key AND NOT is_first) AS repeated_rows,
    count(*) FILTER (WHERE unknown_store) AS unknown_store_rows
FROM flagged
GROUP BY load_date
