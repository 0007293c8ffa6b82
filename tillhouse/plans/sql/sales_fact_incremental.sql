WITH after_run1 AS (
    SELECT {{models/fact_columns}}, TIMESTAMP '2022-01-01 06:00:00' AS created_at
    FROM (FROM raw_department WHERE loaded_at < TIMESTAMP '2022-01-01 06:00:00') s
    LEFT JOIN (FROM raw_store_metrics WHERE loaded_at < TIMESTAMP '2022-01-01 06:00:00') m USING (store, date)
),
after_run2 AS (
    FROM after_run1
    UNION ALL
    SELECT {{models/fact_columns}}, TIMESTAMP '2022-07-01 06:00:00'
    FROM (FROM raw_department WHERE loaded_at < TIMESTAMP '2022-07-01 06:00:00') s
    LEFT JOIN (FROM raw_store_metrics WHERE loaded_at < TIMESTAMP '2022-07-01 06:00:00') m USING (store, date)
    WHERE s.date > (SELECT coalesce(max(date), DATE '1900-01-01') FROM after_run1)
)
SELECT * FROM after_run2
UNION ALL
SELECT * FROM ({{plans/sales_fact_build}})
WHERE date > (SELECT coalesce(max(date), DATE '1900-01-01') FROM after_run2)
