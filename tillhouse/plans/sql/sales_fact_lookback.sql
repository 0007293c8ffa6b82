WITH first_run AS (
    SELECT {{models/fact_columns}}, TIMESTAMP '2022-07-01 06:00:00' AS created_at
    FROM (FROM raw_department WHERE loaded_at < TIMESTAMP '2022-07-01 06:00:00') s
    LEFT JOIN (FROM raw_store_metrics WHERE loaded_at < TIMESTAMP '2022-07-01 06:00:00') m USING (store, date)
),
kept_until AS (SELECT coalesce(max(date), DATE '1900-01-01') - 28 FROM first_run)
SELECT * FROM first_run WHERE date IS NULL OR date <= (FROM kept_until)
UNION ALL
SELECT * FROM ({{plans/sales_fact_build}}) WHERE date > (FROM kept_until)
