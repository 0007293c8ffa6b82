SELECT {{models/fact_columns}}, TIMESTAMP '2023-01-01 06:00:00' AS created_at
FROM raw_department s LEFT JOIN raw_store_metrics m USING (store, date)
