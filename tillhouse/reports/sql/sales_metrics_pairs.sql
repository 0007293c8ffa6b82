SELECT {{models/fact_columns}}
FROM raw_department s JOIN raw_store_metrics m USING (store, date)
WHERE weekly_sales IS NOT NULL
