SELECT date, weekly_sales
FROM (FROM raw_department WHERE loaded_at < TIMESTAMP '2022-07-01 06:00:00')
LEFT JOIN (FROM raw_store_metrics WHERE loaded_at < TIMESTAMP '2022-07-01 06:00:00') USING (store, date)
