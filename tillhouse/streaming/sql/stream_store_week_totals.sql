SELECT store, date, count(*) AS departments, sum(weekly_sales)::DECIMAL(28, 2) AS total_sales,
    max(loaded_at) AS last_loaded_at
FROM ({{models/dedupe_merge_source}})
GROUP BY store, date
