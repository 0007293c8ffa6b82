SELECT CASE WHEN coalesce(store_size, 0) <= 0 THEN 'unknown' WHEN store_size < 40000 THEN 'under_40k'
        WHEN store_size < 130000 THEN '40k_to_130k' WHEN store_size < 180000 THEN '130k_to_180k'
        ELSE 'from_180k' END AS size_band,
    count(*) AS stores, sum(total)::DECIMAL(28, 2) AS total_sales,
    (sum(store_size) FILTER (WHERE store_size > 0))::BIGINT AS total_size,
    coalesce(total_sales / total_size, 0) AS sales_per_sq_ft
FROM (SELECT store, sum(weekly_sales) AS total FROM raw_department GROUP BY store)
LEFT JOIN ({{sources/latest_store_master}}) USING (store)
WHERE store IS NOT NULL AND total IS NOT NULL
GROUP BY size_band
