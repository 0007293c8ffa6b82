SELECT store, store_size, avg(weekly_sales) AS avg_sales,
    avg(weekly_sales) FILTER (WHERE isholiday) / avg_sales AS holiday_ratio
FROM raw_department JOIN ({{sources/latest_store_master}}) USING (store)
WHERE store_size IS NOT NULL
GROUP BY store, store_size
HAVING avg_sales > 0 AND holiday_ratio IS NOT NULL
