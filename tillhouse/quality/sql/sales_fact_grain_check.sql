SELECT store, dept, date, sales_rows, coalesce(copies, 0) AS metrics_rows,
    sales_rows * coalesce(copies, 1) AS fact_rows,
    CASE WHEN sales_rows > 1 AND copies > 1 THEN 'both' WHEN sales_rows > 1 THEN 'sales' ELSE 'metrics' END AS cause
FROM (SELECT store, dept, date, count(*) AS sales_rows FROM raw_department GROUP BY ALL)
LEFT JOIN (SELECT store, date, count(*) AS copies FROM raw_store_metrics GROUP BY ALL) USING (store, date)
WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL AND fact_rows > 1
