SELECT store_type, count(DISTINCT store) AS stores, count(*) AS n_rows,
    sum(weekly_sales)::DECIMAL(28, 2) AS total_sales, avg(weekly_sales) AS avg_weekly_sales,
    coalesce(100 * total_sales / nullif(sum(sum(weekly_sales)) OVER (), 0), 0) AS share_pct
FROM raw_department LEFT JOIN ({{sources/latest_store_master}}) USING (store)
WHERE weekly_sales IS NOT NULL
GROUP BY store_type
