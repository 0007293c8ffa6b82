SELECT store_type, (floor(fuel_price * 4) * 0.25)::DECIMAL(5, 2) AS band_from, count(*) AS n_rows,
    count(DISTINCT store) AS stores, sum(weekly_sales)::DECIMAL(28, 2) AS total_sales,
    avg(weekly_sales) AS avg_weekly_sales
FROM ({{reports/sales_metrics_pairs}}) LEFT JOIN ({{sources/latest_store_master}}) USING (store)
WHERE fuel_price IS NOT NULL
GROUP BY ALL
