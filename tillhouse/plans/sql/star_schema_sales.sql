SELECT year_quarter, store_type, count(DISTINCT store) AS stores, count(*) AS n_rows,
    count(*) - count(year_quarter) AS rows_without_day, 0::BIGINT AS rows_without_store,
    coalesce(sum(weekly_sales), 0)::DECIMAL(28, 2) AS total_sales,
    coalesce(sum(weekly_sales) FILTER (WHERE isholiday), 0)::DECIMAL(28, 2) AS holiday_sales
FROM ({{plans/sales_fact_build}})
LEFT JOIN ({{models/dim_date}}) USING (date_key)
LEFT JOIN ({{sources/latest_store_master}}) USING (store)
GROUP BY year_quarter, store_type
