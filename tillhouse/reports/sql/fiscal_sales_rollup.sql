SELECT (3 - grouping(fiscal_year) - grouping(fiscal_month) - grouping(store_type))::INTEGER AS level,
    fiscal_year, fiscal_month, store_type, count(*) AS n_rows, count(DISTINCT store) AS stores,
    sum(weekly_sales)::DECIMAL(28, 2) AS total_sales
FROM ({{reports/calendar_sales}}) LEFT JOIN ({{sources/latest_store_master}}) USING (store)
GROUP BY ROLLUP (fiscal_year, fiscal_month, store_type)
HAVING n_rows > 0
