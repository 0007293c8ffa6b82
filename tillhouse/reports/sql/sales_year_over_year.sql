WITH years AS (
    SELECT store, year, sum(weekly_sales)::DECIMAL(28, 2) AS total FROM ({{reports/calendar_sales}}) GROUP BY ALL
)
SELECT y.store, y.year, y.total AS total_sales, p.total AS prior_sales,
    coalesce(100 * (y.total - p.total) / nullif(p.total, 0), 0) AS growth_pct
FROM years y LEFT JOIN years p ON p.store IS NOT DISTINCT FROM y.store AND p.year = y.year - 1
