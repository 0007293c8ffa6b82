WITH months AS (
    SELECT store, year_month, fiscal_year, sum(weekly_sales) AS total FROM ({{reports/calendar_sales}}) GROUP BY ALL
)
SELECT store, year_month, total::DECIMAL(28, 2) AS total_sales,
    avg(total) OVER (PARTITION BY store ORDER BY year_month ROWS 3 PRECEDING) AS moving_avg, fiscal_year,
    (sum(total) OVER (PARTITION BY store, fiscal_year ORDER BY year_month))::DECIMAL(28, 2) AS fiscal_ytd_sales
FROM months
