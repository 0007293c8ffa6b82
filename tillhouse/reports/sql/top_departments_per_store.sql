WITH totals AS (
    SELECT store, fiscal_year, dept, sum(weekly_sales)::DECIMAL(28, 2) AS total_sales
    FROM ({{reports/calendar_sales}})
    WHERE store IS NOT NULL AND dept IS NOT NULL
    GROUP BY ALL
)
SELECT store, fiscal_year,
    (row_number() OVER (PARTITION BY store, fiscal_year ORDER BY total_sales DESC, dept))::INTEGER AS sales_rank,
    dept, total_sales,
    coalesce(100 * total_sales / nullif(sum(total_sales) OVER (PARTITION BY store, fiscal_year), 0), 0) AS share_pct
FROM totals
QUALIFY sales_rank <= 3
