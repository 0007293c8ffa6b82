WITH pairs AS (
    SELECT *, avg(weekly_sales) OVER (PARTITION BY dept) AS usual
    FROM ({{reports/sales_metrics_pairs}})
    WHERE temperature IS NOT NULL
)
SELECT dept, (floor(temperature / 10) * 10)::INTEGER AS band_from, count(*) AS n_rows,
    avg(weekly_sales) AS avg_weekly_sales, coalesce(100 * avg_weekly_sales / nullif(usual, 0), 0) AS sales_index
FROM pairs
GROUP BY dept, band_from, usual
