SELECT dept, month, quarter, count(*) AS n_rows, avg(weekly_sales) AS avg_weekly_sales,
    coalesce(100 * avg_weekly_sales / nullif(usual, 0), 0) AS seasonal_index
FROM (SELECT *, avg(weekly_sales) OVER (PARTITION BY dept) AS usual FROM ({{reports/calendar_sales}}))
GROUP BY dept, month, quarter, usual
