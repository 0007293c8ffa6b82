WITH weeks AS (
    SELECT store, dept, date, sum(weekly_sales) AS total FROM raw_department WHERE weekly_sales IS NOT NULL GROUP BY ALL
)
SELECT w.date, count(*) AS series, sum(w.total)::DECIMAL(28, 2) AS total_sales,
    sum(p.total)::DECIMAL(28, 2) AS prior_sales,
    coalesce(100 * (total_sales - prior_sales) / nullif(prior_sales, 0), 0) AS growth_pct
FROM weeks w JOIN weeks p ON p.store = w.store AND p.dept = w.dept AND p.date = w.date - 364
GROUP BY w.date
