WITH incremental AS (
    SELECT date, count(*) AS n, sum(weekly_sales) AS sales FROM ({{plans/sales_fact_after_two_runs}}) GROUP BY date
),
refreshed AS (
    SELECT date, count(*) AS n, sum(weekly_sales) AS sales FROM ({{plans/sales_fact_build}}) GROUP BY date
)
SELECT r.date, coalesce(i.n, 0) AS rows_before, r.n AS rows_after,
    coalesce(i.sales, 0)::DECIMAL(28, 2) AS sales_before, coalesce(r.sales, 0)::DECIMAL(28, 2) AS sales_after
FROM refreshed r LEFT JOIN incremental i ON r.date IS NOT DISTINCT FROM i.date
