WITH amounts AS (
    SELECT dept, weekly_sales, unnest([1, 2, 3, 4, 5]) AS markdown_no,
        unnest([markdown1, markdown2, markdown3, markdown4, markdown5]) AS amount
    FROM ({{reports/sales_metrics_pairs}})
)
SELECT dept, markdown_no,
    count(*) FILTER (WHERE amount > 0) AS rows_with,
    count(*) FILTER (WHERE coalesce(amount, 0) <= 0) AS rows_without,
    avg(weekly_sales) FILTER (WHERE amount > 0) AS avg_with,
    avg(weekly_sales) FILTER (WHERE coalesce(amount, 0) <= 0) AS avg_without,
    CASE WHEN avg_without <> 0 THEN 100 * (avg_with - avg_without) / avg_without ELSE 0 END AS lift_pct
FROM amounts
GROUP BY dept, markdown_no
