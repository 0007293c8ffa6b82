WITH totals AS (
    SELECT dept, count(DISTINCT store) AS stores, sum(weekly_sales)::DECIMAL(28, 2) AS total_sales
    FROM raw_department
    WHERE weekly_sales IS NOT NULL
    GROUP BY dept
)
SELECT *, (rank() OVER best_first)::INTEGER AS sales_rank,
    coalesce(100 * total_sales / nullif(sum(total_sales) OVER (), 0), 0) AS share_pct,
    coalesce(100 * sum(total_sales) OVER best_first / nullif(sum(total_sales) OVER (), 0), 0) AS cumulative_pct
FROM totals
WINDOW best_first AS (ORDER BY total_sales DESC)
