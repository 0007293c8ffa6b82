WITH centred AS (
    SELECT dept, store, ln(weekly_sales) - avg(ln(weekly_sales)) OVER series AS y,
        ln(cpi) - avg(ln(cpi)) OVER series AS x, min(cpi) OVER series < max(cpi) OVER series AS varies
    FROM ({{reports/sales_metrics_pairs}})
    WHERE dept IS NOT NULL AND weekly_sales > 0 AND cpi > 0
    WINDOW series AS (PARTITION BY store, dept)
)
SELECT dept, count(*) AS n_rows, count(DISTINCT store) AS stores,
    CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY dept
