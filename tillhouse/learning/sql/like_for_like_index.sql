WITH RECURSIVE logs AS (
    SELECT store, dept, date_trunc('week', date)::DATE AS week_start, ln(weekly_sales) AS y
    FROM raw_department
    WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL AND weekly_sales > 0
),
effects AS (
    SELECT 0 AS sweep, week_start, count(*) AS n_rows, 0::DOUBLE AS effect FROM logs GROUP BY week_start
    UNION ALL
    SELECT sweep + 1, week_start, count(*), avg(y - series_effect)
    FROM (
        SELECT *, avg(y - effect) OVER (PARTITION BY store, dept) AS series_effect
        FROM logs JOIN effects USING (week_start)
        WHERE sweep < 10
    )
    GROUP BY sweep, week_start
)
SELECT week_start, n_rows, 100 * exp(effect) AS sales_index FROM effects WHERE sweep = 10
