WITH reported AS (
    SELECT DISTINCT store, dept, date_trunc('week', date)::DATE AS week_start
    FROM raw_department
    WHERE store IS NOT NULL AND dept IS NOT NULL AND date {{functions/in_calendar}}
),
expected AS (
    SELECT store, dept, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM reported
    GROUP BY store, dept
),
missing AS (
    SELECT *, week_start - 7 * (row_number() OVER (PARTITION BY store, dept ORDER BY week_start))::INTEGER AS gap
    FROM (FROM expected EXCEPT FROM reported)
)
SELECT store, dept, week_start, (count(*) OVER (PARTITION BY store, dept, gap))::INTEGER AS gap_weeks FROM missing
