WITH RECURSIVE points AS (
    SELECT store, dept, date, avg(weekly_sales) AS value,
        row_number() OVER (PARTITION BY store, dept ORDER BY date) AS step
    FROM raw_department
    WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL AND weekly_sales IS NOT NULL
    GROUP BY store, dept, date
),
states AS (
    SELECT store, dept, step, date, value AS level, 0::DOUBLE AS trend FROM points WHERE step = 1
    UNION ALL
    SELECT p.store, p.dept, p.step, p.date, 0.3 * value + 0.7 * (s.level + s.trend) AS new_level,
        0.1 * (new_level - s.level) + 0.9 * s.trend
    FROM states s JOIN points p ON p.store = s.store AND p.dept = s.dept AND p.step = s.step + 1
)
SELECT store, dept, step AS n_dates, date AS last_date, level, trend
FROM states
QUALIFY step = max(step) OVER (PARTITION BY store, dept)
