WITH marks AS (
    SELECT loaded_at, coalesce(max(max(date)) OVER earlier, DATE '1900-01-01') AS mark, count(*) OVER earlier AS loads
    FROM raw_department
    GROUP BY loaded_at
    WINDOW earlier AS (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT store, dept, date, weekly_sales, loaded_at, mark, (mark - date)::INTEGER AS days_behind
FROM raw_department JOIN marks USING (loaded_at)
WHERE loads > 0 AND (date IS NULL OR date <= mark)
