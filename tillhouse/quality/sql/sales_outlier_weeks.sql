WITH figures AS (FROM raw_department WHERE weekly_sales IS NOT NULL),
centred AS (
    SELECT *, abs(weekly_sales::DECIMAL(19, 2) - median_sales) AS deviation
    FROM figures
    JOIN (SELECT store, dept, quantile_disc(weekly_sales, 0.5) AS median_sales FROM figures GROUP BY ALL)
        USING (store, dept)
)
SELECT store, dept, date, weekly_sales, median_sales, mad::DECIMAL(19, 2) AS mad
FROM centred
JOIN (SELECT store, dept, quantile_disc(deviation, 0.5) AS mad FROM centred GROUP BY ALL) USING (store, dept)
WHERE mad > 0 AND deviation > 6 * mad
