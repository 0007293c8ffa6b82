-- Scores a table `forecasts` of store, dept, date and forecast that was trained up to 2022-09-30.
WITH points AS (
    SELECT store, dept, date, avg(weekly_sales) AS value FROM raw_department WHERE weekly_sales IS NOT NULL GROUP BY ALL
),
past AS (SELECT store, dept, avg(value) AS past_mean FROM points WHERE date <= DATE '2022-09-30' GROUP BY ALL)
SELECT date, count(*) AS series, avg(abs(forecast - value)) AS forecast_error,
    avg(abs(past_mean - value)) AS past_mean_error, forecast_error / nullif(past_mean_error, 0) AS error_ratio
FROM forecasts JOIN points USING (store, dept, date) JOIN past USING (store, dept)
GROUP BY date
