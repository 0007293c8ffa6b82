SELECT store, dept, count(*) AS n_rows,
    nullif(corr(weekly_sales, cpi), 'NaN') AS corr_cpi,
    nullif(corr(weekly_sales, unemployment), 'NaN') AS corr_unemployment,
    nullif(corr(weekly_sales, fuel_price), 'NaN') AS corr_fuel_price,
    nullif(corr(weekly_sales, temperature), 'NaN') AS corr_temperature
FROM ({{reports/sales_metrics_pairs}})
WHERE dept IS NOT NULL
GROUP BY store, dept
