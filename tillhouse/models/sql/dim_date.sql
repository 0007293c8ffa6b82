SELECT d AS date_key, d AS full_date, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter,
    month(d)::INTEGER AS month, weekofyear(d)::INTEGER AS week_of_year, dayofweek(d)::INTEGER AS day_of_week,
    dayofyear(d)::INTEGER AS day_of_year, day(d)::INTEGER AS day_of_month,
    strftime(d, '%Y') AS year_name, strftime(d, '%Y-%m') AS year_month,
    strftime(d, '%b') AS month_name_short, strftime(d, '%B') AS month_name_long,
    strftime(d, '%a') AS day_name_short, strftime(d, '%A') AS day_name_long,
    (year(d) - (month(d) = 1)::INTEGER)::INTEGER AS fiscal_year, ((month(d) + 10) % 12 + 1)::INTEGER AS fiscal_month,
    format('Q{}', quarter(d)) AS quarter_name, format('{}-Q{}', year(d), quarter(d)) AS year_quarter,
    isodow(d) > 5 AS is_weekend, isodow(d) <= 5 AS is_weekday,
    day(d) = 1 AS is_month_start, d = last_day(d) AS is_month_end,
    strftime(d, '%m-%d') = '01-01' AS is_year_start, strftime(d, '%m-%d') = '12-31' AS is_year_end
FROM (SELECT range::DATE AS d FROM range(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY))
