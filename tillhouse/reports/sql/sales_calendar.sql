SELECT d.*, count(s.date) AS n_rows, coalesce(sum(weekly_sales), 0)::DECIMAL(28, 2) AS total_sales
FROM ({{models/dim_date}}) d LEFT JOIN raw_department s ON s.date = d.date_key
GROUP BY ALL
