SELECT s.*, d.year, d.quarter, d.month, d.year_month, d.fiscal_year, d.fiscal_month
FROM raw_department s JOIN ({{models/dim_date}}) d ON d.date_key = s.date
WHERE weekly_sales IS NOT NULL
