SELECT isholiday, sum(weekly_sales) / count(weekly_sales) AS avg_weekly_sales,
    sum(weekly_sales)::DECIMAL(28, 2) AS total_sales
FROM ({{plans/sales_fact_build}})
GROUP BY ALL
