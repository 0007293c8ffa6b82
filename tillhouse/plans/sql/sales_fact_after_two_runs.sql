SELECT * FROM ({{plans/sales_fact_in_july}})
UNION ALL
SELECT date, weekly_sales FROM ({{plans/sales_fact_build}})
WHERE date > (SELECT coalesce(max(date), DATE '1900-01-01') FROM ({{plans/sales_fact_in_july}}))
