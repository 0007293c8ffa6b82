SELECT 'dim_date' AS model, true AS rebuilt, count(*) AS row_count FROM ({{models/dim_date}})
UNION ALL SELECT 'dim_store', true, count(*) FROM ({{plans/dim_store_merge}})
UNION ALL SELECT 'fact_sales', false, count(*) FROM ({{plans/sales_fact_in_july}})
