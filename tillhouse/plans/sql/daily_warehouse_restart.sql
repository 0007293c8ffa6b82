SELECT 'dim_date' AS model, count(*) AS rows_run1, count(*) AS rows_final, NULL::DECIMAL(28, 2) AS total_sales
FROM ({{models/dim_date}})
UNION ALL
SELECT 'dim_store', count(*) FILTER (WHERE created_at < updated_at), count(*), NULL
FROM ({{plans/dim_store_merge}})
UNION ALL
SELECT 'fact_sales', (SELECT count(*) FROM ({{plans/sales_fact_in_july}})), count(*), sum(weekly_sales)::DECIMAL(28, 2)
FROM ({{plans/sales_fact_after_two_runs}})
