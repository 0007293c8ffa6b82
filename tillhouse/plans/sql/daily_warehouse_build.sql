WITH models(model, layer, row_count) AS (
    SELECT 'stg_department', 'staging', count(*) FROM raw_department
    UNION ALL SELECT 'stg_stores', 'staging', count(*) FROM raw_store_master
    UNION ALL SELECT 'stg_fact', 'staging', count(*) FROM raw_store_metrics
    UNION ALL SELECT 'dim_date', 'dim', count(*) FROM ({{models/dim_date}})
    UNION ALL SELECT 'dim_store', 'dim', count(*) FROM ({{plans/dim_store_build}})
    UNION ALL SELECT 'fact_sales', 'fact', count(*) FROM ({{plans/sales_fact_build}})
)
SELECT model, layer, row_count, count(*)::INTEGER AS tests_run, count_if(status = 'fail')::INTEGER AS tests_failed
FROM models JOIN ({{quality/quality_test_run}}) USING (model)
GROUP BY ALL
