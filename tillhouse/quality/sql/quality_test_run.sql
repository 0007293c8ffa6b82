WITH dim_date AS ({{models/dim_date}}),
fact_sales AS ({{plans/sales_fact_build}}),
nulls(models, column_names, counts) AS (
    SELECT ['raw_department', 'stg_department'], ['store', 'dept', 'date'],
        [count(*) - count(store), count(*) - count(dept), count(*) - count(date)]
    FROM raw_department
    UNION ALL
    SELECT ['raw_store_master', 'stg_stores'], ['store'], [count(*) - count(store)] FROM raw_store_master
    UNION ALL
    SELECT ['raw_store_metrics', 'stg_fact'], ['store', 'date'], [count(*) - count(store), count(*) - count(date)]
    FROM raw_store_metrics
    UNION ALL
    SELECT ['dim_date'], ['date_key'], [count(*) - count(date_key)] FROM dim_date
    UNION ALL
    SELECT ['dim_store'], ['store_key', 'store_id', 'dept_id'],
        [count(*) - count(store_key), count(*) - count(store_id), count(*) - count(dept_id)]
    FROM ({{plans/dim_store_build}})
    UNION ALL
    SELECT ['fact_sales'], ['store', 'dept', 'date'],
        [count(*) - count(store), count(*) - count(dept), count(*) - count(date)]
    FROM fact_sales
),
results(model, column_name, test, failures) AS (
    SELECT model, unnest(column_names), 'not_null', unnest(counts) FROM (SELECT *, unnest(models) AS model FROM nulls)
    UNION ALL
    SELECT unnest(['raw_store_master', 'stg_stores']), 'store', 'unique', count(store)
    FROM (SELECT store FROM raw_store_master GROUP BY store HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_date', 'date_key', 'unique', count(date_key)
    FROM (SELECT date_key FROM dim_date GROUP BY date_key HAVING count(*) > 1)
    UNION ALL
    SELECT 'fact_sales', 'date_key', 'relationships', count(date_key)
    FROM fact_sales ANTI JOIN dim_date USING (date_key)
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM results
