WITH arrived AS (
    SELECT *, if(loaded_at < TIMESTAMP '2022-07-01 06:00:00', 1, 2) AS run FROM raw_customers
), merged AS (
    SELECT *, lag(run) OVER runs IS NULL OR lag(state) OVER runs IS DISTINCT FROM state AS opens_version,
        coalesce(lead(run) OVER runs, 3) AS overwritten
    FROM (
        FROM arrived WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run, customer_id ORDER BY {{sources/customer_recency}}) = 1
    )
    WINDOW runs AS (PARTITION BY customer_id ORDER BY run)
), stored AS (
    SELECT 'raw.raw_customers' AS table_name, customer_id, state, run, 3 AS gone FROM arrived
    UNION ALL SELECT 'dq.not_null_customer_id', customer_id, state, run, 3 FROM arrived WHERE customer_id IS NULL
    UNION ALL SELECT 'dim.customers', customer_id, state, run, overwritten FROM merged
    UNION ALL SELECT 'dim.customer_history', customer_id, state, run, 3 FROM merged WHERE opens_version
)
SELECT run_no, table_name, state, count(*) AS row_count, count(DISTINCT customer_id) AS customers
FROM (VALUES (1), (2)) runs(run_no) JOIN stored ON run <= run_no AND run_no < gone
GROUP BY ALL
