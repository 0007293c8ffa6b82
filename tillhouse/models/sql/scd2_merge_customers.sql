WITH batches AS (
    SELECT *, {{models/first_run_to_see}} AS run, (email, address, city, state, zip_code) AS tracked
    FROM raw_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, customer_id ORDER BY {{sources/customer_recency}}) = 1
),
versions AS (
    SELECT *, lead(run) OVER (PARTITION BY customer_id ORDER BY run) AS closed_at
    FROM (FROM batches QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY run))
)
SELECT md5(customer_id || '-' || strftime(run, '%Y-%m-%d %H:%M:%S')) AS dim_key,
    email, address, city, state, zip_code, customer_id,
    run AS valid_from, coalesce(closed_at, TIMESTAMP '9999-12-31') AS valid_to, closed_at IS NULL AS is_current,
    run AS created_at, coalesce(closed_at, run) AS updated_at
FROM versions
