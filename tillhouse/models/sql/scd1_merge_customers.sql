WITH batches AS (
    SELECT *, {{models/first_run_to_see}} AS run
    FROM raw_customers
    QUALIFY customer_id IS NULL
        OR row_number() OVER (PARTITION BY run, customer_id ORDER BY {{sources/customer_recency}}) = 1
),
merged AS (
    SELECT arg_min(b, run) AS inserted, arg_max(b, run) AS updated
    FROM batches b WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL
    SELECT b, b FROM batches b WHERE customer_id IS NULL
)
SELECT inserted.customer_id, inserted.first_name, inserted.last_name, updated.email, updated.phone,
    updated.address, updated.city, updated.state, updated.zip_code, inserted.country,
    inserted.run AS created_at, updated.run AS updated_at
FROM merged
