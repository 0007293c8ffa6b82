WITH changes AS (
    SELECT *, (address, city, state, zip_code) AS tracked
    FROM raw_customers
    WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY {{sources/customer_recency}}) = 1
)
SELECT customer_id, address, city, state, zip_code, updated_at AS valid_from,
    coalesce(lead(updated_at) OVER history, TIMESTAMP '9999-12-31') AS valid_to,
    lead(updated_at) OVER history IS NULL AS is_current
FROM (FROM changes QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY updated_at))
WINDOW history AS (PARTITION BY customer_id ORDER BY updated_at)
