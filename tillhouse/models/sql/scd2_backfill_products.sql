WITH openers AS (
    SELECT *, (category, unit_price, cost, supplier_id, is_active) AS tracked
    FROM ({{models/product_changes}})
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_id ORDER BY updated_at)
)
SELECT product_id, (row_number() OVER history)::INTEGER AS version_no,
    category, unit_price, cost, supplier_id, is_active, updated_at AS valid_from,
    coalesce(lead(updated_at) OVER history, TIMESTAMP '9999-12-31') AS valid_to,
    lead(updated_at) OVER history IS NULL AS is_current
FROM openers
WINDOW history AS (PARTITION BY product_id ORDER BY updated_at)
