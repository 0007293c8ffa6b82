WITH states AS (
    SELECT generate_series::DATE AS as_of, category, unit_price, is_active
    FROM generate_series(DATE '2020-01-01', DATE '2023-01-01', INTERVAL 3 MONTH)
    JOIN raw_products ON updated_at <= generate_series
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of, product_id ORDER BY {{sources/product_recency}}) = 1
)
SELECT as_of, category, count(*) AS products, count(*) FILTER (WHERE is_active) AS active_products,
    avg(unit_price) AS avg_unit_price
FROM states
GROUP BY ALL
