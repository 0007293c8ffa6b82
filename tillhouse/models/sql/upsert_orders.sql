SELECT *
FROM raw_orders
QUALIFY order_id IS NULL OR row_number() OVER (
    PARTITION BY order_id ORDER BY {{models/first_run_to_see}} DESC, {{sources/order_recency}}
) = 1
