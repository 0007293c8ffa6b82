SELECT i.order_item_id, i.product_id, i.created_at, i.unit_price, p.unit_price AS list_price, p.cost,
    p.updated_at AS version_at, (i.unit_price::DECIMAL(19, 2) - p.unit_price)::DECIMAL(19, 2) AS price_gap
FROM raw_order_items i
LEFT JOIN (
    SELECT *, lead(updated_at, 1, 'infinity') OVER (PARTITION BY product_id ORDER BY updated_at) AS replaced_at
    FROM ({{models/product_changes}})
) p ON i.product_id = p.product_id AND i.created_at >= p.updated_at AND i.created_at < p.replaced_at
