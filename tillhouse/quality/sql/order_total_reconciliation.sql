SELECT order_id, total_amount, count(order_item_id) AS item_count,
    (coalesce(sum(line_total), 0) - coalesce(discount_amount, 0) + coalesce(tax_amount, 0))::DECIMAL(28, 2)
        AS expected_total,
    CASE WHEN item_count = 0 THEN 'no_items' WHEN total_amount IS NULL THEN 'no_total'
        WHEN total_amount <> expected_total THEN 'mismatch' END AS problem
FROM ({{sources/latest_orders}}) LEFT JOIN ({{sources/latest_order_items}}) USING (order_id)
GROUP BY order_id, total_amount, discount_amount, tax_amount
HAVING problem IS NOT NULL
