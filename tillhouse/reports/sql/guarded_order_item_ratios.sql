SELECT order_item_id,
    CASE WHEN quantity <> 0 THEN line_total / quantity ELSE 0 END AS net_unit_price,
    CASE WHEN undiscounted <> 0 THEN line_total / undiscounted ELSE 1 END AS price_ratio,
    CASE WHEN undiscounted <> 0 THEN (undiscounted - line_total) / undiscounted * 100 ELSE 0 END AS discount_pct
FROM (SELECT *, quantity * unit_price AS undiscounted FROM raw_order_items)
