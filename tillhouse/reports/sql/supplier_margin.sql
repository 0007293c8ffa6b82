SELECT supplier_id, category, count(*) AS n_lines, sum(line_total)::DECIMAL(28, 2) AS revenue,
    sum(quantity * cost)::DECIMAL(38, 2) AS cost_of_goods,
    coalesce((revenue - cost_of_goods) / nullif(revenue, 0) * 100, 0) AS margin_pct
FROM raw_order_items JOIN ({{sources/latest_products}}) USING (product_id)
WHERE quantity IS NOT NULL AND line_total IS NOT NULL AND cost IS NOT NULL
GROUP BY supplier_id, category
