SELECT store_id, is_weekend, count(*) AS n_orders, sum(o.total_amount)::DECIMAL(28, 2) AS total_amount,
    avg(o.total_amount) AS avg_amount, 100 * count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS order_share_pct
FROM ({{sources/latest_orders}}) o JOIN ({{models/dim_date}}) ON date_key = order_date
GROUP BY store_id, is_weekend
