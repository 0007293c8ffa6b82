SELECT v[1] AS order_id, v[2] AS customer_id, v[3] AS store_id, v[4]::DATE AS order_date,
    v[5]::TIMESTAMP AS order_timestamp, v[6] AS order_status, v[7] AS payment_method,
    v[8]::DECIMAL(18, 2) AS total_amount, v[9]::DECIMAL(18, 2) AS discount_amount,
    v[10]::DECIMAL(18, 2) AS tax_amount, v[11]::TIMESTAMP AS created_at, v[12]::TIMESTAMP AS updated_at
FROM ({{sources/checked_csv_lines}})
WHERE folder = 'orders' AND reason IS NULL
