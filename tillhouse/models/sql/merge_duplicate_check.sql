SELECT customer_id, count(*) AS source_rows, count(DISTINCT source) AS distinct_rows,
    distinct_rows = 1 AS fixed_by_distinct
FROM (SELECT * EXCLUDE (loaded_at) FROM raw_customers WHERE loaded_at >= TIMESTAMP '2022-07-01 06:00:00') source
WHERE customer_id IN (SELECT customer_id FROM raw_customers WHERE loaded_at < TIMESTAMP '2022-07-01 06:00:00')
GROUP BY customer_id
HAVING count(*) > 1
