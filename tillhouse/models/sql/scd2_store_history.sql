WITH runs AS (
    SELECT generate_series AS run
    FROM generate_series(TIMESTAMP '2020-01-01 06:00:00', TIMESTAMP '2023-01-01 06:00:00', INTERVAL 3 MONTH)
),
batches AS (
    SELECT *, (store_type, region, district, manager_name, square_footage, is_active) AS tracked
    FROM raw_stores JOIN runs ON loaded_at < run
    WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, store_id ORDER BY {{sources/store_recency}}) = 1
),
versions AS (
    SELECT *, lead(run) OVER (PARTITION BY store_id ORDER BY run) AS closed_at
    FROM (FROM batches QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY store_id ORDER BY run))
)
SELECT md5(store_id || '-' || strftime(run, '%Y-%m-%d %H:%M:%S')) AS dim_key,
    store_type, region, district, manager_name, square_footage, is_active, store_id,
    run AS valid_from, coalesce(closed_at, TIMESTAMP '9999-12-31') AS valid_to, closed_at IS NULL AS is_current,
    run AS created_at, coalesce(closed_at, run) AS updated_at
FROM versions
