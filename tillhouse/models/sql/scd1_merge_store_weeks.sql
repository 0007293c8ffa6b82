WITH batches AS (
    SELECT *, {{models/first_run_to_see}} AS run, store IS NOT NULL AND date IS NOT NULL AS keyed
    FROM raw_store_metrics
    QUALIFY NOT keyed OR row_number() OVER (PARTITION BY run, store, date ORDER BY {{sources/metrics_recency}}) = 1
),
merged AS (
    SELECT arg_min(b, run) AS inserted, arg_max(b, run) AS updated FROM batches b WHERE keyed GROUP BY store, date
    UNION ALL
    SELECT b, b FROM batches b WHERE NOT keyed
)
SELECT inserted.store, inserted.date, inserted.temperature, inserted.fuel_price, updated.cpi, updated.unemployment,
    inserted.run AS created_at, updated.run AS updated_at
FROM merged
