WITH s AS (
    SELECT *, {{models/first_run_to_see}} AS run
    FROM ({{models/dedupe_merge_source}})
),
m AS (
    SELECT *
    FROM (
        SELECT *, unnest([TIMESTAMP '2022-07-01 06:00:00', TIMESTAMP '2023-01-01 06:00:00']) AS run
        FROM raw_store_metrics
    )
    WHERE run >= {{models/first_run_to_see}}
    QUALIFY row_number() OVER (PARTITION BY run, store, date ORDER BY {{sources/metrics_recency}}) = 1
)
SELECT {{models/fact_columns}}, run AS created_at
FROM s LEFT JOIN m USING (run, store, date)
