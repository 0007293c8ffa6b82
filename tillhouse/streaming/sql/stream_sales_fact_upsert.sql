SELECT {{models/fact_columns}}
FROM ({{models/dedupe_merge_source}}) s
LEFT JOIN (
    FROM raw_store_metrics QUALIFY row_number() OVER (PARTITION BY store, date ORDER BY {{sources/metrics_recency}}) = 1
) m USING (store, date)
