SELECT * EXCLUDE (loaded_at) FROM raw_store_metrics
