WITH flagged AS (
    SELECT year(date)::INTEGER AS year, coalesce(date {{functions/in_calendar}}, false) AS has_day,
        EXISTS (FROM raw_store_metrics m WHERE m.store = s.store AND m.date = s.date) AS has_metrics,
        EXISTS (FROM raw_store_master m WHERE m.store = s.store) AS has_store
    FROM raw_department s
)
SELECT year, count(*) AS sales_rows, count(*) FILTER (WHERE NOT has_day) AS no_calendar,
    count(*) FILTER (WHERE NOT has_metrics) AS no_metrics, count(*) FILTER (WHERE NOT has_store) AS no_store,
    100 * count(*) FILTER (WHERE has_day AND has_metrics AND has_store) / count(*) AS covered_pct
FROM flagged
GROUP BY year
