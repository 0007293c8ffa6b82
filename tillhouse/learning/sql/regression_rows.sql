WITH pairs AS (
    SELECT store_size, temperature, fuel_price, cpi, unemployment,
        list_sum([0, markdown1, markdown2, markdown3, markdown4, markdown5]) AS markdown_total,
        isholiday::INTEGER AS isholiday, weekly_sales
    FROM ({{reports/sales_metrics_pairs}}) JOIN ({{sources/latest_store_master}}) USING (store)
)
SELECT * FROM pairs WHERE COLUMNS(*) IS NOT NULL
