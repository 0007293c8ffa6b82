SELECT store, dept, date,
    md5(concat_ws('-',
        coalesce(store::VARCHAR, {{functions/null_key_text}}),
        coalesce(dept::VARCHAR, {{functions/null_key_text}}),
        coalesce(date::VARCHAR, {{functions/null_key_text}})
    )) AS sales_key,
    {{functions/store_key}} AS store_key
FROM (SELECT DISTINCT store, dept, date FROM raw_department)
