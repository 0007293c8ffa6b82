WITH batches AS (
    SELECT *, loaded_at < TIMESTAMP '2022-07-01 06:00:00' AS stored
    FROM raw_suppliers
    WHERE supplier_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stored, supplier_id ORDER BY {{sources/supplier_recency}}) = 1
),
compared AS (
    SELECT supplier_id,
        concat_ws(',',
            CASE WHEN t.supplier_name IS DISTINCT FROM s.supplier_name THEN 'supplier_name' END,
            CASE WHEN t.contact_name IS DISTINCT FROM s.contact_name THEN 'contact_name' END,
            CASE WHEN t.contact_email IS DISTINCT FROM s.contact_email THEN 'contact_email' END,
            CASE WHEN t.contact_phone IS DISTINCT FROM s.contact_phone THEN 'contact_phone' END,
            CASE WHEN t.address IS DISTINCT FROM s.address THEN 'address' END,
            CASE WHEN t.is_active IS DISTINCT FROM s.is_active THEN 'is_active' END
        ) AS differing,
        CASE WHEN t.stored IS NULL THEN 'new' WHEN s.stored IS NULL THEN 'missing'
            WHEN differing <> '' THEN 'changed' ELSE 'unchanged' END AS change_type
    FROM (FROM batches WHERE stored) t FULL JOIN (FROM batches WHERE NOT stored) s USING (supplier_id)
)
SELECT supplier_id, change_type, CASE WHEN change_type = 'changed' THEN differing END AS changed_columns
FROM compared
