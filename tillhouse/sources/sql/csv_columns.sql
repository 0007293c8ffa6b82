-- The columns of each stage folder in file order. A number in place of a type is the limit of a text.
SELECT folder, position, split_part(declared, ':', 1) AS column_name, split_part(declared, ':', 2) AS kind
FROM (
    SELECT folder, unnest(columns) AS declared, generate_subscripts(columns, 1) AS position
    FROM (
        SELECT folder, regexp_extract_all(layout, '\S+') AS columns
        FROM (VALUES
            ('department', 'store:integer dept:integer date:date weekly_sales:decimal,18,2 isholiday:boolean'),
            ('store_master', 'store:integer type:text size:integer'),
            ('store_metrics', 'store:integer date:date temperature:decimal,5,2 fuel_price:decimal,5,3
                markdown1:decimal,10,2 markdown2:decimal,10,2 markdown3:decimal,10,2 markdown4:decimal,10,2
                markdown5:decimal,10,2 cpi:decimal,10,6 unemployment:decimal,5,3 isholiday:boolean'),
            ('customers', 'customer_id:50 first_name:100 last_name:100 email:255 phone:50 address:500 city:100
                state:50 zip_code:20 country:100 created_at:timestamp updated_at:timestamp'),
            ('products', 'product_id:50 product_name:255 description:2000 category:100 subcategory:100 brand:100
                unit_price:decimal,18,2 cost:decimal,18,2 supplier_id:50 is_active:boolean
                created_at:timestamp updated_at:timestamp'),
            ('stores', 'store_id:50 store_name:255 store_type:100 address:500 city:100 state:50 zip_code:20
                country:100 region:100 district:100 manager_name:200 open_date:date square_footage:integer
                is_active:boolean created_at:timestamp updated_at:timestamp'),
            ('suppliers', 'supplier_id:50 supplier_name:255 contact_name:200 contact_email:255 contact_phone:50
                address:500 city:100 state:50 country:100 is_active:boolean
                created_at:timestamp updated_at:timestamp'),
            ('orders', 'order_id:50 customer_id:50 store_id:50 order_date:date order_timestamp:timestamp
                order_status:50 payment_method:50 total_amount:decimal,18,2 discount_amount:decimal,18,2
                tax_amount:decimal,18,2 created_at:timestamp updated_at:timestamp'),
            ('order_items', 'order_item_id:50 order_id:50 product_id:50 quantity:integer unit_price:decimal,18,2
                discount_percent:decimal,5,2 line_total:decimal,18,2 created_at:timestamp')
        ) AS layouts(folder, layout)
    )
)
