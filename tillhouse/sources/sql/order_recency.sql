updated_at DESC, loaded_at DESC, customer_id DESC, store_id DESC, order_date DESC, order_timestamp DESC,
order_status DESC, payment_method DESC, total_amount DESC, discount_amount DESC, tax_amount DESC, created_at DESC
