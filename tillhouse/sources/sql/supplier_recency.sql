updated_at DESC, loaded_at DESC, supplier_name DESC, contact_name DESC, contact_email DESC, contact_phone DESC,
address DESC, city DESC, state DESC, country DESC, is_active DESC, created_at DESC
