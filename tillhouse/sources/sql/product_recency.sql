updated_at DESC, loaded_at DESC, product_name DESC, description DESC, category DESC, subcategory DESC,
brand DESC, unit_price DESC, cost DESC, supplier_id DESC, is_active DESC, created_at DESC
