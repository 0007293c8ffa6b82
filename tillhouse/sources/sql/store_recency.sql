updated_at DESC, loaded_at DESC, store_name DESC, store_type DESC, address DESC, city DESC, state DESC,
zip_code DESC, country DESC, region DESC, district DESC, manager_name DESC, open_date DESC,
square_footage DESC, is_active DESC, created_at DESC
