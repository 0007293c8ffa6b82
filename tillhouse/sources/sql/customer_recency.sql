updated_at DESC, loaded_at DESC, first_name DESC, last_name DESC, email DESC, phone DESC, address DESC,
city DESC, state DESC, zip_code DESC, country DESC, created_at DESC
