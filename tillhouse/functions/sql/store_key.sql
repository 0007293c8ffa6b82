md5(coalesce(store::VARCHAR, {{functions/null_key_text}})
    || '-' || coalesce(dept::VARCHAR, {{functions/null_key_text}}))
