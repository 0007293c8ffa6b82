'_dbt_utils_surrogate_key_null_'
