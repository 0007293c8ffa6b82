SELECT store, type AS store_type, size AS store_size FROM raw_store_master
