SELECT unnest(['customers', 'products', 'stores', 'suppliers', 'orders', 'order_items']) AS folder
