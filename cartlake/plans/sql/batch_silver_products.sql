SELECT * EXCLUDE (run) FROM products_per_run WHERE run = 2 OR product_id IS NULL
