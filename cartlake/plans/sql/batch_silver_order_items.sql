SELECT * EXCLUDE (run) FROM items_per_run WHERE run = 2 OR order_id IS NULL OR order_item_id IS NULL
