SELECT * EXCLUDE (run) FROM payments_per_run WHERE run = 2 OR order_id IS NULL OR payment_sequential IS NULL
