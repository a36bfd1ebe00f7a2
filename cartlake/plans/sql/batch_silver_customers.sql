SELECT * EXCLUDE (run) RENAME (zip AS customer_zip_code_prefix)
FROM customers_per_run
WHERE run = 2 OR customer_id IS NULL OR customer_unique_id IS NULL
