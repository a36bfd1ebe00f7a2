-- The winning row of each customer in each delivery.
SELECT * EXCLUDE (file_name, accepted)
FROM cleaned_customers
WHERE accepted
QUALIFY row_number() OVER (
    PARTITION BY customer_id, file_time
    ORDER BY customer_unique_id DESC, customer_zip_code_prefix DESC, customer_city DESC, customer_state DESC,
             customer_email DESC) = 1
