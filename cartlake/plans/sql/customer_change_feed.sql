WITH steps AS (
    SELECT *, to_json([customer_unique_id, customer_zip_code_prefix::VARCHAR, customer_city, customer_state,
                       customer_email])::VARCHAR AS fields,
           lag(fields) OVER sent AS old_fields, lag(customer_state) OVER sent AS previous_state
    FROM customer_versions
    WINDOW sent AS (PARTITION BY customer_id ORDER BY file_time)
)
SELECT customer_id, file_time, if(old_fields IS NULL, 'insert', 'update') AS change_type, customer_unique_id,
       customer_zip_code_prefix, customer_city, customer_state, customer_email, previous_state
FROM steps
WHERE fields IS DISTINCT FROM old_fields
