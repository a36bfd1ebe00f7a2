SELECT * REPLACE (
           as_integer(customer_zip_code_prefix) AS customer_zip_code_prefix,
           trim(customer_state, ' ') AS customer_state,
           in_utc(file_time) AS file_time),
       customer_id IS NOT NULL AS accepted
FROM raw_customers
