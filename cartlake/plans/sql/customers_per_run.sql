SELECT run, customer_id, customer_unique_id, as_integer(c.customer_zip_code_prefix) AS zip, customer_city,
       customer_state, customer_email
FROM raw_customers c
JOIN backfill_runs ON in_utc(file_time) < cutoff
QUALIFY row_number() OVER (
    PARTITION BY run, customer_id, customer_unique_id
    ORDER BY file_time DESC, zip DESC, customer_city DESC, customer_state DESC, customer_email DESC) = 1
