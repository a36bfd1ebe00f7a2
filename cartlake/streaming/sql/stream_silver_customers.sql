SELECT * EXCLUDE (file_time)
FROM customer_versions
QUALIFY file_time = max(file_time) OVER (PARTITION BY customer_id)
