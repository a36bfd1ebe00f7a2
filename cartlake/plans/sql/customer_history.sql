SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, customer_email,
       file_time AS valid_from,
       (SELECT min(file_time) FROM customer_change_feed later
        WHERE later.customer_id = this.customer_id AND later.file_time > this.file_time) AS valid_to,
       file_time = max(file_time) OVER (PARTITION BY customer_id) AS is_current
FROM customer_change_feed this
