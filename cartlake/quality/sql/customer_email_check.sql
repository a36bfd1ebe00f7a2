SELECT customer_id, customer_email,
       coalesce(regexp_full_match(customer_email, '[\w.%+-]+@[[:alnum:].-]+\.[[:alpha:]]{2,}\n?'), false) AS is_valid
FROM raw_customers
