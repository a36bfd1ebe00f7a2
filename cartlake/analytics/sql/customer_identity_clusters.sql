WITH RECURSIVE addresses AS (
    SELECT customer_id, trim(customer_email, ' ' || chr(9) || chr(10) || chr(13)) AS address
    FROM stream_silver_customers
), tokens AS (
    SELECT customer_id, 'person ' || customer_unique_id AS token FROM stream_silver_customers
    UNION ALL
    SELECT customer_id, 'address ' || lower(address) FROM addresses
    WHERE regexp_full_match(address, '[\w.%+-]+@[[:alnum:].-]+\.[[:alpha:]]{2,}')
), spokes AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY token) AS hub FROM tokens WHERE token IS NOT NULL
), links (a, b) AS (
    SELECT customer_id, hub FROM spokes UNION SELECT hub, customer_id FROM spokes
), reached (origin, customer_id) AS (
    SELECT customer_id, customer_id FROM stream_silver_customers
    UNION
    SELECT origin, b FROM reached JOIN links ON a = customer_id WHERE origin < b
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY 1
